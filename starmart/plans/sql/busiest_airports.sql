-- Top ten airports by average monthly arrivals.
WITH
port_entries AS (
    SELECT regexp_extract(line, '^\s*''((?:[^'']|'''')*)''\s*=\s*''((?:[^'']|'''')*)''', 1) AS code,
           regexp_replace(replace(regexp_extract(line, '^\s*''((?:[^'']|'''')*)''\s*=\s*''((?:[^'']|'''')*)''', 2), '''''', ''''), '^\s+|\s+$', '', 'g') AS label,
           line_no
    FROM label_lines
    WHERE line_no BETWEEN 303 AND 961 AND regexp_matches(line, '^\s*''((?:[^'']|'''')*)''\s*=\s*''((?:[^'']|'''')*)''')
),
ports AS (
    SELECT code, arg_max(label, line_no) AS label, max(line_no) AS line_no
    FROM port_entries GROUP BY code
),
fact AS (
    SELECT f.immigration_number, p.label AS city, f.state_code, f.port, f.month, f.year
    FROM (
        SELECT DISTINCT CAST(trunc(cicid) AS BIGINT) AS immigration_number, i94addr AS state_code, i94port AS port,
               CAST(trunc(i94mon) AS INTEGER) AS month, CAST(trunc(i94yr) AS INTEGER) AS year
        FROM i94_arrivals
    ) f
    LEFT JOIN ports p ON f.port = p.code
),
airport_shaped AS (
    SELECT ident AS airport_id, name,
           string_split(iso_region, '-')[1] AS country_code,
           string_split(iso_region, '-')[2] AS state_code,
           iata_code,
           TRY_CAST(string_split(coordinates, ', ')[1] AS DOUBLE) AS latitude,
           TRY_CAST(string_split(coordinates, ', ')[2] AS DOUBLE) AS longitude
    FROM airport_codes
),
dim_airport AS (
    SELECT DISTINCT a.airport_id, a.name, p.label AS city, a.country_code, a.state_code, a.iata_code,
           a.latitude, a.longitude
    FROM airport_shaped a LEFT JOIN ports p ON a.iata_code = p.code
),
lowest_airport AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY iata_code ORDER BY airport_id) AS pos
                   FROM dim_airport WHERE iata_code IS NOT NULL) x WHERE pos = 1
)
SELECT CAST(row_number() OVER (ORDER BY avg_monthly_arrivals DESC, airport_id ASC) AS INTEGER) AS rank, *
FROM (
    SELECT a.airport_id, a.name, a.iata_code, f.arrivals,
           f.arrivals / (SELECT count(*) FROM (SELECT DISTINCT year, month FROM fact)) AS avg_monthly_arrivals
    FROM lowest_airport a JOIN (SELECT port, CAST(count(*) AS BIGINT) AS arrivals FROM fact WHERE port IS NOT NULL GROUP BY port) f
      ON a.iata_code = f.port
) s
ORDER BY avg_monthly_arrivals DESC, airport_id ASC LIMIT 10
