-- Per year, correlation of city-month arrivals with mean temperature.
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
fact_keys AS (
    SELECT *, upper(trim(regexp_extract(city, '^(.*), ', 1))) AS label_city,
           trim(regexp_extract(city, ', ([^,]*)$', 1)) AS label_state
    FROM fact WHERE contains(city, ', ')
),
temp_readings AS (
    SELECT DISTINCT year(TRY_CAST(dt AS DATE)) AS year, month(TRY_CAST(dt AS DATE)) AS month,
           TRY_CAST(AverageTemperature AS DOUBLE) AS reading,
           City AS city, Country AS country, Latitude AS latitude, Longitude AS longitude
    FROM city_temperatures
    WHERE TRY_CAST(AverageTemperature AS DOUBLE) IS NOT NULL
      AND TRY_CAST(dt AS DATE) >= DATE '1990-01-01'
      AND Country = 'United States'
),
temp_means AS (
    SELECT city, country, latitude, longitude, month, avg(reading) AS average_temperature
    FROM temp_readings GROUP BY city, country, latitude, longitude, month
),
dim_temperature AS (
    SELECT CAST(row_number() OVER (ORDER BY country NULLS FIRST, city NULLS FIRST, latitude NULLS FIRST,
                                   longitude NULLS FIRST, month NULLS FIRST) AS BIGINT) AS temperature_id,
           city, country, latitude, longitude, CAST(month AS INTEGER) AS month, average_temperature
    FROM temp_means
),
single_temp AS (
    SELECT t.*, upper(trim(t.city)) AS name FROM dim_temperature t
    WHERE upper(trim(t.city)) IN (
        SELECT upper(trim(city)) FROM dim_temperature GROUP BY upper(trim(city))
        HAVING count(DISTINCT (latitude, longitude)) = 1)
)
SELECT y.year, CAST(coalesce(c.pairs, 0) AS BIGINT) AS pairs, c.correlation
FROM (SELECT DISTINCT year FROM fact) y
LEFT JOIN (
    SELECT a.year, count(*) AS pairs, CASE WHEN count(*) >= 2 AND stddev_pop(a.arrivals) * stddev_pop(t.average_temperature) > 0 THEN covar_pop(a.arrivals, t.average_temperature) / (stddev_pop(a.arrivals) * stddev_pop(t.average_temperature)) END AS correlation
    FROM (SELECT year, month, label_city, count(*) AS arrivals FROM fact_keys GROUP BY ALL) a
    JOIN single_temp t ON t.name = a.label_city AND t.month = a.month
    GROUP BY a.year
) c ON c.year = y.year
