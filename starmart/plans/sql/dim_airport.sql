-- Airports with split coordinates, split region and port label.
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
)
SELECT * FROM dim_airport
