-- Codes unknown to the code lists.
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
list_starts AS (
    SELECT line_no AS start_line,
           lower(regexp_replace(regexp_extract(line, '^\s*value\s+(\S+)\s*$', 1), '^\$', '')) AS list_name,
           lead(line_no) OVER (ORDER BY line_no) AS end_line
    FROM label_lines
    WHERE regexp_matches(line, '^\s*value\s+(\S+)\s*$')
),
list_entries AS (
    SELECT line_no,
           regexp_extract(line, '^\s*(''(?:[^'']|'''')*''|[0-9]+)\s*=\s*''((?:[^'']|'''')*)''(?:\s*;)?\s*$', 1) AS raw_code,
           regexp_extract(line, '^\s*(''(?:[^'']|'''')*''|[0-9]+)\s*=\s*''((?:[^'']|'''')*)''(?:\s*;)?\s*$', 2) AS raw_label
    FROM label_lines
    WHERE regexp_matches(line, '^\s*(''(?:[^'']|'''')*''|[0-9]+)\s*=\s*''((?:[^'']|'''')*)''(?:\s*;)?\s*$')
),
located AS (
    SELECT s.list_name,
           CASE WHEN starts_with(e.raw_code, '''') THEN substr(e.raw_code, 2, length(e.raw_code) - 2)
                ELSE e.raw_code END AS code,
           regexp_replace(replace(e.raw_label, '''''', ''''), '^\s+|\s+$', '', 'g') AS label,
           e.line_no
    FROM list_entries e
    JOIN list_starts s ON e.line_no > s.start_line AND (s.end_line IS NULL OR e.line_no < s.end_line)
),
lists AS (
    SELECT list_name, code, arg_max(label, line_no) AS label, max(line_no) AS line_no
    FROM located GROUP BY list_name, code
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
)
SELECT *, orphan_rows = 0 AS passed FROM (
SELECT 'fact_immigration' AS table_name, 'port' AS column_name, CAST(coalesce(sum(n), 0) AS BIGINT) AS orphan_rows, CAST(count(*) AS BIGINT) AS orphan_values FROM (SELECT port AS v, count(*) AS n FROM fact WHERE port IS NOT NULL GROUP BY port) g WHERE v NOT IN (SELECT code FROM (SELECT code FROM ports) k WHERE code IS NOT NULL)
UNION ALL SELECT 'fact_immigration' AS table_name, 'state_code' AS column_name, CAST(coalesce(sum(n), 0) AS BIGINT) AS orphan_rows, CAST(count(*) AS BIGINT) AS orphan_values FROM (SELECT state_code AS v, count(*) AS n FROM fact WHERE state_code IS NOT NULL GROUP BY state_code) g WHERE v NOT IN (SELECT code FROM (SELECT code FROM lists WHERE list_name = 'addr_l') k WHERE code IS NOT NULL)
UNION ALL SELECT 'dim_airport' AS table_name, 'iata_code' AS column_name, CAST(coalesce(sum(n), 0) AS BIGINT) AS orphan_rows, CAST(count(*) AS BIGINT) AS orphan_values FROM (SELECT iata_code AS v, count(*) AS n FROM dim_airport WHERE iata_code IS NOT NULL GROUP BY iata_code) g WHERE v NOT IN (SELECT code FROM (SELECT code FROM ports) k WHERE code IS NOT NULL)
) t
