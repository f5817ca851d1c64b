-- Exact repeated rows per raw input table.
SELECT table_name, rows, distinct_rows, rows - distinct_rows AS duplicates FROM (
SELECT 'city_temperatures' AS table_name, CAST((SELECT count(*) FROM city_temperatures) AS BIGINT) AS rows, CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM city_temperatures)) AS BIGINT) AS distinct_rows
UNION ALL SELECT 'city_demographics' AS table_name, CAST((SELECT count(*) FROM city_demographics) AS BIGINT) AS rows, CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM city_demographics)) AS BIGINT) AS distinct_rows
UNION ALL SELECT 'airport_codes' AS table_name, CAST((SELECT count(*) FROM airport_codes) AS BIGINT) AS rows, CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM airport_codes)) AS BIGINT) AS distinct_rows
UNION ALL SELECT 'i94_arrivals' AS table_name, CAST((SELECT count(*) FROM i94_arrivals) AS BIGINT) AS rows, CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM i94_arrivals)) AS BIGINT) AS distinct_rows
UNION ALL SELECT 'label_lines' AS table_name, CAST((SELECT count(*) FROM label_lines) AS BIGINT) AS rows, CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM label_lines)) AS BIGINT) AS distinct_rows
) t
