-- Records per year and country of citizenship.
WITH
records AS (SELECT DISTINCT * FROM i94_arrivals),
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
)
SELECT g.year, g.country_code, l.label AS country_name, g.arrivals
FROM (SELECT CAST(trunc(i94yr) AS INTEGER) AS year, CAST(trunc(i94cit) AS INTEGER) AS country_code, CAST(count(*) AS BIGINT) AS arrivals
      FROM records GROUP BY ALL) g
LEFT JOIN (SELECT code, label FROM lists WHERE list_name = 'cntry_l') l ON CAST(g.country_code AS VARCHAR) = l.code
