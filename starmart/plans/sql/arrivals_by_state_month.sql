-- Fact rows per state and month with the state name.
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
SELECT g.state_code, l.label AS state_name, g.year, g.month, g.arrivals
FROM (SELECT state_code, year, month, CAST(count(*) AS BIGINT) AS arrivals FROM fact GROUP BY ALL) g
LEFT JOIN (SELECT code, label FROM lists WHERE list_name = 'addr_l') l ON g.state_code = l.code
