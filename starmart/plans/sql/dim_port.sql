-- Port dimension: label parsed into city and region, kind from the state list.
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
)
SELECT p.code, p.label,
       CASE WHEN contains(p.label, ', ') THEN upper(trim(regexp_extract(p.label, '^(.*), ', 1))) END AS port_city,
       CASE WHEN contains(p.label, ', ') THEN trim(regexp_extract(p.label, ', ([^,]*)$', 1)) END AS region,
       CASE WHEN NOT contains(p.label, ', ') THEN 'unknown'
            WHEN trim(regexp_extract(p.label, ', ([^,]*)$', 1)) IN (SELECT code FROM lists WHERE list_name = 'addr_l') THEN 'us'
            ELSE 'foreign' END AS kind
FROM ports p
