-- Port codes of arrival rows that the port list lacks.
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
)
SELECT i94port AS port, CAST(count(*) AS BIGINT) AS rows, min(CAST(trunc(i94yr) AS INTEGER)) AS first_year, max(CAST(trunc(i94yr) AS INTEGER)) AS last_year
FROM i94_arrivals WHERE i94port IS NOT NULL AND i94port NOT IN (SELECT code FROM ports)
GROUP BY i94port
