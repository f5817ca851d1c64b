-- Fact table after loading each monthly file in turn and the last one again.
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
files AS (
    SELECT source_file, row_number() OVER (ORDER BY min(i94yr * 12 + i94mon), source_file) AS load_order
    FROM i94_arrivals GROUP BY source_file
),
last_file AS (
    SELECT CAST(trunc(a.i94yr) AS INTEGER) AS year, CAST(trunc(a.i94mon) AS INTEGER) AS month, arg_max(a.source_file, f.load_order) AS source_file
    FROM i94_arrivals a JOIN files f USING (source_file) GROUP BY ALL
),
fact AS (
    SELECT f.immigration_number, p.label AS city, f.state_code, f.port, f.month, f.year
    FROM (SELECT DISTINCT CAST(trunc(a.cicid) AS BIGINT) AS immigration_number, a.i94addr AS state_code, a.i94port AS port,
                 CAST(trunc(a.i94mon) AS INTEGER) AS month, CAST(trunc(a.i94yr) AS INTEGER) AS year
          FROM i94_arrivals a
          JOIN last_file l ON l.source_file = a.source_file AND l.year = CAST(trunc(a.i94yr) AS INTEGER) AND l.month = CAST(trunc(a.i94mon) AS INTEGER)) f
    LEFT JOIN ports p ON f.port = p.code
)
SELECT * FROM fact
