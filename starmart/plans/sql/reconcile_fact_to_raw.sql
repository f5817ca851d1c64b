-- Raw, distinct raw and fact rows per reporting month.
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
)
SELECT r.year, r.month, r.raw_rows, d.distinct_raw_rows, CAST(coalesce(f.n, 0) AS BIGINT) AS fact_rows,
       CAST(r.raw_rows - coalesce(f.n, 0) AS BIGINT) AS dropped
FROM (SELECT CAST(trunc(i94yr) AS INTEGER) AS year, CAST(trunc(i94mon) AS INTEGER) AS month,
             CAST(count(*) AS BIGINT) AS raw_rows
      FROM i94_arrivals GROUP BY ALL) r
JOIN (SELECT CAST(trunc(i94yr) AS INTEGER) AS year, CAST(trunc(i94mon) AS INTEGER) AS month,
             CAST(count(*) AS BIGINT) AS distinct_raw_rows
      FROM (SELECT DISTINCT * FROM i94_arrivals) x GROUP BY ALL) d
  ON d.year IS NOT DISTINCT FROM r.year AND d.month IS NOT DISTINCT FROM r.month
LEFT JOIN (SELECT year, month, count(*) AS n FROM fact GROUP BY ALL) f
  ON f.year IS NOT DISTINCT FROM r.year AND f.month IS NOT DISTINCT FROM r.month
