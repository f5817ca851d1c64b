-- Records per visa category and stay-length band (0-3, 4-7, 8-14, 15-30, 31-90, 91-180, 181+ days), with shares.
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
),
stays AS (
    SELECT CAST(trunc(i94visa) AS INTEGER) AS visa_code,
           CAST(trunc(depdate) AS INTEGER) - CAST(trunc(arrdate) AS INTEGER) AS stay_days
    FROM records
    WHERE arrdate IS NOT NULL AND depdate IS NOT NULL AND depdate >= arrdate
),
banded AS (
    SELECT visa_code,
           CASE WHEN stay_days >= 181 THEN 181 WHEN stay_days >= 91 THEN 91 WHEN stay_days >= 31 THEN 31
                WHEN stay_days >= 15 THEN 15 WHEN stay_days >= 8 THEN 8 WHEN stay_days >= 4 THEN 4 ELSE 0 END AS band_start_days,
           CASE WHEN stay_days >= 181 THEN NULL WHEN stay_days >= 91 THEN 180 WHEN stay_days >= 31 THEN 90
                WHEN stay_days >= 15 THEN 30 WHEN stay_days >= 8 THEN 14 WHEN stay_days >= 4 THEN 7 ELSE 3 END AS band_end_days
    FROM stays
),
counts AS (
    SELECT visa_code, band_start_days, band_end_days, CAST(count(*) AS BIGINT) AS arrivals
    FROM banded GROUP BY ALL
)
SELECT c.visa_code, l.label AS visa_category, CAST(c.band_start_days AS INTEGER) AS band_start_days,
       CAST(c.band_end_days AS INTEGER) AS band_end_days, c.arrivals,
       CAST(c.arrivals AS DOUBLE) / sum(c.arrivals) OVER (PARTITION BY c.visa_code) AS share
FROM counts c
LEFT JOIN (SELECT code, label FROM lists WHERE list_name = 'visa_l') l ON CAST(c.visa_code AS VARCHAR) = l.code
