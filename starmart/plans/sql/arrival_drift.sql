-- Largest difference between the distribution of a month's values and that of all earlier months.
WITH records AS (SELECT DISTINCT * FROM i94_arrivals),
measured AS (
    SELECT CAST(trunc(i94yr) AS INTEGER) AS year, CAST(trunc(i94mon) AS INTEGER) AS month,
           CAST(trunc(i94bir) AS INTEGER) AS age, CAST(trunc(depdate) - trunc(arrdate) AS INTEGER) AS stay,
           CASE WHEN regexp_full_match(dtadfile, '[0-9]{8}')
                THEN date_diff('day', DATE '1960-01-01' + CAST(trunc(arrdate) AS INTEGER), CAST(try_strptime(dtadfile, '%Y%m%d') AS DATE)) END AS delay
    FROM records
),
long AS (
    SELECT 'age' AS measure, year, month, age AS value FROM measured
    UNION ALL SELECT 'stay', year, month, stay FROM measured
    UNION ALL SELECT 'delay', year, month, delay FROM measured
),
months AS (
    SELECT measure, year, month, count(*) AS records, avg(CASE WHEN value IS NULL THEN 1.0 ELSE 0.0 END) AS null_share
    FROM long GROUP BY ALL
),
counts AS (SELECT measure, year, month, value, count(*) AS n FROM long WHERE value IS NOT NULL GROUP BY ALL),
met AS (
    SELECT m.measure, m.year, m.month, c.value,
           sum(CASE WHEN c.year = m.year AND c.month = m.month THEN n ELSE 0 END) AS now,
           sum(CASE WHEN c.year = m.year AND c.month = m.month THEN 0 ELSE n END) AS before
    FROM months m JOIN counts c ON c.measure = m.measure AND c.year * 12 + c.month <= m.year * 12 + m.month
    GROUP BY ALL
),
gaps AS (
    SELECT measure, year, month,
           abs(sum(now) OVER (w ORDER BY value) / nullif(sum(now) OVER w, 0) - sum(before) OVER (w ORDER BY value) / nullif(sum(before) OVER w, 0)) AS gap
    FROM met WINDOW w AS (PARTITION BY measure, year, month)
)
SELECT measure, year, month, records, null_share, CAST(drift AS DOUBLE) AS drift
FROM months LEFT JOIN (SELECT measure, year, month, max(gap) AS drift FROM gaps GROUP BY ALL) USING (measure, year, month)
