-- Records departing after their admitted-until date, per port and year.
WITH
records AS (SELECT DISTINCT * FROM i94_arrivals),
dated AS (
    SELECT i94port AS port, CAST(trunc(i94yr) AS INTEGER) AS year,
           DATE '1960-01-01' + CAST(trunc(depdate) AS INTEGER) AS departure,
           CAST(try_strptime(dtaddto, '%m%d%Y') AS DATE) AS until
    FROM records
)
SELECT port, year, CAST(count(*) AS BIGINT) AS records,
       CAST(sum(CASE WHEN departure > until THEN 1 ELSE 0 END) AS BIGINT) AS overstays,
       sum(CASE WHEN departure > until THEN 1 ELSE 0 END) / count(*) AS overstay_share,
       avg(CASE WHEN departure > until THEN datediff('day', until, departure) END) AS mean_days_over
FROM dated
WHERE departure IS NOT NULL AND until IS NOT NULL
GROUP BY port, year
