-- Port-months whose arrivals stray far from what the port's other months suggest.
WITH
fact AS (
    SELECT DISTINCT CAST(trunc(cicid) AS BIGINT) AS immigration_number, i94addr AS state_code, i94port AS port,
           CAST(trunc(i94mon) AS INTEGER) AS month, CAST(trunc(i94yr) AS INTEGER) AS year
    FROM i94_arrivals
),
pm AS (
    SELECT port, year, month, year * 12 + month AS t, CAST(count(*) AS BIGINT) AS arrivals
    FROM fact WHERE port IS NOT NULL GROUP BY port, year, month
),
months AS (SELECT month, sum(arrivals) AS s, count(*) AS n FROM pm GROUP BY month),
ports AS (SELECT port, sum(arrivals) AS s, count(*) AS n FROM pm GROUP BY port),
port_months AS (SELECT port, month, sum(arrivals) AS s, count(*) AS n FROM pm GROUP BY port, month),
whole AS (SELECT sum(arrivals) AS s, count(*) AS n FROM pm),
seasons AS (
    SELECT x.port, x.month,
           coalesce(((m.s - x.s) / nullif(m.n - x.n, 0)) / nullif((w.s - p.s) / nullif(w.n - p.n, 0), 0), 1) AS season
    FROM port_months x JOIN months m USING (month) JOIN ports p ON p.port = x.port CROSS JOIN whole w
),
levels AS (SELECT pm.*, season, arrivals / season AS level FROM pm JOIN seasons USING (port, month)),
fitted AS (
    SELECT *, season * quantile_disc(level, 0.5) OVER (
        PARTITION BY port ORDER BY t RANGE BETWEEN 12 PRECEDING AND 12 FOLLOWING EXCLUDE CURRENT ROW
    ) AS expected_arrivals
    FROM levels
),
residuals AS (SELECT *, arrivals - expected_arrivals AS residual FROM fitted WHERE expected_arrivals IS NOT NULL),
spread AS (SELECT port, quantile_disc(abs(residual), 0.5) AS mad FROM residuals GROUP BY port),
scored AS (
    SELECT r.*, residual / greatest(CAST(1.4826 AS DOUBLE) * mad, sqrt(expected_arrivals), CAST(1 AS DOUBLE)) AS score
    FROM residuals r JOIN spread USING (port)
)
SELECT port, year, month, arrivals, CAST(expected_arrivals AS DOUBLE) AS expected_arrivals, CAST(score AS DOUBLE) AS score
FROM scored
WHERE abs(score) >= 3.5
