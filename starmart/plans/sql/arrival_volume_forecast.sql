-- Per port, the next six months after the last reported month: seasonal index times linear trend.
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
season AS (SELECT port, month, avg(arrivals) AS month_mean FROM pm GROUP BY port, month),
port_mean AS (SELECT port, avg(arrivals) AS port_mean FROM pm GROUP BY port),
seasonal AS (
    SELECT s.port, s.month, s.month_mean / p.port_mean AS seasonal_index
    FROM season s JOIN port_mean p USING (port)
),
levels AS (
    SELECT pm.*, pm.arrivals / s.seasonal_index AS level
    FROM pm JOIN seasonal s USING (port, month)
),
trend AS (
    SELECT port, CASE WHEN count(*) >= 2 THEN regr_slope(level, t) ELSE 0 END AS slope, avg(level) AS mean_level, avg(t) AS mean_t,
           count(*) AS history_months
    FROM levels GROUP BY port
),
future AS (
    SELECT trend.*, step, (SELECT max(t) FROM pm) + step AS t
    FROM trend, range(1, 7) r(step)
),
dated AS (
    SELECT *, CAST(floor((t - 1) / 12) AS INTEGER) AS year FROM future
)
SELECT d.port, d.year, CAST(d.t - d.year * 12 AS INTEGER) AS month, CAST(d.step AS INTEGER) AS step,
       CAST(greatest(CAST(0 AS DOUBLE),
                     (d.mean_level + d.slope * (d.t - d.mean_t)) * coalesce(s.seasonal_index, CAST(1 AS DOUBLE)))
            AS DOUBLE) AS forecast_arrivals,
       CAST(d.history_months AS BIGINT) AS history_months
FROM dated d
LEFT JOIN seasonal s ON s.port = d.port AND s.month = CAST(d.t - d.year * 12 AS INTEGER)
