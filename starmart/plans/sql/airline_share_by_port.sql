-- Airline share of records per port and year.
WITH
records AS (SELECT DISTINCT * FROM i94_arrivals)
SELECT port, year, airline, arrivals, arrivals / sum(arrivals) OVER (PARTITION BY port, year) AS share
FROM (SELECT i94port AS port, CAST(trunc(i94yr) AS INTEGER) AS year, airline, CAST(count(*) AS BIGINT) AS arrivals
      FROM records GROUP BY ALL) g
