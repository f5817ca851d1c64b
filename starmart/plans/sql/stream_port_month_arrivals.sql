-- Distinct records per port and reporting month.
SELECT i94port AS port, CAST(trunc(i94yr) AS INTEGER) AS year, CAST(trunc(i94mon) AS INTEGER) AS month,
       CAST(count(DISTINCT (cicid, i94addr, i94port, i94mon, i94yr)) AS BIGINT) AS arrivals
FROM i94_arrivals GROUP BY ALL
