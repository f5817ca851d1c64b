-- Records per port, year and visa class, with the class's share of the port-year.
WITH
records AS (SELECT DISTINCT * FROM i94_arrivals)
SELECT port, year, visa_class, arrivals, arrivals / sum(arrivals) OVER (PARTITION BY port, year) AS share
FROM (SELECT i94port AS port, CAST(trunc(i94yr) AS INTEGER) AS year, visatype AS visa_class,
             CAST(count(*) AS BIGINT) AS arrivals
      FROM records GROUP BY ALL) g
