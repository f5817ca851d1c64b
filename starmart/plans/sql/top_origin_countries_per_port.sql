-- Five leading countries of citizenship per port.
WITH
records AS (SELECT DISTINCT * FROM i94_arrivals)
SELECT port, CAST(position AS INTEGER) AS position, country_code, arrivals, share FROM (
    SELECT port, country_code, arrivals, arrivals / sum(arrivals) OVER (PARTITION BY port) AS share,
           row_number() OVER (PARTITION BY port ORDER BY arrivals DESC, country_code ASC) AS position
    FROM (SELECT i94port AS port, CAST(trunc(i94cit) AS INTEGER) AS country_code, CAST(count(*) AS BIGINT) AS arrivals
          FROM records WHERE i94port IS NOT NULL AND i94cit IS NOT NULL GROUP BY ALL) g
) r WHERE position <= 5
