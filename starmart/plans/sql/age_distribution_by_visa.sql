-- Records per visa code and ten-year age band.
WITH
records AS (SELECT DISTINCT * FROM i94_arrivals)
SELECT visa_code, age_band, arrivals, arrivals / sum(arrivals) OVER (PARTITION BY visa_code) AS share
FROM (SELECT CAST(trunc(i94visa) AS INTEGER) AS visa_code, CAST(floor(i94bir / 10) * 10 AS INTEGER) AS age_band, CAST(count(*) AS BIGINT) AS arrivals
      FROM records GROUP BY ALL) g
