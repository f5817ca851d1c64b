-- Gender mix of records per port.
WITH
records AS (SELECT DISTINCT * FROM i94_arrivals)
SELECT port, arrivals, female, male, arrivals - female - male AS other,
       CASE WHEN female + male > 0 THEN female / (female + male) END AS female_share
FROM (SELECT i94port AS port, CAST(count(*) AS BIGINT) AS arrivals, CAST(sum(CASE WHEN gender = 'F' THEN 1 ELSE 0 END) AS BIGINT) AS female,
             CAST(sum(CASE WHEN gender = 'M' THEN 1 ELSE 0 END) AS BIGINT) AS male FROM records GROUP BY i94port) g
