-- Stay length per country of citizenship.
WITH
records AS (SELECT DISTINCT * FROM i94_arrivals)
SELECT CAST(trunc(i94cit) AS INTEGER) AS country_code, CAST(count(*) AS BIGINT) AS travellers,
       avg(CAST(trunc(depdate) AS INTEGER) - CAST(trunc(arrdate) AS INTEGER)) AS mean_stay_days, CAST(max(CAST(trunc(depdate) AS INTEGER) - CAST(trunc(arrdate) AS INTEGER)) AS INTEGER) AS max_stay_days
FROM records WHERE arrdate IS NOT NULL AND depdate IS NOT NULL AND depdate >= arrdate
GROUP BY CAST(trunc(i94cit) AS INTEGER)
