-- Arrivals in as much detail as leaves ten or more records in every row.
WITH records AS (
    SELECT CAST(trunc(i94yr) AS INTEGER) AS year, CAST(trunc(i94cit) AS INTEGER) AS country_code, i94addr AS state_code, gender,
           CAST(trunc(biryear) AS INTEGER) AS birth_year
    FROM (SELECT DISTINCT * FROM i94_arrivals)
),
shown1 AS (SELECT year, country_code, state_code, gender, birth_year FROM records),
level1 AS (SELECT *, count(*) OVER (PARTITION BY year, country_code, state_code, gender, birth_year) AS alike FROM shown1),
rest1 AS (SELECT year, country_code, state_code, gender, birth_year FROM level1 WHERE alike < 10),
shown2 AS (SELECT year, country_code, NULL::VARCHAR AS state_code, gender, birth_year FROM rest1),
level2 AS (SELECT *, count(*) OVER (PARTITION BY year, country_code, state_code, gender, birth_year) AS alike FROM shown2),
rest2 AS (SELECT year, country_code, state_code, gender, birth_year FROM level2 WHERE alike < 10),
shown3 AS (SELECT year, country_code, NULL::VARCHAR AS state_code, gender, CAST(floor(birth_year / 10) * 10 AS INTEGER) AS birth_year FROM rest2),
level3 AS (SELECT *, count(*) OVER (PARTITION BY year, country_code, state_code, gender, birth_year) AS alike FROM shown3),
rest3 AS (SELECT year, country_code, state_code, gender, birth_year FROM level3 WHERE alike < 10),
shown4 AS (SELECT year, NULL::INTEGER AS country_code, NULL::VARCHAR AS state_code, gender, CAST(floor(birth_year / 10) * 10 AS INTEGER) AS birth_year FROM rest3),
level4 AS (SELECT *, count(*) OVER (PARTITION BY year, country_code, state_code, gender, birth_year) AS alike FROM shown4),
rest4 AS (SELECT year, country_code, state_code, gender, birth_year FROM level4 WHERE alike < 10),
shown5 AS (SELECT year, NULL::INTEGER AS country_code, NULL::VARCHAR AS state_code, NULL::VARCHAR AS gender, NULL::INTEGER AS birth_year FROM rest4),
level5 AS (SELECT *, count(*) OVER (PARTITION BY year, country_code, state_code, gender, birth_year) AS alike FROM shown5),
rest5 AS (SELECT year, country_code, state_code, gender, birth_year FROM level5 WHERE alike < 10)
SELECT 1 AS level, year, country_code, state_code, gender, birth_year, count(*) AS records FROM level1 WHERE alike >= 10 GROUP BY ALL
UNION ALL
SELECT 2 AS level, year, country_code, state_code, gender, birth_year, count(*) AS records FROM level2 WHERE alike >= 10 GROUP BY ALL
UNION ALL
SELECT 3 AS level, year, country_code, state_code, gender, birth_year, count(*) AS records FROM level3 WHERE alike >= 10 GROUP BY ALL
UNION ALL
SELECT 4 AS level, year, country_code, state_code, gender, birth_year, count(*) AS records FROM level4 WHERE alike >= 10 GROUP BY ALL
UNION ALL
SELECT 5 AS level, year, country_code, state_code, gender, birth_year, count(*) AS records FROM level5 WHERE alike >= 10 GROUP BY ALL
