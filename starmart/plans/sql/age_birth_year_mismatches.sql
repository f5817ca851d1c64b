-- Rows whose age disagrees with birth year.
SELECT DISTINCT CAST(trunc(cicid) AS BIGINT) AS immigration_number, CAST(trunc(i94yr) AS INTEGER) AS year, CAST(trunc(i94bir) AS INTEGER) AS age, CAST(trunc(biryear) AS INTEGER) AS birth_year
FROM i94_arrivals
WHERE i94yr IS NOT NULL AND i94bir IS NOT NULL AND biryear IS NOT NULL AND abs(i94yr - biryear - i94bir) > 1
