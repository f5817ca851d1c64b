-- Distinct person attributes of arrival records.
WITH
dim_immigrant AS (
    SELECT DISTINCT CAST(trunc(cicid) AS BIGINT) AS immigration_number, CAST(trunc(i94bir) AS INTEGER) AS age,
           CAST(trunc(i94visa) AS INTEGER) AS visa_type, CAST(trunc(biryear) AS INTEGER) AS birth_year, gender
    FROM i94_arrivals
)
SELECT * FROM dim_immigrant
