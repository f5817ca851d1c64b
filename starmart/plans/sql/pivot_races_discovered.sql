-- City race counts, one column per race value found (spaces as underscores), values sorted.
WITH
races AS (
    SELECT DISTINCT city AS city_name, state AS state_name, state_code, replace(race, ' ', '_') AS race,
           CASE WHEN regexp_matches(trim(count), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(count) AS BIGINT) END AS count
    FROM city_demographics
)
PIVOT races ON race USING CAST(sum(count) AS BIGINT) GROUP BY city_name, state_name, state_code
