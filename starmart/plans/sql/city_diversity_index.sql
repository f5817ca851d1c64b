-- Diversity index and largest group per city row.
WITH
demo_attrs AS (
    SELECT DISTINCT city, state,
           TRY_CAST(median_age AS DOUBLE) AS median_age,
           CASE WHEN regexp_matches(trim(male_population), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(male_population) AS BIGINT) END AS male_population,
           CASE WHEN regexp_matches(trim(female_population), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(female_population) AS BIGINT) END AS female_population,
           CASE WHEN regexp_matches(trim(total_population), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(total_population) AS BIGINT) END AS total_population,
           CASE WHEN regexp_matches(trim(number_of_veterans), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(number_of_veterans) AS BIGINT) END AS veteran_population,
           CASE WHEN regexp_matches(trim(foreign_born), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(foreign_born) AS BIGINT) END AS foreign_born_population,
           TRY_CAST(average_household_size AS DOUBLE) AS average_household_size,
           state_code
    FROM city_demographics
),
demo_races AS (
    SELECT city, state, state_code,
           sum(CASE WHEN race = 'American Indian and Alaska Native' THEN cnt END) AS american_indian_and_alaskan_native_population,
           sum(CASE WHEN race = 'Asian' THEN cnt END) AS asian_population,
           sum(CASE WHEN race = 'Black or African-American' THEN cnt END) AS black_or_african_american_population,
           sum(CASE WHEN race = 'Hispanic or Latino' THEN cnt END) AS hispanic_or_latino_population,
           sum(CASE WHEN race = 'White' THEN cnt END) AS white_population
    FROM (SELECT DISTINCT city, state, state_code, race, CASE WHEN regexp_matches(trim(count), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(count) AS BIGINT) END AS cnt FROM city_demographics) r
    GROUP BY city, state, state_code
),
dim_demographics AS (
    SELECT r.city || '_' || r.state AS city_id, r.city AS city_name, r.state AS state_name, r.state_code,
           a.median_age, a.male_population, a.female_population, a.total_population,
           a.veteran_population, a.foreign_born_population, a.average_household_size,
           CAST(r.american_indian_and_alaskan_native_population AS BIGINT) AS american_indian_and_alaskan_native_population,
           CAST(r.asian_population AS BIGINT) AS asian_population,
           CAST(r.black_or_african_american_population AS BIGINT) AS black_or_african_american_population,
           CAST(r.hispanic_or_latino_population AS BIGINT) AS hispanic_or_latino_population,
           CAST(r.white_population AS BIGINT) AS white_population
    FROM demo_attrs a
    JOIN demo_races r ON a.city || '_' || a.state = r.city || '_' || r.state
)
SELECT city_id, state_code, CAST(coalesce(american_indian_and_alaskan_native_population, 0) + coalesce(asian_population, 0) + coalesce(black_or_african_american_population, 0) + coalesce(hispanic_or_latino_population, 0) + coalesce(white_population, 0) AS BIGINT) AS race_total, CASE WHEN (coalesce(american_indian_and_alaskan_native_population, 0) + coalesce(asian_population, 0) + coalesce(black_or_african_american_population, 0) + coalesce(hispanic_or_latino_population, 0) + coalesce(white_population, 0)) <> 0 THEN 1 - (pow(coalesce(american_indian_and_alaskan_native_population, 0) / (coalesce(american_indian_and_alaskan_native_population, 0) + coalesce(asian_population, 0) + coalesce(black_or_african_american_population, 0) + coalesce(hispanic_or_latino_population, 0) + coalesce(white_population, 0)), 2) + pow(coalesce(asian_population, 0) / (coalesce(american_indian_and_alaskan_native_population, 0) + coalesce(asian_population, 0) + coalesce(black_or_african_american_population, 0) + coalesce(hispanic_or_latino_population, 0) + coalesce(white_population, 0)), 2) + pow(coalesce(black_or_african_american_population, 0) / (coalesce(american_indian_and_alaskan_native_population, 0) + coalesce(asian_population, 0) + coalesce(black_or_african_american_population, 0) + coalesce(hispanic_or_latino_population, 0) + coalesce(white_population, 0)), 2) + pow(coalesce(hispanic_or_latino_population, 0) / (coalesce(american_indian_and_alaskan_native_population, 0) + coalesce(asian_population, 0) + coalesce(black_or_african_american_population, 0) + coalesce(hispanic_or_latino_population, 0) + coalesce(white_population, 0)), 2) + pow(coalesce(white_population, 0) / (coalesce(american_indian_and_alaskan_native_population, 0) + coalesce(asian_population, 0) + coalesce(black_or_african_american_population, 0) + coalesce(hispanic_or_latino_population, 0) + coalesce(white_population, 0)), 2)) END AS diversity,
       CASE WHEN (coalesce(american_indian_and_alaskan_native_population, 0) + coalesce(asian_population, 0) + coalesce(black_or_african_american_population, 0) + coalesce(hispanic_or_latino_population, 0) + coalesce(white_population, 0)) <> 0 THEN CASE WHEN coalesce(american_indian_and_alaskan_native_population, 0) = greatest(coalesce(american_indian_and_alaskan_native_population, 0), coalesce(asian_population, 0), coalesce(black_or_african_american_population, 0), coalesce(hispanic_or_latino_population, 0), coalesce(white_population, 0)) THEN 'american_indian_and_alaskan_native_population' WHEN coalesce(asian_population, 0) = greatest(coalesce(american_indian_and_alaskan_native_population, 0), coalesce(asian_population, 0), coalesce(black_or_african_american_population, 0), coalesce(hispanic_or_latino_population, 0), coalesce(white_population, 0)) THEN 'asian_population' WHEN coalesce(black_or_african_american_population, 0) = greatest(coalesce(american_indian_and_alaskan_native_population, 0), coalesce(asian_population, 0), coalesce(black_or_african_american_population, 0), coalesce(hispanic_or_latino_population, 0), coalesce(white_population, 0)) THEN 'black_or_african_american_population' WHEN coalesce(hispanic_or_latino_population, 0) = greatest(coalesce(american_indian_and_alaskan_native_population, 0), coalesce(asian_population, 0), coalesce(black_or_african_american_population, 0), coalesce(hispanic_or_latino_population, 0), coalesce(white_population, 0)) THEN 'hispanic_or_latino_population' WHEN coalesce(white_population, 0) = greatest(coalesce(american_indian_and_alaskan_native_population, 0), coalesce(asian_population, 0), coalesce(black_or_african_american_population, 0), coalesce(hispanic_or_latino_population, 0), coalesce(white_population, 0)) THEN 'white_population' END END AS largest_group
FROM dim_demographics
