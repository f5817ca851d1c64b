-- Per US state airports and population.
WITH
port_entries AS (
    SELECT regexp_extract(line, '^\s*''((?:[^'']|'''')*)''\s*=\s*''((?:[^'']|'''')*)''', 1) AS code,
           regexp_replace(replace(regexp_extract(line, '^\s*''((?:[^'']|'''')*)''\s*=\s*''((?:[^'']|'''')*)''', 2), '''''', ''''), '^\s+|\s+$', '', 'g') AS label,
           line_no
    FROM label_lines
    WHERE line_no BETWEEN 303 AND 961 AND regexp_matches(line, '^\s*''((?:[^'']|'''')*)''\s*=\s*''((?:[^'']|'''')*)''')
),
ports AS (
    SELECT code, arg_max(label, line_no) AS label, max(line_no) AS line_no
    FROM port_entries GROUP BY code
),
airport_shaped AS (
    SELECT ident AS airport_id, name,
           string_split(iso_region, '-')[1] AS country_code,
           string_split(iso_region, '-')[2] AS state_code,
           iata_code,
           TRY_CAST(string_split(coordinates, ', ')[1] AS DOUBLE) AS latitude,
           TRY_CAST(string_split(coordinates, ', ')[2] AS DOUBLE) AS longitude
    FROM airport_codes
),
dim_airport AS (
    SELECT DISTINCT a.airport_id, a.name, p.label AS city, a.country_code, a.state_code, a.iata_code,
           a.latitude, a.longitude
    FROM airport_shaped a LEFT JOIN ports p ON a.iata_code = p.code
),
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
),
state_pop AS (
    SELECT state_code, CAST(count(*) AS BIGINT) AS cities,
           CAST(sum(total_population) AS BIGINT) AS total_population,
           CAST(sum(foreign_born_population) AS BIGINT) AS foreign_born_population,
           CAST(sum(american_indian_and_alaskan_native_population) AS BIGINT) AS american_indian_and_alaskan_native_population,
           CAST(sum(asian_population) AS BIGINT) AS asian_population,
           CAST(sum(black_or_african_american_population) AS BIGINT) AS black_or_african_american_population,
           CAST(sum(hispanic_or_latino_population) AS BIGINT) AS hispanic_or_latino_population,
           CAST(sum(white_population) AS BIGINT) AS white_population
    FROM (SELECT *, count(*) OVER (PARTITION BY city_id) AS n FROM dim_demographics) d
    WHERE n = 1 AND state_code IS NOT NULL
    GROUP BY state_code
)
SELECT a.state_code, a.airports, s.total_population, s.foreign_born_population
FROM (SELECT state_code, CAST(count(DISTINCT airport_id) AS BIGINT) AS airports FROM dim_airport
      WHERE country_code = 'US' AND state_code IS NOT NULL GROUP BY state_code) a
JOIN state_pop s ON s.state_code = a.state_code
