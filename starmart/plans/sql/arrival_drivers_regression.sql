-- Least-squares fit of arrivals on temperature and foreign-born population.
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
fact AS (
    SELECT f.immigration_number, p.label AS city, f.state_code, f.port, f.month, f.year
    FROM (
        SELECT DISTINCT CAST(trunc(cicid) AS BIGINT) AS immigration_number, i94addr AS state_code, i94port AS port,
               CAST(trunc(i94mon) AS INTEGER) AS month, CAST(trunc(i94yr) AS INTEGER) AS year
        FROM i94_arrivals
    ) f
    LEFT JOIN ports p ON f.port = p.code
),
fact_keys AS (
    SELECT *, upper(trim(regexp_extract(city, '^(.*), ', 1))) AS label_city,
           trim(regexp_extract(city, ', ([^,]*)$', 1)) AS label_state
    FROM fact WHERE contains(city, ', ')
),
temp_readings AS (
    SELECT DISTINCT year(TRY_CAST(dt AS DATE)) AS year, month(TRY_CAST(dt AS DATE)) AS month,
           TRY_CAST(AverageTemperature AS DOUBLE) AS reading,
           City AS city, Country AS country, Latitude AS latitude, Longitude AS longitude
    FROM city_temperatures
    WHERE TRY_CAST(AverageTemperature AS DOUBLE) IS NOT NULL
      AND TRY_CAST(dt AS DATE) >= DATE '1990-01-01'
      AND Country = 'United States'
),
temp_means AS (
    SELECT city, country, latitude, longitude, month, avg(reading) AS average_temperature
    FROM temp_readings GROUP BY city, country, latitude, longitude, month
),
dim_temperature AS (
    SELECT CAST(row_number() OVER (ORDER BY country NULLS FIRST, city NULLS FIRST, latitude NULLS FIRST,
                                   longitude NULLS FIRST, month NULLS FIRST) AS BIGINT) AS temperature_id,
           city, country, latitude, longitude, CAST(month AS INTEGER) AS month, average_temperature
    FROM temp_means
),
single_temp AS (
    SELECT t.*, upper(trim(t.city)) AS name FROM dim_temperature t
    WHERE upper(trim(t.city)) IN (
        SELECT upper(trim(city)) FROM dim_temperature GROUP BY upper(trim(city))
        HAVING count(DISTINCT (latitude, longitude)) = 1)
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
fb AS (
    SELECT label_city, foreign_born_population FROM (
        SELECT upper(trim(city_name)) AS label_city, foreign_born_population,
               count(*) OVER (PARTITION BY upper(trim(city_name))) AS n FROM dim_demographics) x
    WHERE n = 1 AND foreign_born_population IS NOT NULL
), obs AS (
    SELECT CAST(a.arrivals AS DOUBLE) AS y, t.average_temperature AS x1, CAST(f.foreign_born_population AS DOUBLE) AS x2
    FROM (SELECT year, month, label_city, count(*) AS arrivals FROM fact_keys GROUP BY ALL) a
    JOIN single_temp t ON t.name = a.label_city AND t.month = a.month
    JOIN fb f ON f.label_city = a.label_city
), m AS (
    SELECT count(*) AS n, avg(y) AS my, avg(x1) AS m1, avg(x2) AS m2, var_pop(x1) AS v1, var_pop(x2) AS v2,
           covar_pop(x1, x2) AS c12, covar_pop(x1, y) AS c1y, covar_pop(x2, y) AS c2y FROM obs
), b AS (
    SELECT n, my, m1, m2,
           CASE WHEN n >= 3 AND v1 * v2 - c12 * c12 > 1e-12 * v1 * v2 THEN (c1y * v2 - c2y * c12) / (v1 * v2 - c12 * c12) END AS b1,
           CASE WHEN n >= 3 AND v1 * v2 - c12 * c12 > 1e-12 * v1 * v2 THEN (c2y * v1 - c1y * c12) / (v1 * v2 - c12 * c12) END AS b2
    FROM m
)
SELECT 'intercept' AS term, my - b1 * m1 - b2 * m2 AS coefficient, CAST(n AS BIGINT) AS observations FROM b
UNION ALL SELECT 'average_temperature', b1, n FROM b
UNION ALL SELECT 'foreign_born_population', b2, n FROM b
