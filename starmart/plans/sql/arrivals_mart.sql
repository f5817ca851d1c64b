-- Arrivals per port and month with airport, city and climate columns.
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
dim_temperature AS (
    SELECT city, latitude, longitude, month, avg(reading) AS average_temperature
    FROM (
        SELECT DISTINCT year(TRY_CAST(dt AS DATE)) AS year, month(TRY_CAST(dt AS DATE)) AS month,
               TRY_CAST(AverageTemperature AS DOUBLE) AS reading, City AS city, Latitude AS latitude, Longitude AS longitude
        FROM city_temperatures
        WHERE TRY_CAST(dt AS DATE) >= DATE '1990-01-01' AND Country = 'United States'
          AND TRY_CAST(AverageTemperature AS DOUBLE) IS NOT NULL
    )
    GROUP BY ALL
),
keyed AS (
    SELECT f.year, f.month, f.port, f.city, a.airport_id, c.city_id,
           CASE WHEN contains(f.city, ', ') THEN upper(trim(regexp_extract(f.city, '^(.*), ', 1))) END AS label_city
    FROM fact f
    LEFT JOIN (SELECT iata_code, min(airport_id) AS airport_id FROM dim_airport WHERE iata_code IS NOT NULL GROUP BY iata_code) a
      ON f.port = a.iata_code
    LEFT JOIN (SELECT upper(trim(city_name)) AS k, state_code AS s, min(city_id) AS city_id FROM dim_demographics
               GROUP BY upper(trim(city_name)), state_code HAVING count(DISTINCT city_id) = 1) c
      ON c.k = CASE WHEN contains(f.city, ', ') THEN upper(trim(regexp_extract(f.city, '^(.*), ', 1))) END
     AND c.s = CASE WHEN contains(f.city, ', ') THEN trim(regexp_extract(f.city, ', ([^,]*)$', 1)) END
),
counted AS (
    SELECT year, month, port, city, airport_id, city_id, label_city, count(*) AS arrivals FROM keyed GROUP BY ALL
),
races AS (
    SELECT city_id, total_population, foreign_born_population,
           coalesce(american_indian_and_alaskan_native_population, 0) AS a, coalesce(asian_population, 0) AS b,
           coalesce(black_or_african_american_population, 0) AS c, coalesce(hispanic_or_latino_population, 0) AS d,
           coalesce(white_population, 0) AS e
    FROM dim_demographics
)
SELECT k.year, k.month, k.port, k.city, k.arrivals, k.airport_id, p.name AS airport_name, p.latitude, p.longitude,
       k.city_id, r.total_population, r.foreign_born_population, r.diversity, t.average_temperature
FROM counted k
LEFT JOIN dim_airport p USING (airport_id)
LEFT JOIN (
    SELECT city_id, any_value(total_population) AS total_population,
           any_value(foreign_born_population) AS foreign_born_population,
           any_value(CASE WHEN a + b + c + d + e <> 0 THEN
               1 - (a * a + b * b + c * c + d * d + e * e) / CAST((a + b + c + d + e) AS DOUBLE) ** 2 END) AS diversity
    FROM races GROUP BY city_id HAVING count(*) = 1
) r USING (city_id)
LEFT JOIN (
    SELECT upper(trim(city)) AS name, month, any_value(average_temperature) AS average_temperature
    FROM dim_temperature
    WHERE upper(trim(city)) IN (
        SELECT upper(trim(city)) FROM dim_temperature GROUP BY 1 HAVING count(DISTINCT (latitude, longitude)) = 1
    )
    GROUP BY ALL HAVING count(*) = 1
) t ON t.name = k.label_city AND t.month = k.month
