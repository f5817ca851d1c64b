-- Correlation of airport arrivals with foreign-born population within 100 km.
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
lowest_airport AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY iata_code ORDER BY airport_id) AS pos
                   FROM dim_airport WHERE iata_code IS NOT NULL) x WHERE pos = 1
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
airports AS (
    SELECT a.airport_id, f.arrivals, a.latitude AS a_lat, a.longitude AS a_lon
    FROM lowest_airport a JOIN (SELECT port, count(*) AS arrivals FROM fact WHERE port IS NOT NULL GROUP BY port) f
      ON a.iata_code = f.port
    WHERE a.latitude IS NOT NULL AND a.longitude IS NOT NULL
), places AS (
    SELECT d.name, d.foreign_born_population, l.c_lat, l.c_lon
    FROM (SELECT * FROM (SELECT upper(trim(city_name)) AS name, foreign_born_population,
                                count(*) OVER (PARTITION BY upper(trim(city_name))) AS n
                         FROM dim_demographics WHERE foreign_born_population IS NOT NULL) x WHERE n = 1) d
    JOIN (SELECT DISTINCT name, CASE WHEN right(upper(trim(latitude)), 1) IN ('S', 'W') THEN -TRY_CAST(regexp_extract(upper(trim(latitude)), '^([0-9]+(?:\.[0-9]*)?)\s*[NSEW]$', 1) AS DOUBLE) WHEN right(upper(trim(latitude)), 1) IN ('N', 'E') THEN TRY_CAST(regexp_extract(upper(trim(latitude)), '^([0-9]+(?:\.[0-9]*)?)\s*[NSEW]$', 1) AS DOUBLE) END AS c_lat, CASE WHEN right(upper(trim(longitude)), 1) IN ('S', 'W') THEN -TRY_CAST(regexp_extract(upper(trim(longitude)), '^([0-9]+(?:\.[0-9]*)?)\s*[NSEW]$', 1) AS DOUBLE) WHEN right(upper(trim(longitude)), 1) IN ('N', 'E') THEN TRY_CAST(regexp_extract(upper(trim(longitude)), '^([0-9]+(?:\.[0-9]*)?)\s*[NSEW]$', 1) AS DOUBLE) END AS c_lon FROM single_temp) l ON l.name = d.name
    WHERE l.c_lat IS NOT NULL AND l.c_lon IS NOT NULL
), scored AS (
    SELECT a.airport_id, a.arrivals,
           coalesce((SELECT sum(p.foreign_born_population) FROM places p
                     WHERE 2 * 6371.0 * asin(sqrt(least(1.0, pow(sin((radians(p.c_lat) - radians(a.a_lat)) / 2), 2) + cos(radians(a.a_lat)) * cos(radians(p.c_lat)) * pow(sin((radians(p.c_lon) - radians(a.a_lon)) / 2), 2)))) <= 100.0), 0) AS foreign_born_nearby
    FROM airports a
)
SELECT CAST(count(*) AS BIGINT) AS airports, CASE WHEN count(*) >= 2 AND stddev_pop(arrivals) * stddev_pop(foreign_born_nearby) > 0 THEN covar_pop(arrivals, foreign_born_nearby) / (stddev_pop(arrivals) * stddev_pop(foreign_born_nearby)) END AS correlation FROM scored
