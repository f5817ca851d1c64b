-- Monthly temperature of each airport: mean of its three nearest locations at any distance.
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
places AS (
    SELECT DISTINCT city, latitude, longitude, CASE WHEN right(upper(trim(latitude)), 1) IN ('S', 'W') THEN -TRY_CAST(regexp_extract(upper(trim(latitude)), '^([0-9]+(?:\.[0-9]*)?)\s*[NSEW]$', 1) AS DOUBLE) WHEN right(upper(trim(latitude)), 1) IN ('N', 'E') THEN TRY_CAST(regexp_extract(upper(trim(latitude)), '^([0-9]+(?:\.[0-9]*)?)\s*[NSEW]$', 1) AS DOUBLE) END AS t_lat, CASE WHEN right(upper(trim(longitude)), 1) IN ('S', 'W') THEN -TRY_CAST(regexp_extract(upper(trim(longitude)), '^([0-9]+(?:\.[0-9]*)?)\s*[NSEW]$', 1) AS DOUBLE) WHEN right(upper(trim(longitude)), 1) IN ('N', 'E') THEN TRY_CAST(regexp_extract(upper(trim(longitude)), '^([0-9]+(?:\.[0-9]*)?)\s*[NSEW]$', 1) AS DOUBLE) END AS t_lon FROM dim_temperature
), pairs AS (
    SELECT a.airport_id, t.month, t.average_temperature, p.city, p.latitude, p.longitude,
           2 * 6371.0 * asin(sqrt(least(1.0, pow(sin((radians(p.t_lat) - radians(a.latitude)) / 2), 2) + cos(radians(a.latitude)) * cos(radians(p.t_lat)) * pow(sin((radians(p.t_lon) - radians(a.longitude)) / 2), 2)))) AS distance_km
    FROM (SELECT airport_id, latitude, longitude FROM dim_airport WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180) a
    CROSS JOIN places p
    JOIN dim_temperature t ON t.city = p.city AND t.latitude = p.latitude AND t.longitude = p.longitude
    WHERE p.t_lat IS NOT NULL AND p.t_lon IS NOT NULL
)
SELECT airport_id, month, avg(average_temperature) AS average_temperature, min(distance_km) AS nearest_km, max(distance_km) AS farthest_km
FROM (
    SELECT *, row_number() OVER (PARTITION BY airport_id, month ORDER BY distance_km, city, latitude, longitude) AS pos
    FROM pairs
) x WHERE pos <= 3
GROUP BY airport_id, month
