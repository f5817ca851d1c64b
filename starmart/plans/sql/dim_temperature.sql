-- Mean reading per US location and calendar month since 1990.
WITH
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
)
SELECT * FROM dim_temperature
