-- Per port and year: shares of air (1), sea (2) and land (3) records and their change from the year before.
WITH
records AS (SELECT DISTINCT * FROM i94_arrivals),
counts AS (
    SELECT i94port AS port, CAST(trunc(i94yr) AS INTEGER) AS year, CAST(count(*) AS BIGINT) AS arrivals,
           count(*) FILTER (WHERE CAST(trunc(i94mode) AS INTEGER) = 1) AS air,
           count(*) FILTER (WHERE CAST(trunc(i94mode) AS INTEGER) = 2) AS sea,
           count(*) FILTER (WHERE CAST(trunc(i94mode) AS INTEGER) = 3) AS land
    FROM records WHERE i94port IS NOT NULL GROUP BY ALL
),
shares AS (
    SELECT port, year, arrivals,
           CAST(air AS DOUBLE) / arrivals AS air_share,
           CAST(sea AS DOUBLE) / arrivals AS sea_share,
           CAST(land AS DOUBLE) / arrivals AS land_share
    FROM counts
)
SELECT s.port, s.year, s.arrivals, s.air_share, s.sea_share, s.land_share,
       s.air_share - p.air_share AS air_share_change,
       s.sea_share - p.sea_share AS sea_share_change,
       s.land_share - p.land_share AS land_share_change
FROM shares s
LEFT JOIN shares p ON p.port = s.port AND p.year = s.year - 1
