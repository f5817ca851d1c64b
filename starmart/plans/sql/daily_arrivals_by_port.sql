-- Distinct record numbers per arrival day and port.
SELECT DATE '1960-01-01' + CAST(trunc(arrdate) AS INTEGER) AS arrival_date, i94port AS port, CAST(count(DISTINCT cicid) AS BIGINT) AS arrivals
FROM i94_arrivals WHERE arrdate IS NOT NULL GROUP BY ALL
