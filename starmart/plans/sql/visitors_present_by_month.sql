-- Visitors in the country at each reporting month's end, per address state.
WITH
months AS (
    SELECT DISTINCT CAST(trunc(i94yr) AS INTEGER) AS year, CAST(trunc(i94mon) AS INTEGER) AS month
    FROM i94_arrivals WHERE trunc(i94mon) BETWEEN 1 AND 12
),
ends AS (
    SELECT year, month, date_diff('day', DATE '1960-01-01', last_day(make_date(year, month, 1))) AS day FROM months
),
records AS (SELECT DISTINCT * FROM i94_arrivals WHERE arrdate IS NOT NULL)
SELECT year, month, i94addr AS state_code,
       count(*) FILTER (WHERE trunc(depdate) > day) AS present,
       count(*) FILTER (WHERE depdate IS NULL) AS open_stays
FROM ends JOIN records ON trunc(arrdate) <= day AND (depdate IS NULL OR trunc(depdate) > day)
GROUP BY ALL
