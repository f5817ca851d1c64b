-- Distinct records per arrival month and port, at most four months late.
SELECT CAST(year(d) AS INTEGER) AS arrival_year, CAST(month(d) AS INTEGER) AS arrival_month, port, CAST(count(DISTINCT cicid) AS BIGINT) AS arrivals
FROM (SELECT DATE '1960-01-01' + CAST(trunc(arrdate) AS INTEGER) AS d, i94port AS port, cicid, i94yr, i94mon FROM i94_arrivals WHERE arrdate IS NOT NULL) r
WHERE (CAST(trunc(i94yr) AS INTEGER) * 12 + CAST(trunc(i94mon) AS INTEGER)) - (year(d) * 12 + month(d)) BETWEEN 0 AND 4
GROUP BY ALL
