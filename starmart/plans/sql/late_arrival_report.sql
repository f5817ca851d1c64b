-- Late and undated rows per monthly file.
SELECT source_file, CAST(count(*) AS BIGINT) AS rows,
       CAST(count_if((DATE '1960-01-01' + CAST(trunc(arrdate) AS INTEGER)) < make_date(CAST(trunc(i94yr) AS INTEGER), CAST(trunc(i94mon) AS INTEGER), 1)) AS BIGINT) AS late_rows,
       CAST(count_if(arrdate IS NULL) AS BIGINT) AS null_arrival_rows,
       count_if((DATE '1960-01-01' + CAST(trunc(arrdate) AS INTEGER)) < make_date(CAST(trunc(i94yr) AS INTEGER), CAST(trunc(i94mon) AS INTEGER), 1)) / count(*) AS late_share
FROM i94_arrivals GROUP BY source_file
