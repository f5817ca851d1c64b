-- Record numbers carried by several distinct rows.
SELECT CAST(trunc(cicid) AS BIGINT) AS immigration_number, CAST(sum(n) AS BIGINT) AS rows, CAST(count(*) AS BIGINT) AS distinct_rows
FROM (SELECT cicid, i94yr, i94mon, i94cit, i94res, i94port, arrdate, i94mode, i94addr, depdate, i94bir, i94visa, count,
             dtadfile, visapost, occup, entdepa, entdepd, matflag, biryear, dtaddto, gender, airline, admnum, fltno,
             visatype, source_file, count(*) AS n
      FROM i94_arrivals WHERE cicid IS NOT NULL GROUP BY ALL) r
GROUP BY CAST(trunc(cicid) AS BIGINT) HAVING count(*) > 1
