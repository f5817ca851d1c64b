-- Typed staging of the arrival records.
SELECT CAST(trunc(cicid) AS BIGINT) AS cicid, CAST(trunc(i94yr) AS INTEGER) AS i94yr, CAST(trunc(i94mon) AS INTEGER) AS i94mon, CAST(trunc(i94cit) AS INTEGER) AS i94cit,
       CAST(trunc(i94res) AS INTEGER) AS i94res, i94port, DATE '1960-01-01' + CAST(trunc(arrdate) AS INTEGER) AS arrdate, CAST(trunc(i94mode) AS INTEGER) AS i94mode,
       i94addr, DATE '1960-01-01' + CAST(trunc(depdate) AS INTEGER) AS depdate, CAST(trunc(i94bir) AS INTEGER) AS i94bir, CAST(trunc(i94visa) AS INTEGER) AS i94visa,
       CAST(trunc(count) AS INTEGER) AS count, CAST(try_strptime(dtadfile, '%Y%m%d') AS DATE) AS dtadfile, visapost, occup, entdepa, entdepd,
       matflag, CAST(trunc(biryear) AS INTEGER) AS biryear, CAST(try_strptime(dtaddto, '%m%d%Y') AS DATE) AS dtaddto, gender, airline,
       CAST(trunc(admnum) AS BIGINT) AS admnum, fltno, visatype, source_file
FROM i94_arrivals
