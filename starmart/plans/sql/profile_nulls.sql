-- Nulls per column of every raw input table.
SELECT 'city_temperatures' AS table_name, 'dt' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count_if("dt" IS NULL) AS BIGINT) AS nulls, count_if("dt" IS NULL) / count(*) AS null_share FROM city_temperatures
UNION ALL SELECT 'city_temperatures' AS table_name, 'AverageTemperature' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count_if("AverageTemperature" IS NULL) AS BIGINT) AS nulls, count_if("AverageTemperature" IS NULL) / count(*) AS null_share FROM city_temperatures
UNION ALL SELECT 'city_temperatures' AS table_name, 'AverageTemperatureUncertainty' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count_if("AverageTemperatureUncertainty" IS NULL) AS BIGINT) AS nulls, count_if("AverageTemperatureUncertainty" IS NULL) / count(*) AS null_share FROM city_temperatures
UNION ALL SELECT 'city_temperatures' AS table_name, 'City' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count_if("City" IS NULL) AS BIGINT) AS nulls, count_if("City" IS NULL) / count(*) AS null_share FROM city_temperatures
UNION ALL SELECT 'city_temperatures' AS table_name, 'Country' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count_if("Country" IS NULL) AS BIGINT) AS nulls, count_if("Country" IS NULL) / count(*) AS null_share FROM city_temperatures
UNION ALL SELECT 'city_temperatures' AS table_name, 'Latitude' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count_if("Latitude" IS NULL) AS BIGINT) AS nulls, count_if("Latitude" IS NULL) / count(*) AS null_share FROM city_temperatures
UNION ALL SELECT 'city_temperatures' AS table_name, 'Longitude' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count_if("Longitude" IS NULL) AS BIGINT) AS nulls, count_if("Longitude" IS NULL) / count(*) AS null_share FROM city_temperatures
UNION ALL SELECT 'city_demographics' AS table_name, 'city' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count_if("city" IS NULL) AS BIGINT) AS nulls, count_if("city" IS NULL) / count(*) AS null_share FROM city_demographics
UNION ALL SELECT 'city_demographics' AS table_name, 'state' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count_if("state" IS NULL) AS BIGINT) AS nulls, count_if("state" IS NULL) / count(*) AS null_share FROM city_demographics
UNION ALL SELECT 'city_demographics' AS table_name, 'median_age' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count_if("median_age" IS NULL) AS BIGINT) AS nulls, count_if("median_age" IS NULL) / count(*) AS null_share FROM city_demographics
UNION ALL SELECT 'city_demographics' AS table_name, 'male_population' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count_if("male_population" IS NULL) AS BIGINT) AS nulls, count_if("male_population" IS NULL) / count(*) AS null_share FROM city_demographics
UNION ALL SELECT 'city_demographics' AS table_name, 'female_population' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count_if("female_population" IS NULL) AS BIGINT) AS nulls, count_if("female_population" IS NULL) / count(*) AS null_share FROM city_demographics
UNION ALL SELECT 'city_demographics' AS table_name, 'total_population' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count_if("total_population" IS NULL) AS BIGINT) AS nulls, count_if("total_population" IS NULL) / count(*) AS null_share FROM city_demographics
UNION ALL SELECT 'city_demographics' AS table_name, 'number_of_veterans' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count_if("number_of_veterans" IS NULL) AS BIGINT) AS nulls, count_if("number_of_veterans" IS NULL) / count(*) AS null_share FROM city_demographics
UNION ALL SELECT 'city_demographics' AS table_name, 'foreign_born' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count_if("foreign_born" IS NULL) AS BIGINT) AS nulls, count_if("foreign_born" IS NULL) / count(*) AS null_share FROM city_demographics
UNION ALL SELECT 'city_demographics' AS table_name, 'average_household_size' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count_if("average_household_size" IS NULL) AS BIGINT) AS nulls, count_if("average_household_size" IS NULL) / count(*) AS null_share FROM city_demographics
UNION ALL SELECT 'city_demographics' AS table_name, 'state_code' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count_if("state_code" IS NULL) AS BIGINT) AS nulls, count_if("state_code" IS NULL) / count(*) AS null_share FROM city_demographics
UNION ALL SELECT 'city_demographics' AS table_name, 'race' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count_if("race" IS NULL) AS BIGINT) AS nulls, count_if("race" IS NULL) / count(*) AS null_share FROM city_demographics
UNION ALL SELECT 'city_demographics' AS table_name, 'count' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count_if("count" IS NULL) AS BIGINT) AS nulls, count_if("count" IS NULL) / count(*) AS null_share FROM city_demographics
UNION ALL SELECT 'airport_codes' AS table_name, 'ident' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count_if("ident" IS NULL) AS BIGINT) AS nulls, count_if("ident" IS NULL) / count(*) AS null_share FROM airport_codes
UNION ALL SELECT 'airport_codes' AS table_name, 'type' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count_if("type" IS NULL) AS BIGINT) AS nulls, count_if("type" IS NULL) / count(*) AS null_share FROM airport_codes
UNION ALL SELECT 'airport_codes' AS table_name, 'name' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count_if("name" IS NULL) AS BIGINT) AS nulls, count_if("name" IS NULL) / count(*) AS null_share FROM airport_codes
UNION ALL SELECT 'airport_codes' AS table_name, 'elevation_ft' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count_if("elevation_ft" IS NULL) AS BIGINT) AS nulls, count_if("elevation_ft" IS NULL) / count(*) AS null_share FROM airport_codes
UNION ALL SELECT 'airport_codes' AS table_name, 'continent' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count_if("continent" IS NULL) AS BIGINT) AS nulls, count_if("continent" IS NULL) / count(*) AS null_share FROM airport_codes
UNION ALL SELECT 'airport_codes' AS table_name, 'iso_country' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count_if("iso_country" IS NULL) AS BIGINT) AS nulls, count_if("iso_country" IS NULL) / count(*) AS null_share FROM airport_codes
UNION ALL SELECT 'airport_codes' AS table_name, 'iso_region' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count_if("iso_region" IS NULL) AS BIGINT) AS nulls, count_if("iso_region" IS NULL) / count(*) AS null_share FROM airport_codes
UNION ALL SELECT 'airport_codes' AS table_name, 'municipality' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count_if("municipality" IS NULL) AS BIGINT) AS nulls, count_if("municipality" IS NULL) / count(*) AS null_share FROM airport_codes
UNION ALL SELECT 'airport_codes' AS table_name, 'gps_code' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count_if("gps_code" IS NULL) AS BIGINT) AS nulls, count_if("gps_code" IS NULL) / count(*) AS null_share FROM airport_codes
UNION ALL SELECT 'airport_codes' AS table_name, 'iata_code' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count_if("iata_code" IS NULL) AS BIGINT) AS nulls, count_if("iata_code" IS NULL) / count(*) AS null_share FROM airport_codes
UNION ALL SELECT 'airport_codes' AS table_name, 'local_code' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count_if("local_code" IS NULL) AS BIGINT) AS nulls, count_if("local_code" IS NULL) / count(*) AS null_share FROM airport_codes
UNION ALL SELECT 'airport_codes' AS table_name, 'coordinates' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count_if("coordinates" IS NULL) AS BIGINT) AS nulls, count_if("coordinates" IS NULL) / count(*) AS null_share FROM airport_codes
UNION ALL SELECT 'i94_arrivals' AS table_name, 'cicid' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count_if("cicid" IS NULL) AS BIGINT) AS nulls, count_if("cicid" IS NULL) / count(*) AS null_share FROM i94_arrivals
UNION ALL SELECT 'i94_arrivals' AS table_name, 'i94yr' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count_if("i94yr" IS NULL) AS BIGINT) AS nulls, count_if("i94yr" IS NULL) / count(*) AS null_share FROM i94_arrivals
UNION ALL SELECT 'i94_arrivals' AS table_name, 'i94mon' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count_if("i94mon" IS NULL) AS BIGINT) AS nulls, count_if("i94mon" IS NULL) / count(*) AS null_share FROM i94_arrivals
UNION ALL SELECT 'i94_arrivals' AS table_name, 'i94cit' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count_if("i94cit" IS NULL) AS BIGINT) AS nulls, count_if("i94cit" IS NULL) / count(*) AS null_share FROM i94_arrivals
UNION ALL SELECT 'i94_arrivals' AS table_name, 'i94res' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count_if("i94res" IS NULL) AS BIGINT) AS nulls, count_if("i94res" IS NULL) / count(*) AS null_share FROM i94_arrivals
UNION ALL SELECT 'i94_arrivals' AS table_name, 'i94port' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count_if("i94port" IS NULL) AS BIGINT) AS nulls, count_if("i94port" IS NULL) / count(*) AS null_share FROM i94_arrivals
UNION ALL SELECT 'i94_arrivals' AS table_name, 'arrdate' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count_if("arrdate" IS NULL) AS BIGINT) AS nulls, count_if("arrdate" IS NULL) / count(*) AS null_share FROM i94_arrivals
UNION ALL SELECT 'i94_arrivals' AS table_name, 'i94mode' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count_if("i94mode" IS NULL) AS BIGINT) AS nulls, count_if("i94mode" IS NULL) / count(*) AS null_share FROM i94_arrivals
UNION ALL SELECT 'i94_arrivals' AS table_name, 'i94addr' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count_if("i94addr" IS NULL) AS BIGINT) AS nulls, count_if("i94addr" IS NULL) / count(*) AS null_share FROM i94_arrivals
UNION ALL SELECT 'i94_arrivals' AS table_name, 'depdate' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count_if("depdate" IS NULL) AS BIGINT) AS nulls, count_if("depdate" IS NULL) / count(*) AS null_share FROM i94_arrivals
UNION ALL SELECT 'i94_arrivals' AS table_name, 'i94bir' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count_if("i94bir" IS NULL) AS BIGINT) AS nulls, count_if("i94bir" IS NULL) / count(*) AS null_share FROM i94_arrivals
UNION ALL SELECT 'i94_arrivals' AS table_name, 'i94visa' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count_if("i94visa" IS NULL) AS BIGINT) AS nulls, count_if("i94visa" IS NULL) / count(*) AS null_share FROM i94_arrivals
UNION ALL SELECT 'i94_arrivals' AS table_name, 'count' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count_if("count" IS NULL) AS BIGINT) AS nulls, count_if("count" IS NULL) / count(*) AS null_share FROM i94_arrivals
UNION ALL SELECT 'i94_arrivals' AS table_name, 'dtadfile' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count_if("dtadfile" IS NULL) AS BIGINT) AS nulls, count_if("dtadfile" IS NULL) / count(*) AS null_share FROM i94_arrivals
UNION ALL SELECT 'i94_arrivals' AS table_name, 'visapost' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count_if("visapost" IS NULL) AS BIGINT) AS nulls, count_if("visapost" IS NULL) / count(*) AS null_share FROM i94_arrivals
UNION ALL SELECT 'i94_arrivals' AS table_name, 'occup' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count_if("occup" IS NULL) AS BIGINT) AS nulls, count_if("occup" IS NULL) / count(*) AS null_share FROM i94_arrivals
UNION ALL SELECT 'i94_arrivals' AS table_name, 'entdepa' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count_if("entdepa" IS NULL) AS BIGINT) AS nulls, count_if("entdepa" IS NULL) / count(*) AS null_share FROM i94_arrivals
UNION ALL SELECT 'i94_arrivals' AS table_name, 'entdepd' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count_if("entdepd" IS NULL) AS BIGINT) AS nulls, count_if("entdepd" IS NULL) / count(*) AS null_share FROM i94_arrivals
UNION ALL SELECT 'i94_arrivals' AS table_name, 'matflag' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count_if("matflag" IS NULL) AS BIGINT) AS nulls, count_if("matflag" IS NULL) / count(*) AS null_share FROM i94_arrivals
UNION ALL SELECT 'i94_arrivals' AS table_name, 'biryear' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count_if("biryear" IS NULL) AS BIGINT) AS nulls, count_if("biryear" IS NULL) / count(*) AS null_share FROM i94_arrivals
UNION ALL SELECT 'i94_arrivals' AS table_name, 'dtaddto' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count_if("dtaddto" IS NULL) AS BIGINT) AS nulls, count_if("dtaddto" IS NULL) / count(*) AS null_share FROM i94_arrivals
UNION ALL SELECT 'i94_arrivals' AS table_name, 'gender' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count_if("gender" IS NULL) AS BIGINT) AS nulls, count_if("gender" IS NULL) / count(*) AS null_share FROM i94_arrivals
UNION ALL SELECT 'i94_arrivals' AS table_name, 'airline' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count_if("airline" IS NULL) AS BIGINT) AS nulls, count_if("airline" IS NULL) / count(*) AS null_share FROM i94_arrivals
UNION ALL SELECT 'i94_arrivals' AS table_name, 'admnum' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count_if("admnum" IS NULL) AS BIGINT) AS nulls, count_if("admnum" IS NULL) / count(*) AS null_share FROM i94_arrivals
UNION ALL SELECT 'i94_arrivals' AS table_name, 'fltno' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count_if("fltno" IS NULL) AS BIGINT) AS nulls, count_if("fltno" IS NULL) / count(*) AS null_share FROM i94_arrivals
UNION ALL SELECT 'i94_arrivals' AS table_name, 'visatype' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count_if("visatype" IS NULL) AS BIGINT) AS nulls, count_if("visatype" IS NULL) / count(*) AS null_share FROM i94_arrivals
UNION ALL SELECT 'i94_arrivals' AS table_name, 'source_file' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count_if("source_file" IS NULL) AS BIGINT) AS nulls, count_if("source_file" IS NULL) / count(*) AS null_share FROM i94_arrivals
UNION ALL SELECT 'label_lines' AS table_name, 'line_no' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count_if("line_no" IS NULL) AS BIGINT) AS nulls, count_if("line_no" IS NULL) / count(*) AS null_share FROM label_lines
UNION ALL SELECT 'label_lines' AS table_name, 'line' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count_if("line" IS NULL) AS BIGINT) AS nulls, count_if("line" IS NULL) / count(*) AS null_share FROM label_lines
