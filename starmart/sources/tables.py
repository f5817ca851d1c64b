"""Raw input tables and the columns each of them must carry.

The five raw inputs are read by column name from a folder holding one Parquet
dataset per table (``<folder>/<name>.parquet``). Only named columns are
selected, so Parquet scans read nothing else.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

ARRIVALS = "i94_arrivals"
LABEL_LINES = "label_lines"
AIRPORTS = "airport_codes"
DEMOGRAPHICS = "city_demographics"
TEMPERATURES = "city_temperatures"

RAW_TABLES = (TEMPERATURES, DEMOGRAPHICS, AIRPORTS, ARRIVALS, LABEL_LINES)

_D = T.DoubleType()
_S = T.StringType()

# Declared layout of the monthly arrival files, in file order.
ARRIVAL_COLUMNS: list[tuple[str, T.DataType]] = [
    ("cicid", _D), ("i94yr", _D), ("i94mon", _D), ("i94cit", _D), ("i94res", _D),
    ("i94port", _S), ("arrdate", _D), ("i94mode", _D), ("i94addr", _S), ("depdate", _D),
    ("i94bir", _D), ("i94visa", _D), ("count", _D), ("dtadfile", _S), ("visapost", _S),
    ("occup", _S), ("entdepa", _S), ("entdepd", _S), ("matflag", _S), ("biryear", _D),
    ("dtaddto", _S), ("gender", _S), ("airline", _S), ("admnum", _D), ("fltno", _S),
    ("visatype", _S), ("source_file", _S),
]
ARRIVAL_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in ARRIVAL_COLUMNS])

AIRPORT_COLUMNS = [
    "ident", "type", "name", "elevation_ft", "continent", "iso_country", "iso_region",
    "municipality", "gps_code", "iata_code", "local_code", "coordinates",
]
DEMOGRAPHIC_COLUMNS = [
    "city", "state", "median_age", "male_population", "female_population",
    "total_population", "number_of_veterans", "foreign_born", "average_household_size",
    "state_code", "race", "count",
]
TEMPERATURE_COLUMNS = [
    "dt", "AverageTemperature", "AverageTemperatureUncertainty", "City", "Country",
    "Latitude", "Longitude",
]
LABEL_COLUMNS = ["line_no", "line"]

COLUMNS = {
    ARRIVALS: [n for n, _ in ARRIVAL_COLUMNS],
    LABEL_LINES: LABEL_COLUMNS,
    AIRPORTS: AIRPORT_COLUMNS,
    DEMOGRAPHICS: DEMOGRAPHIC_COLUMNS,
    TEMPERATURES: TEMPERATURE_COLUMNS,
}


class MissingColumnsError(ValueError):
    """An input lacks columns the job needs."""


def require_columns(df: DataFrame, columns: list[str], what: str) -> DataFrame:
    """``df`` restricted to ``columns`` in that order; raises if any is missing."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise MissingColumnsError(f"{what} lacks required columns: {', '.join(missing)}")
    return df.select(*columns)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One raw table from ``folder``, with its declared columns only."""
    df = spark.read.parquet(table_path(folder, name))
    return require_columns(df, COLUMNS[name], name)


def read_inputs(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """All five raw tables of ``folder`` by name."""
    return {name: read_table(spark, folder, name) for name in RAW_TABLES}
