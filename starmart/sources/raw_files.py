"""The raw inputs in their original file formats.

The source files are a comma CSV of city temperatures, a semicolon CSV of
city demographics (headers with spaces, such as ``Median Age``), a comma CSV
of airport codes, the code-description text file, and the monthly arrival
files. These readers bind columns by header name and return the same columns
as the Parquet tables of ``sources.tables``, so every job runs on either.
Quoted values may hold line breaks, so each delimited file is read by one task;
pass ``multi_line=False`` for a very large file that has none, to split it.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.sources.arrival_files import read_arrival_parquet, read_arrival_sas
from starmart.sources.files import scan_csv, scan_csv_delimited, scan_text_lines
from starmart.sources.tables import (
    AIRPORT_COLUMNS,
    AIRPORTS,
    ARRIVALS,
    DEMOGRAPHICS,
    LABEL_LINES,
    TEMPERATURE_COLUMNS,
    TEMPERATURES,
)

# Header of the demographics file and the column name each one becomes.
DEMOGRAPHIC_HEADERS = {
    "City": "city",
    "State": "state",
    "Median Age": "median_age",
    "Male Population": "male_population",
    "Female Population": "female_population",
    "Total Population": "total_population",
    "Number of Veterans": "number_of_veterans",
    "Foreign-born": "foreign_born",
    "Average Household Size": "average_household_size",
    "State Code": "state_code",
    "Race": "race",
    "Count": "count",
}


def read_temperature_csv(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    return scan_csv(spark, path, columns=TEMPERATURE_COLUMNS, multi_line=multi_line)


def read_demographics_csv(spark: SparkSession, path: str, sep: str = ";", multi_line: bool = True) -> DataFrame:
    raw = scan_csv_delimited(spark, path, sep=sep, columns=list(DEMOGRAPHIC_HEADERS), multi_line=multi_line)
    return raw.select(*[F.col(f"`{h}`").alias(c) for h, c in DEMOGRAPHIC_HEADERS.items()])


def read_airport_csv(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    return scan_csv(spark, path, columns=AIRPORT_COLUMNS, multi_line=multi_line)


def read_raw_files(spark: SparkSession, paths: Mapping[str, str], arrivals_format: str = "sas") -> dict[str, DataFrame]:
    """All five inputs from their original files, keyed like ``read_inputs``.

    ``paths`` names a file or folder per table (``city_temperatures``,
    ``city_demographics``, ``airport_codes``, ``label_lines``,
    ``i94_arrivals``). Arrival files are sas7bdat by default, or Parquet.
    """
    arrivals = (
        read_arrival_sas(spark, paths[ARRIVALS])
        if arrivals_format == "sas"
        else read_arrival_parquet(spark, paths[ARRIVALS])
    )
    return {
        TEMPERATURES: read_temperature_csv(spark, paths[TEMPERATURES]),
        DEMOGRAPHICS: read_demographics_csv(spark, paths[DEMOGRAPHICS]),
        AIRPORTS: read_airport_csv(spark, paths[AIRPORTS]),
        ARRIVALS: arrivals,
        LABEL_LINES: scan_text_lines(spark, paths[LABEL_LINES]),
    }
