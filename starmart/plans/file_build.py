"""The warehouse built from the original files, and a profile of what was written."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.relational import union_all
from starmart.operators.sinks import sink_parquet
from starmart.plans.build import BUILD_ORDER, build_warehouse, read_back
from starmart.sources.raw_files import read_raw_files
from starmart.sources.tables import ARRIVAL_SCHEMA, ARRIVALS


def build_warehouse_from_files(spark: SparkSession, paths: Mapping[str, str], out_root: str) -> DataFrame:
    """Build, check and write the five tables from delimited text, the code file and sas7bdat files.

    ``paths`` names a file or folder per input (see ``read_raw_files``). The
    arrival files are decoded once, into ``staged_arrivals`` below
    ``out_root``, since two tables are built from them. Returns the profile of
    the written tables.
    """
    inputs = read_raw_files(spark, paths)
    staged = f"{out_root}/staged_arrivals"
    sink_parquet(inputs[ARRIVALS], staged)
    inputs[ARRIVALS] = spark.read.schema(ARRIVAL_SCHEMA).parquet(staged)
    build_warehouse(spark, inputs, out_root)
    return union_all([column_profile(name, read_back(spark, out_root, name)) for name in BUILD_ORDER])


def column_profile(table_name: str, df: DataFrame) -> DataFrame:
    """``table_name, column_name, rows, nulls, distinct_values``, one row per column.

    Distinct values are exact and leave out nulls; they are null for doubles.
    """
    counts = [F.count(F.lit(1)).alias("rows")]
    for name, kind in df.dtypes:
        counts.append(F.count(name).alias(f"{name} filled"))
        if kind != "double":
            counts.append(F.count_distinct(name).alias(f"{name} distinct"))
    columns = [
        F.struct(
            F.lit(name).alias("column_name"),
            (F.col("rows") - F.col(f"{name} filled")).alias("nulls"),
            (F.lit(None) if kind == "double" else F.col(f"{name} distinct")).cast("bigint").alias("distinct_values"),
        )
        for name, kind in df.dtypes
    ]
    profile = df.agg(*counts).select("rows", F.explode(F.array(*columns)).alias("c"))
    return profile.select(F.lit(table_name).alias("table_name"), "c.column_name", "rows", "c.nulls", "c.distinct_values")
