"""Quality reports over the warehouse tables and the raw inputs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.keys_found import minimal_keys
from starmart.operators.quality import (
    check_foreign_key,
    check_non_empty,
    check_not_null,
    check_primary_key,
    profile_duplicates,
    profile_nulls,
)
from starmart.operators.relational import union_all
from starmart.plans.warehouse import KEYS, NOT_NULL_COLUMNS
from starmart.sources.labels import list_codes
from starmart.storage import checkpointed

TABLE_ORDER = ["dim_temperature", "dim_demographics", "dim_airport", "dim_immigrant", "fact_immigration"]


def non_empty_report(tables: Mapping[str, DataFrame | None]) -> DataFrame:
    """``(table_name, rows, passed)`` for the five tables; a missing table raises."""
    return check_non_empty({name: tables.get(name) for name in TABLE_ORDER})


def not_null_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Nulls in the key columns of each table."""
    return union_all(check_not_null(name, tables[name], NOT_NULL_COLUMNS[name]) for name in TABLE_ORDER)


def primary_key_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Null and repeated values of each table's declared key."""
    return union_all(check_primary_key(name, tables[name], KEYS[name]) for name in TABLE_ORDER)


def referential_integrity_report(
    fact: DataFrame, airport: DataFrame, ports: DataFrame, lists: DataFrame
) -> DataFrame:
    """Fact ports, fact states and airport codes unknown to the code lists."""
    states = list_codes(lists, "addr_l")
    return union_all(
        [
            check_foreign_key("fact_immigration", fact, "port", ports),
            check_foreign_key("fact_immigration", fact, "state_code", states),
            check_foreign_key("dim_airport", airport, "iata_code", ports),
        ]
    )


def null_profile(inputs: Mapping[str, DataFrame]) -> DataFrame:
    """Nulls per column of every raw input table."""
    return union_all(profile_nulls(name, df) for name, df in inputs.items())


def duplicate_profile(inputs: Mapping[str, DataFrame]) -> DataFrame:
    """Exact repeated rows of every raw input table."""
    return union_all(profile_duplicates(name, df) for name, df in inputs.items())


def unmatched_airport_codes(airport: DataFrame, ports: DataFrame) -> DataFrame:
    """Airport codes missing from the port list, and port codes no airport holds."""
    from pyspark.sql import functions as F

    codes = airport.where(F.col("iata_code").isNotNull()).groupBy(F.col("iata_code").alias("code")).agg(
        F.count_distinct("airport_id").alias("airports")
    )
    port_codes = ports.select("code")
    airport_only = codes.join(port_codes, "code", "left_anti").select(
        F.lit("airport_only").alias("side"), "code", "airports"
    )
    port_only = port_codes.join(codes.select("code"), "code", "left_anti").select(
        F.lit("port_only").alias("side"), "code", F.lit(0).cast("bigint").alias("airports")
    )
    return airport_only.unionByName(port_only)


def discovered_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Every minimal key of each table, and whether its columns are free of nulls.

    Doubles are rounded to 9 decimals first, so that the order of a sum makes no difference.
    """
    rows = []
    for name, df in tables.items():
        df = df.select(*[F.round(c, 9).alias(c) if kind == "double" else F.col(c) for c, kind in df.dtypes])
        # Every pass tests several column sets, so the table is computed once.
        df = checkpointed(df)
        filled = df.agg(*[(F.count(c) == F.count(F.lit(1))).alias(c) for c in df.columns]).first()
        rows += [(name, ",".join(key), len(key), all(filled[c] for c in key)) for key in minimal_keys(df)]
    spark = next(iter(tables.values())).sparkSession
    return spark.createDataFrame(rows, "table_name string, key_columns string, column_count int, null_free boolean")
