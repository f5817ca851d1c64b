"""Sinks: Parquet (plain and partitioned), JSON, catalog tables, month refresh."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from starmart.storage import new_version


def sink_parquet(df: DataFrame, path: str) -> None:
    """Write ``df`` as Parquet, replacing the folder."""
    df.write.mode("overwrite").parquet(path)


def sink_parquet_partitioned(
    df: DataFrame, path: str, columns: Sequence[str], files_per_partition: bool = True
) -> None:
    """Write ``df`` as Parquet in one folder per value of ``columns``, replacing the table.

    With ``files_per_partition`` the rows are first clustered on the partition
    columns, so each folder gets one file rather than one from every task.
    Use it for tables whose partitions are small and bounded (a dimension per
    city); leave it off where one partition can hold a large share of rows.
    """
    cols = list(columns)
    if files_per_partition:
        # A stated number: Spark would join small parts, and one task would then write every folder.
        df = df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *cols)
    # Static, whatever the session says: partitions absent from the new rows must go.
    df.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(*cols).parquet(path)


def read_parquet(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read Parquet written by these sinks with its declared schema and column order.

    Partition values come back as the declared types (``'007'`` stays text)
    because the schema is given.
    """
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def sink_json(df: DataFrame, path: str) -> None:
    """Write line-delimited JSON, one object per row, nulls written as null."""
    df.write.mode("overwrite").option("ignoreNullFields", False).json(path)


def read_json(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read line-delimited JSON with a declared schema."""
    return spark.read.schema(schema).option("mode", "FAILFAST").json(path)


def sink_sql_table(df: DataFrame, name: str, folder: str, check: Callable[[DataFrame], object] | None = None) -> DataFrame:
    """Publish ``df`` as catalog table ``name``, and return the table as written.

    The rows go to a new folder below ``folder``; ``check`` may raise on what
    was written there. Only then the catalog is pointed to it, so a write that
    runs or fails leaves the previous table readable. Earlier folders stay for
    queries that still read them. Where the columns changed, the catalog entry
    is made anew. A managed table of this name is left alone, as dropping it would delete its rows.
    """
    spark, version = df.sparkSession, new_version(folder)
    df.write.parquet(version)
    written = spark.read.parquet(version)
    if check is not None:
        check(written)
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType == "MANAGED":
            raise ValueError(f"{name} is a managed table")
        if spark.table(name).schema == written.schema:
            spark.sql(f"ALTER TABLE {name} SET LOCATION '{version}'")
            spark.catalog.refreshTable(name)
            return written
        spark.sql(f"DROP TABLE {name}")
    spark.catalog.createTable(name, path=version, source="parquet")
    return written


def refresh_periods(df: DataFrame, path: str, columns: Sequence[str] = ("year", "month")) -> None:
    """Replace the partitions of ``path`` present in ``df``; keep all others.

    Dynamic partition overwrite: a batch holding whole months replaces exactly
    those months, so loading the same batch twice changes nothing. The rows
    are written as they come (not clustered by month), so a month holding a
    large share of the batch is written by many tasks, not one.
    """
    cols = list(columns)
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*cols)
        .parquet(path)
    )
