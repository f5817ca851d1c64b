"""Idempotent micro-batch writes for the streaming jobs.

The streaming jobs keep their deduplication state in the sink tables
themselves, not in the state store: each micro-batch appends only the rows
its target partitions do not hold yet (a null-safe anti-join against those
partitions, which are named in the scan's filter, so no others are read), then recounts the touched
partitions. State therefore lives in shared storage, grows with the table and
not with executor memory, and a micro-batch that is replayed after a failure
appends nothing twice.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart import storage


def _null_safe_match(left: DataFrame, right: DataFrame, columns: Sequence[str]) -> Column:
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in columns])


def stored_partitions(
    spark: SparkSession, path: str, schema: T.StructType, touched: Sequence[Row], partition_columns: Sequence[str]
) -> DataFrame:
    """The stored rows of the ``touched`` partitions; no other partition is read."""
    wanted = [
        reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.lit(row[c])) for c in partition_columns]) for row in touched
    ]
    stored = spark.read.schema(schema).parquet(path).select(*schema.fieldNames())
    return stored.where(reduce(lambda a, b: a | b, wanted, F.lit(False)))


def append_new_rows(
    rows: DataFrame,
    path: str,
    schema: T.StructType,
    partition_columns: Sequence[str],
    complete: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> list[Row]:
    """Append the distinct ``rows`` that ``path`` does not hold; return the touched partitions.

    ``rows`` must have the columns of ``schema``, except those that ``complete`` adds
    to the distinct rows because they follow from the others. Rows equal to stored ones
    (nulls equal) are skipped, so the table holds each distinct row once. A micro-batch is
    read twice, each time with all its columns: a stream selects those it needs beforehand.
    """
    spark = rows.sparkSession
    cols = schema.fieldNames()
    # One row per partition the batch touches: bounded by the months in one batch.
    touched = rows.select(*partition_columns).distinct().collect()
    new_rows = complete(rows.select(*[c for c in cols if c in rows.columns]).distinct()).select(*cols)
    # Any folder counts: a commit that stopped half-way leaves rows without a marker.
    if storage.path_exists(spark, path):
        stored = stored_partitions(spark, path, schema, touched, partition_columns)
        new_rows = new_rows.join(stored, _null_safe_match(new_rows, stored, cols), "left_anti")
    # A month gets a few files, as many as its size asks for, and not one from every task.
    new_rows.hint("rebalance", *partition_columns).write.mode("append").partitionBy(*partition_columns).parquet(path)
    return touched


def recount_partitions(
    spark: SparkSession,
    keys_path: str,
    keys_schema: T.StructType,
    touched: Sequence[Row],
    partition_columns: Sequence[str],
    group_columns: Sequence[str],
    counts_path: str,
) -> None:
    """Rewrite the counts of the touched partitions from the stored distinct keys.

    Counts are rows of the key table per ``group_columns``; only the touched
    partitions are read and replaced (dynamic partition overwrite).
    """
    keys = stored_partitions(spark, keys_path, keys_schema, touched, partition_columns)
    counts = keys.groupBy(*group_columns).agg(F.count(F.lit(1)).alias("arrivals"))
    (
        counts.repartition(*partition_columns)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_columns)
        .parquet(counts_path)
    )
