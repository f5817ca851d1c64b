"""Surrogate keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.storage import checkpointed


def surrogate_key(
    df: DataFrame, name: str, order: Sequence[Column | str], partitions: int | None = None
) -> DataFrame:
    """Number rows 1, 2, ... in ascending ``order`` (nulls first) as ``name``.

    The numbering is distributed: the rows are range-partitioned and sorted
    on ``order``, each partition counts its rows, the counts (one small row
    per partition) give each partition its offset, and every row adds its
    position inside the partition. No step brings all rows into one task.
    The sorted rows are checkpointed in the shared folder first, so the
    offsets and the numbered rows see the same partitions even after an
    executor is lost. The result is the same for any input partitioning when
    ``order`` is unique.
    """
    cols = [F.col(c).asc_nulls_first() if isinstance(c, str) else c for c in order]
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.repartitionByRange(n, *cols)
        .sortWithinPartitions(*cols)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_seq", F.monotonically_increasing_id())
    )
    ranged = checkpointed(ranged)
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"), F.min("_seq").alias("_first"))
    # One row per partition: ordering them in one task is bounded by the
    # partition count.
    offsets = sizes.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_rows").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    )
    numbered = ranged.join(F.broadcast(offsets.select("_part", "_offset", "_first")), "_part")
    return numbered.withColumn(
        name, (F.col("_offset") + F.col("_seq") - F.col("_first") + 1).cast("bigint")
    ).drop("_part", "_seq", "_offset", "_first")
