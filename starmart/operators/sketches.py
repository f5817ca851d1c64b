"""Bounded-memory summaries: frequent items, distinct counts, quantiles, samples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def heavy_hitters(df: DataFrame, column: str, support: float = 0.01, tracked: int = 10_000) -> DataFrame:
    """Items holding at least ``support`` of all rows, with estimated counts.

    One pass keeps a frequent-items sketch of at most ``tracked`` items per
    task, however many items there are and however skewed they are. An estimate
    is never below the true count, and above it by at most ``2.7 / tracked`` of
    all rows. So every item at or above ``support`` is returned, provided that
    it exceeds twice that error. Null items count as rows and are not returned.
    Output ``(item, estimated_count)``.
    """
    name = "`" + column.replace("`", "``") + "`"
    summary = df.agg(
        F.expr(f"approx_top_k(cast({name} as string), {tracked}, {tracked})").alias("top"), F.count(F.lit(1)).alias("rows")
    )
    return (
        summary.select("rows", F.inline("top"))
        .where(F.col("item").isNotNull() & (F.col("count") >= support * F.col("rows")))
        .select("item", F.col("count").cast("double").alias("estimated_count"))
    )


def approx_quantiles(column: str, quantiles: list[float], accuracy: int = 10_000) -> Column:
    """Approximate quantiles of ``column`` as an array aggregate (a mergeable sketch).

    Each value is one present in the data; its rank error is at most
    ``1 / accuracy`` of the group's rows.
    """
    return F.percentile_approx(F.col(column), quantiles, accuracy)


def uniform_hash(*cols: Column | str, seed: int = 42) -> Column:
    """A repeatable pseudo-random number in [0, 1) from the given columns."""
    h = F.xxhash64(F.lit(seed), *[F.col(c) if isinstance(c, str) else c for c in cols])
    return F.pmod(h, F.lit(1 << 30)).cast("double") / float(1 << 30)
