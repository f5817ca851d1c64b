"""Relational steps that Spark has no single call for."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.storage import checkpointed

#: Most row hashes that are sent to every executor.
MAX_REPEATED = 4_000_000


def rename_by_mapping(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename many columns at once; names not present are ignored."""
    return df.withColumnsRenamed({k: v for k, v in mapping.items() if k in df.columns})


def pivot_sum(
    df: DataFrame,
    keys: Sequence[str],
    category: str,
    value: str,
    values: Sequence[str] | None = None,
    names: Mapping[str, str] | None = None,
) -> DataFrame:
    """Long to wide: one column per category with the grouped sum.

    With ``values`` the columns are fixed and no discovery job runs; without
    them Spark finds the categories in the data. A missing cell is null.
    ``names`` renames the category columns.
    """
    grouped = df.groupBy(*keys)
    pivoted = (grouped.pivot(category, list(values)) if values is not None else grouped.pivot(category)).agg(
        F.sum(value)
    )
    return rename_by_mapping(pivoted, names or {})


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Rows of all frames, matched by column name."""
    frames = list(frames)
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def split_repeated(df: DataFrame, most: int = MAX_REPEATED) -> tuple[DataFrame, DataFrame]:
    """``df`` in two parts: rows that surely occur once, and all others, among them every row that repeats.

    Only a hash of each row is shuffled. Rows whose hash is unique stay where
    they were read. For tables that are read from files and repeat few rows; where more than
    ``most`` hashes repeat, the second part is the whole table.
    """
    # A null counts in the hash as if its column were absent: more hashes may agree, none that should differs.
    hashed = df.withColumn("_hash", F.xxhash64(*df.columns))
    repeated = checkpointed(hashed.groupBy("_hash").count().where(F.col("count") > 1).select("_hash"))
    if repeated.count() > most:
        return df.where(F.lit(False)), df
    repeated = F.broadcast(repeated)
    return hashed.join(repeated, "_hash", "left_anti").drop("_hash"), hashed.join(repeated, "_hash", "left_semi").drop("_hash")


def distinct_rows(df: DataFrame) -> DataFrame:
    """``df.distinct()`` for large tables that repeat few rows: only rows that may repeat are shuffled."""
    once, others = split_repeated(df)
    return once.unionByName(others.distinct())
