"""Finds every minimal key of a table: the smallest column sets that tell all rows apart.

Two rows that differ only in some columns prove that every key holds one of
these columns. From such differences follow the smallest sets that could still
be keys, and one pass over the table tests them all: a set that fails gives new
differences. This ends when all sets hold. Most sets are never tested, because
a known difference rules them out or a smaller key makes them needless.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows that are searched for differences before the whole table is.
FIRST_ROWS = 1000


def smallest_covers(differences: Iterable[int]) -> set[int]:
    """The minimal sets that share a member with every one of ``differences``; sets are bit masks."""
    covers = {0}
    for difference in differences:
        kept = {c for c in covers if c & difference}
        bits = [1 << i for i in range(difference.bit_length()) if difference >> i & 1]
        covers = kept | {c | bit for c in covers - kept for bit in bits}
        covers = {c for c in covers if not any(other != c and other & c == other for other in covers)}
    return covers


def _differences(df: DataFrame, candidates: list[int]) -> dict[int, set[int]]:
    """For each candidate that repeats in ``df``, the columns in which rows with equal values of it differ."""
    columns = df.columns
    sets = []
    for i, candidate in enumerate(candidates):
        values = F.struct(F.lit(i), *[F.col(c) for n, c in enumerate(columns) if candidate >> n & 1])
        # The values as JSON, nulls told from texts, are one type for all sets.
        sets.append(F.struct(F.lit(i).alias("i"), F.to_json(values, {"ignoreNullFields": "false"}).alias("value")))
    row = F.struct(*columns)
    repeated = (
        df.select(row.alias("row"), F.explode(F.array(*sets)).alias("set"))
        .groupBy("set")
        .agg(F.count(F.lit(1)).alias("n"), F.min("row").alias("a"), F.max("row").alias("b"))
        .where("n > 1")
    )
    mask = F.lit(0).cast("bigint")
    for n, c in enumerate(columns):
        mask += F.when(F.col("a")[c].eqNullSafe(F.col("b")[c]), 0).otherwise(1 << n)
    found: dict[int, set[int]] = {}
    for i, difference in repeated.select("set.i", mask.alias("mask")).distinct().collect():
        found.setdefault(candidates[i], set()).add(difference)
    return found


def minimal_keys(df: DataFrame) -> list[list[str]]:
    """All minimal keys of ``df``, each as column names in alphabetical order.

    Nulls equal each other and texts compare exactly. A table with two equal rows has no
    key. With fewer than two rows every column is one. At most 62 columns.
    """
    # Adding zero turns -0.0 into 0.0, which equals it but is written differently.
    df = df.select(*[(F.col(c) + 0.0).alias(c) if kind == "double" else F.col(c) for c, kind in df.dtypes])
    differences: set[int] = set()
    # Differences within a few rows rule out most sets, so that few passes over the whole table are left.
    for rows in (df.limit(FIRST_ROWS), df):
        proved: set[int] = set()
        while tested := (candidates := smallest_covers(differences)) - proved:
            failed = _differences(rows, sorted(tested))
            proved |= tested - failed.keys()
            differences |= set().union(*failed.values())
            if 0 in differences:
                return []
    if candidates == {0}:
        candidates = {1 << n for n in range(len(df.columns))}
    return sorted(sorted(c for n, c in enumerate(df.columns) if key >> n & 1) for key in candidates)
