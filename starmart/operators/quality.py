"""Data quality: reports as DataFrames, and gates that stop a bad build.

Each check returns a small report so it can be tested and stored; the gates
raise before a write, which keeps a bad run from replacing good output.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.relational import split_repeated, union_all


class MissingTableError(ValueError):
    """A table that should have been built does not exist."""


class EmptyTableError(ValueError):
    """A table was built but holds no rows."""


class NullKeyError(ValueError):
    """Key columns hold nulls."""


def require_table(name: str, df: DataFrame | None) -> DataFrame:
    """``df`` itself; raises ``MissingTableError`` when it was not built."""
    if df is None:
        raise MissingTableError(f"{name}: no such table was built")
    return df


def require_non_empty(name: str, df: DataFrame | None) -> None:
    """Raise ``MissingTableError`` for no table and ``EmptyTableError`` for no rows."""
    if require_table(name, df).isEmpty():
        raise EmptyTableError(f"{name}: the table was built without a single row")


def require_not_null(name: str, df: DataFrame, columns: Sequence[str]) -> None:
    """Raise ``NullKeyError`` when any of ``columns`` holds a null (one pass)."""
    if not columns:
        return
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns]).first().asDict()
    bad = {c: n for c, n in counts.items() if n}
    if bad:
        raise NullKeyError(f"{name} is not published: key columns hold nulls ({bad})")


def check_non_empty(tables: Mapping[str, DataFrame | None]) -> DataFrame:
    """``(table_name, rows, passed)`` per table; a missing table raises."""
    reports = [
        require_table(name, df)
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(name).alias("table_name"), "rows", (F.col("rows") > 0).alias("passed"))
        for name, df in tables.items()
    ]
    return union_all(reports)


def check_not_null(table_name: str, df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(table_name, column_name, violations, passed)`` for ``columns``, in one pass."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    stacked = counts.unpivot([], list(columns), "column_name", "violations")
    return stacked.select(
        F.lit(table_name).alias("table_name"),
        "column_name",
        F.col("violations").cast("bigint").alias("violations"),
        (F.col("violations") == 0).alias("passed"),
    )


def check_primary_key(table_name: str, df: DataFrame, key: str) -> DataFrame:
    """``(table_name, key_column, null_keys, repeated_keys, passed)`` for one key.

    One aggregation by key (partial counts on the map side), then a global sum.
    """
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    report = per_key.agg(
        F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("n"))), F.lit(0)).alias("null_keys"),
        F.count_if(F.col(key).isNotNull() & (F.col("n") > 1)).alias("repeated_keys"),
    )
    return report.select(
        F.lit(table_name).alias("table_name"),
        F.lit(key).alias("key_column"),
        F.col("null_keys").cast("bigint").alias("null_keys"),
        F.col("repeated_keys").cast("bigint").alias("repeated_keys"),
        ((F.col("null_keys") == 0) & (F.col("repeated_keys") == 0)).alias("passed"),
    )


def check_foreign_key(
    table_name: str, df: DataFrame, column: str, known: DataFrame, known_column: str = "code"
) -> DataFrame:
    """``(table_name, column_name, orphan_rows, orphan_values, passed)``.

    Non-null values of ``df.column`` with no equal value in ``known`` are
    orphans. The values are counted per value first, so the anti-join sees one
    row per distinct value, never the raw rows.
    """
    per_value = df.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("_v")).agg(
        F.count(F.lit(1)).alias("n")
    )
    codes = known.select(F.col(known_column).alias("_v")).distinct()
    orphans = per_value.join(codes, "_v", "left_anti")
    report = orphans.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("orphan_rows"),
        F.count(F.lit(1)).cast("bigint").alias("orphan_values"),
    )
    return report.select(
        F.lit(table_name).alias("table_name"),
        F.lit(column).alias("column_name"),
        "orphan_rows",
        "orphan_values",
        (F.col("orphan_rows") == 0).alias("passed"),
    )


def profile_nulls(table_name: str, df: DataFrame) -> DataFrame:
    """``(table_name, column_name, rows, nulls, null_share)`` over all columns, one pass.

    Only SQL nulls count: empty strings and NaN are values.
    """
    counts = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(df.columns)],
    )
    pairs = ", ".join(f"'{c}', _n{i}" for i, c in enumerate(df.columns))
    stacked = counts.selectExpr("_rows", f"stack({len(df.columns)}, {pairs}) as (column_name, nulls)")
    return stacked.select(
        F.lit(table_name).alias("table_name"),
        "column_name",
        F.col("_rows").cast("bigint").alias("rows"),
        F.col("nulls").cast("bigint").alias("nulls"),
        F.try_divide(F.col("nulls"), F.col("_rows")).cast("double").alias("null_share"),
    )


def profile_duplicates(table_name: str, df: DataFrame) -> DataFrame:
    """``(table_name, rows, distinct_rows, duplicates)``: exact repeats over all columns."""
    once, others = split_repeated(df)
    per_row = once.select(F.lit(1).cast("bigint").alias("_n")).unionByName(
        others.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n")).select("_n")
    )
    report = per_row.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("rows"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_rows"),
    )
    return report.select(
        F.lit(table_name).alias("table_name"),
        "rows",
        "distinct_rows",
        (F.col("rows") - F.col("distinct_rows")).alias("duplicates"),
    )
