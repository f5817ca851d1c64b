"""Statistics as aggregate expressions: correlations, slopes, least squares.

All are plain Spark aggregates with map-side partial aggregation, so they run
over any number of rows without gathering them. The guarded forms return null
instead of failing when a side has no variance, also with ANSI mode on.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def guarded_corr(x: Column | str, y: Column | str) -> Column:
    """Pearson correlation (population form); null with no variance or < 2 rows.

    Rows where either side is null are left out of all three aggregates, so
    they see the same pairs.
    """
    xc, yc = _col(x), _col(y)
    both = xc.isNotNull() & yc.isNotNull()
    xs, ys = F.when(both, xc), F.when(both, yc)
    denom = F.stddev_pop(xs) * F.stddev_pop(ys)
    return F.when(
        (F.count(F.when(both, F.lit(1))) >= 2) & (denom > 0),
        F.try_divide(F.covar_pop(xs, ys), denom),
    )


def least_squares_two(
    df: DataFrame, y: str, x1: str, x2: str, relative_tolerance: float = 1e-12
) -> DataFrame:
    """Fit ``y = b0 + b1 * x1 + b2 * x2`` by least squares in one aggregation.

    Returns one row ``(b0, b1, b2, observations)`` from the centred normal
    equations. Coefficients are null with fewer than three observations or
    when the fit is not unique (the two inputs are collinear or constant).
    """
    rows = df.where(F.col(y).isNotNull() & F.col(x1).isNotNull() & F.col(x2).isNotNull())
    m = rows.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(y).alias("my"), F.avg(x1).alias("m1"), F.avg(x2).alias("m2"),
        F.var_pop(x1).alias("v1"), F.var_pop(x2).alias("v2"),
        F.covar_pop(x1, x2).alias("c12"), F.covar_pop(x1, y).alias("c1y"),
        F.covar_pop(x2, y).alias("c2y"),
    )
    det = F.col("v1") * F.col("v2") - F.col("c12") * F.col("c12")
    unique = (F.col("n") >= 3) & (det > F.lit(relative_tolerance) * F.col("v1") * F.col("v2"))
    b1 = F.when(unique, (F.col("c1y") * F.col("v2") - F.col("c2y") * F.col("c12")) / det)
    b2 = F.when(unique, (F.col("c2y") * F.col("v1") - F.col("c1y") * F.col("c12")) / det)
    return m.select(
        b1.alias("b1"), b2.alias("b2"), F.col("n").alias("observations"), "my", "m1", "m2"
    ).select(
        (F.col("my") - F.col("b1") * F.col("m1") - F.col("b2") * F.col("m2")).alias("b0"),
        "b1", "b2", "observations",
    )


def two_way_effect(rows: DataFrame, unit: str, period: str, x: str, y: str) -> float | None:
    """The coefficient of ``x`` in the least-squares fit of ``y`` on ``x``, an effect per ``unit`` and one per ``period``.

    None when the data do not determine it. Each row weighs the same, and
    ``unit`` and ``period`` together are unique. Units may be many: their
    effects go by taking each unit's means off. What is left are sums over
    pairs of periods, whose number grows with time alone; these are solved here.
    """
    own = Window.partitionBy(unit)
    x_value, y_value = (F.col(c).cast("double") for c in (x, y))
    centred = rows.select(
        unit, period, (x_value - F.avg(x_value).over(own)).alias("x"), (y_value - F.avg(y_value).over(own)).alias("y"),
        (1 / F.count(F.lit(1)).over(own)).alias("share"),
    )
    sums = centred.groupBy(period).agg(F.count(F.lit(1)).alias("n"), F.sum("x").alias("x"), F.sum("y").alias("y")).orderBy(period).collect()
    if not sums:
        return None
    total = centred.agg(F.sum(F.col("x") * F.col("x")).alias("xx"), F.sum(F.col("x") * F.col("y")).alias("xy")).first()
    at = {row[period]: i for i, row in enumerate(sums)}
    met = centred.select(unit, F.col(period).alias("_one"), "share").join(centred.select(unit, F.col(period).alias("_other")), unit)
    common = np.diag([float(row["n"]) for row in sums])
    for one, other, share in met.groupBy("_one", "_other").agg(F.sum("share")).toLocalIterator():
        common[at[one], at[other]] -= share
    sums_x, sums_y = (np.array([row[c] for row in sums]) for c in ("x", "y"))
    by_period = np.linalg.lstsq(common, np.column_stack([sums_x, sums_y]), rcond=1e-10)[0]
    left = total["xx"] - sums_x @ by_period[:, 0]
    if left <= 1e-9 * total["xx"]:
        return None
    return float((total["xy"] - sums_x @ by_period[:, 1]) / left)
