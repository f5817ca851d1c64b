"""Joins: code lookups and the geographic radius join."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.geo import EARTH_RADIUS_KM, haversine_km

# Kilometres per degree of latitude on the mean sphere.
KM_PER_DEGREE = EARTH_RADIUS_KM * math.pi / 180.0


# Largest lookup broadcast after a size check.
MAX_BROADCAST_ROWS = 200_000


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``df`` with a broadcast hint when it holds at most ``max_rows`` rows.

    The size is checked with a count capped at ``max_rows + 1`` rows; a larger
    table is returned as is, and the join falls back to a shuffle join.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def lookup_enrich(
    df: DataFrame,
    key: Column | str,
    lookup: DataFrame,
    lookup_key: str,
    value: str,
    alias: str,
    max_lookup_rows: int | None = None,
) -> DataFrame:
    """Add ``alias`` = ``lookup.value`` where ``lookup.lookup_key`` equals ``key``.

    Every row of ``df`` is kept; null or unknown keys give null. ``lookup``
    must be unique on ``lookup_key``, so the row count never changes. When the
    caller states a proven bound ``max_lookup_rows`` (such as the fixed line
    range of the port list), the lookup is broadcast and the big side is not
    shuffled; otherwise adaptive execution picks the strategy from its
    measured size.
    """
    key_col = F.col(key) if isinstance(key, str) else key
    right = lookup.select(F.col(lookup_key).alias("_lookup_key"), F.col(value).alias(alias))
    if max_lookup_rows is not None:
        right = F.broadcast(right)
    joined = df.join(right, key_col == F.col("_lookup_key"), "left")
    return joined.drop("_lookup_key")


def within_radius(
    left: DataFrame,
    right: DataFrame,
    radius_km: float,
    left_coords: tuple[str, str] = ("latitude", "longitude"),
    right_coords: tuple[str, str] = ("latitude", "longitude"),
    distance: str = "distance_km",
) -> DataFrame:
    """All (left, right) pairs at most ``radius_km`` apart, with their distance.

    A grid join, never a cross product: both sides get cells of
    ``cell_deg`` degrees (at least the radius in degrees of latitude). A right
    point sits in its one cell; a left point is copied to every cell its circle
    touches, with the longitude span widened by latitude and wrapping at the
    date line. The equi-join on cells finds candidates, the haversine distance
    keeps the true matches. Each pair appears once. Coordinates must be
    non-null degrees. Columns of both sides are kept; their names must differ.
    """
    r_deg = radius_km / KM_PER_DEGREE
    # Cells of at least one degree and at least the radius, dividing 360 evenly.
    n_lon = max(1, int(360.0 // max(1.0, r_deg)))
    cell = 360.0 / n_lon
    llat, llon = (F.col(c) for c in left_coords)
    rlat, rlon = (F.col(c) for c in right_coords)

    def lon_cell(lon: Column) -> Column:
        return F.pmod(F.floor((lon + 180.0) / cell), F.lit(n_lon))

    # Half-width in longitude of the circle at this latitude; the whole circle
    # of longitudes near the poles.
    lat_rad = F.radians(llat)
    reach_pole = (F.abs(llat) + r_deg) >= 90.0
    ratio = F.sin(F.lit(radius_km / EARTH_RADIUS_KM)) / F.cos(lat_rad)
    dlon = F.when(reach_pole | (ratio >= 1.0), F.lit(180.0)).otherwise(F.degrees(F.asin(ratio)))
    lat_cells = F.sequence(F.floor((llat - r_deg + 90.0) / cell), F.floor((llat + r_deg + 90.0) / cell))
    lon_from = F.floor((llon - dlon + 180.0) / cell)
    lon_to = F.least(F.floor((llon + dlon + 180.0) / cell), lon_from + n_lon - 1)
    lon_cells = F.array_distinct(
        F.transform(F.sequence(lon_from, lon_to), lambda c: F.pmod(c, F.lit(n_lon)))
    )
    left_cells = left.withColumn("_lat_cell", F.explode(lat_cells)).withColumn(
        "_lon_cell", F.explode(lon_cells)
    )
    right_cells = right.withColumn("_lat_cell", F.floor((rlat + 90.0) / cell)).withColumn(
        "_lon_cell", lon_cell(rlon)
    )
    pairs = left_cells.join(right_cells, ["_lat_cell", "_lon_cell"], "inner").drop(
        "_lat_cell", "_lon_cell"
    )
    pairs = pairs.withColumn(distance, haversine_km(llat, llon, rlat, rlon))
    return pairs.where(F.col(distance) <= radius_km)
