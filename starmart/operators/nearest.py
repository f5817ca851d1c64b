"""The k nearest places of each point, however far away they are."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.geo import haversine_km
from starmart.operators.joins import KM_PER_DEGREE
from starmart.storage import checkpointed

#: Side of the first cells in degrees, how many smaller cells fit along it, and the smallest side.
FIRST_DEGREES = 22.5
FINER = 4
LEAST_DEGREES = 0.02
# Cells are split until so few points share one on average.
_POINTS_PER_CELL = 4
# More than distances lose by rounding.
_ROUNDING_KM = 0.001


def nearest_in_groups(
    points: DataFrame, places: DataFrame, k: int, point: str, group: str, ties: Sequence[str],
    point_coords: tuple[str, str], place_coords: tuple[str, str],
) -> DataFrame:
    """For each of ``points`` the ``k`` nearest rows of ``places`` within each ``group``, or all if a group has fewer.

    ``point`` is unique in ``points``. Equal distances are ordered by the columns
    ``ties``. Coordinates are non-null degrees; distances (``distance_km``) are
    great-circle ones, so poles and the date line need no care.

    Points are compared only with the places that can be among the nearest of
    their cell (``places_by_cell``), so far points cost no more than near ones.
    """
    lat, lon = place_coords
    # Places at one spot with the same groups are alike for the search.
    spots = places.groupBy(F.col(lat).alias("_lat"), F.col(lon).alias("_lon")).agg(F.sort_array(F.collect_set(F.struct(group))).alias("_groups"))
    cells, side = places_by_cell(points, spots, k, point_coords)
    at = dict(zip(("_y", "_x"), _cell(*point_coords, side)))
    near = points.withColumns(at).join(cells, ["_y", "_x"])
    near = near.withColumn("distance_km", haversine_km(*point_coords, "_lat", "_lon"))
    best = Window.partitionBy(point, "_groups").orderBy("distance_km")
    near = near.withColumn("_place", F.rank().over(best)).where(F.col("_place") <= k).drop("_place", "_groups", "_y", "_x")
    rows = near.join(places, (F.col("_lat") == F.col(lat)) & (F.col("_lon") == F.col(lon))).drop("_lat", "_lon")
    order = Window.partitionBy(point, group).orderBy("distance_km", *ties)
    rows = rows.withColumn("_place", F.row_number().over(order)).where(F.col("_place") <= k)
    return rows.select(*points.columns, *places.columns, "distance_km")


def _cell(lat: str, lon: str, side: float) -> tuple[Column, Column]:
    return F.floor((F.col(lat) + 90) / side), F.floor((F.col(lon) + 180) / side)


def places_by_cell(points: DataFrame, spots: DataFrame, k: int, coords: tuple[str, str]) -> tuple[DataFrame, float]:
    """For each cell that holds points, the spots that can be among the ``k`` nearest of one of them.

    Returns ``_y, _x`` and the columns of ``spots`` (``_lat, _lon, _groups``), and the
    side of the cells. If the k-th nearest spot is ``d`` away from a cell's middle and all its points lie
    within ``r`` of it, then each point has k spots within ``d + r``, and these
    lie within ``d + 2 * r`` of the middle. Smaller cells start from what is left for the larger one around them.
    """
    lat, lon = coords
    total, side, left = points.count(), FIRST_DEGREES, None
    while True:
        y, x = _cell(lat, lon, side)
        box = points.groupBy(y.alias("_y"), x.alias("_x")).agg(
            F.min(lat).alias("_s"), F.max(lat).alias("_n"), F.min(lon).alias("_w"), F.max(lon).alias("_e")
        )
        # Along the meridian and then along the parallel is at least as far as straight on.
        reach = KM_PER_DEGREE * (F.col("_n") - F.col("_s") + F.col("_e") - F.col("_w")) / 2
        box = checkpointed(box.select(
            "_y", "_x", ((F.col("_s") + F.col("_n")) / 2).alias("_my"), ((F.col("_w") + F.col("_e")) / 2).alias("_mx"), reach.alias("_reach")
        ))
        if left is None:
            # The first cells are at most 9 by 17.
            pairs = spots.crossJoin(F.broadcast(box))
        else:
            around = {"_oy": F.floor(F.col("_y") / FINER), "_ox": F.floor(F.col("_x") / FINER)}
            pairs = box.withColumns(around).join(left.withColumnsRenamed({"_y": "_oy", "_x": "_ox"}), ["_oy", "_ox"])
        pairs = pairs.withColumn("_km", haversine_km("_my", "_mx", "_lat", "_lon"))
        by_distance = Window.partitionBy("_y", "_x", "_groups").orderBy("_km").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        pairs = pairs.withColumn("_kth", F.nth_value("_km", k).over(by_distance))
        near = pairs.where(F.col("_kth").isNull() | (F.col("_km") <= F.col("_kth") + 2 * F.col("_reach") + _ROUNDING_KM))
        left = checkpointed(near.select("_y", "_x", *spots.columns))
        if box.count() * _POINTS_PER_CELL >= total or side / FINER < LEAST_DEGREES:
            return left, side
        side /= FINER
