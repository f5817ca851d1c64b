"""Port dimension and the race pivot that discovers its columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.numbers import integer_text_to_long
from starmart.functions.text import label_city, label_state, replace_spaces
from starmart.operators.joins import broadcast_if_small
from starmart.operators.relational import pivot_sum
from starmart.sources.labels import list_codes


def dim_port(ports: DataFrame, lists: DataFrame) -> DataFrame:
    """One row per port code: label, city and region parsed from it, and its kind.

    ``kind`` is 'us' when the region is a state code of list ``addr_l``,
    'foreign' for any other region, 'unknown' for labels without ', '.
    """
    states = broadcast_if_small(list_codes(lists, "addr_l").select(F.col("code").alias("_state")).distinct())
    parsed = ports.select(
        "code", "label", label_city("label").alias("port_city"), label_state("label").alias("region")
    )
    joined = parsed.join(states, parsed.region == F.col("_state"), "left")
    kind = (
        F.when(F.col("region").isNull(), F.lit("unknown"))
        .when(F.col("_state").isNotNull(), F.lit("us"))
        .otherwise(F.lit("foreign"))
    )
    return joined.select("code", "label", "port_city", "region", kind.alias("kind"))


def pivot_races_discovered(demographics: DataFrame) -> DataFrame:
    """Race counts per city, one column per race value found in the data.

    Counts are cast like the demographics dimension, deduplicated per city and
    race, and summed; the race values become column names with spaces as
    underscores. Spark finds the values in a separate small job (a distinct
    over the race column); a missing race is null.
    """
    rows = demographics.select(
        F.col("city").alias("city_name"),
        F.col("state").alias("state_name"),
        "state_code",
        replace_spaces("race").alias("race"),
        integer_text_to_long("count").alias("count"),
    ).distinct()
    return pivot_sum(rows, ["city_name", "state_name", "state_code"], "race", "count")
