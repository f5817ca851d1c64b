"""Finds the name meant by a misspelt one, without comparing all pairs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def deletions(name: Column, most: int) -> Column:
    """``name`` and all texts that are left when up to ``most`` of its characters are deleted."""

    def one_less(text: Column) -> Column:
        places = F.when(F.char_length(text) > 0, F.sequence(F.lit(1), F.char_length(text))).otherwise(F.array().cast("array<int>"))
        return F.transform(places, lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.char_length(text))))

    found = newest = F.array(name)
    for _ in range(most):
        newest = F.array_distinct(F.flatten(F.transform(newest, one_less)))
        found = F.array_union(found, newest)
    return found


def closest_names(entries: DataFrame, names: DataFrame, edits: int = 2) -> DataFrame:
    """For each distinct ``entry`` of ``entries``, the closest ``name`` of ``names`` within ``edits`` edits.

    An edit inserts, deletes or replaces one character. Returns ``entry, name,
    distance, candidates``: the least distance, null if none is within reach;
    how many names have it; and the name, if it is the only one. Null entries
    and names are left out. Texts compare exactly; bring them to one case first.

    Two texts within ``edits`` edits become equal when each loses up to
    ``edits`` characters. So both sides are listed under their deletions, and only pairs that
    meet there are measured.
    """
    asked = entries.where("entry is not null").select("entry").distinct()
    known = names.where("name is not null").select("name").distinct()
    longest = known.agg(F.max(F.char_length("name"))).first()[0] or 0
    # Longer entries are out of reach, and their deletions would be very many.
    near = asked.where(F.char_length("entry") <= longest + edits)
    pairs = (
        near.select("entry", F.explode(deletions(F.col("entry"), edits)).alias("left"))
        .join(known.select("name", F.explode(deletions(F.col("name"), edits)).alias("left")), "left")
        .select("entry", "name").distinct()
        .withColumn("distance", F.levenshtein("entry", "name"))
        .where(F.col("distance") <= edits)
    )
    best = pairs.groupBy("entry", "distance").agg(F.count(F.lit(1)).alias("candidates"), F.min("name").alias("name"))
    best = best.groupBy("entry").agg(F.min(F.struct("distance", "candidates", "name")).alias("best"))
    return asked.join(best, "entry", "left").select(
        "entry",
        F.when(F.col("best.candidates") == 1, F.col("best.name")).alias("name"),
        F.col("best.distance").alias("distance"),
        F.coalesce("best.candidates", F.lit(0).cast("bigint")).alias("candidates"),
    )
