"""Selecting rows by many ids without shuffling their texts."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, functions as F

#: Bits of the map that is sent to every task, however many ids there are.
BITMAP_BITS = 1 << 25


def id_bit(id_col: str) -> Column:
    """The bit that stands for an id; null for a null id."""
    return F.when(F.col(id_col).isNotNull(), F.pmod(F.xxhash64(F.col(id_col)), F.lit(BITMAP_BITS)))


def _words(ids: DataFrame) -> DataFrame:
    """``word, bits``: the map in words of 64 bits, so at most BITMAP_BITS / 64 rows."""
    one = F.expr("shiftleft(1L, cast(bit % 64 as int))")
    marked = ids.where("id is not null").select(id_bit("id").alias("bit"))
    return marked.groupBy(F.floor(F.col("bit") / 64).alias("word")).agg(F.bit_or(one).alias("bits"))


def id_bitmap(ids: DataFrame) -> np.ndarray:
    """A map with the bits of all ids in column ``id`` set. Other ids can share a bit with them."""
    rows = _words(ids).toPandas()
    bitmap = np.zeros(BITMAP_BITS // 64, np.uint64)
    bitmap[rows["word"].to_numpy(np.int64)] = rows["bits"].to_numpy(np.int64).view(np.uint64)
    return bitmap


def is_marked(bitmap: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Whether each bit is set in the map."""
    return (bitmap[bits >> 6] >> (bits & 63).astype(np.uint64) & np.uint64(1)).astype(bool)


def without_ids(rows: DataFrame, gone: DataFrame, id_col: str) -> DataFrame:
    """``rows`` less those whose id is in column ``id_col`` of ``gone``; rows with a null id stay.

    The map tells at once which rows surely stay; only the others are joined.
    """
    ids = gone.select(F.col(id_col)).where(F.col(id_col).isNotNull()).distinct()
    words = F.broadcast(_words(ids.withColumnRenamed(id_col, "id")).select(F.col("word").alias("__word"), F.col("bits").alias("__bits")))
    bit = rows.withColumn("__bit", id_bit(id_col)).withColumn("__word", F.floor(F.col("__bit") / 64))
    set_there = F.expr("shiftright(__bits, cast(__bit % 64 as int)) & 1L") == 1
    marked = bit.join(words, "__word", "left").withColumn("__maybe", F.coalesce(set_there, F.lit(False)))
    unsure = marked.where("__maybe").join(ids, id_col, "left_anti")
    return marked.where("not __maybe").unionByName(unsure).select(rows.columns)
