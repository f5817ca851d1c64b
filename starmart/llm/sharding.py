"""Even, stable placement of rows on shards by a permutation-filled lookup table.

Each shard prefers the slots of a prime-sized table in an order of its own.
The shards take turns claiming their next free slot until the table is full,
so every shard holds the same number of slots, give or take one, and adding or
removing a shard moves few slots besides its own. A row's key hashes to a
slot, and the broadcast table names the slot's shard.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F

#: Slots of the table, a prime number: its size, and so the broadcast's, is fixed.
SLOTS = 65537


def lookup_table(shards: Sequence[str], slots: int = SLOTS) -> list[int]:
    """The index in ``shards`` of each slot's owner. ``slots`` must be a prime above the number of shards."""
    if not 0 < len(shards) < slots or len(set(shards)) < len(shards):
        raise ValueError("shards must be distinct, at least one, and fewer than the slots")
    hashes = [hashlib.sha256(str(s).encode()).digest() for s in shards]
    at = [int.from_bytes(h[:8], "big") % slots for h in hashes]
    step = [int.from_bytes(h[8:16], "big") % (slots - 1) + 1 for h in hashes]
    table = [-1] * slots
    for turn in range(slots):
        shard = turn % len(shards)
        while table[at[shard]] >= 0:
            at[shard] = (at[shard] + step[shard]) % slots
        table[at[shard]] = shard
    return table


def sharded(rows: DataFrame, shards: Sequence[str], key_col: str = "doc_id", shard_col: str = "shard") -> DataFrame:
    """``rows`` with the shard of each in ``shard_col``, which replaces a column of that name.

    Rows with equal keys share a shard, rows with a null key as well. Every row
    is kept once, in any order; an empty table stays empty.
    """
    owners = F.split(F.lit(" ".join(map(str, lookup_table(shards)))), " ")
    names = F.array(*[F.lit(str(s)) for s in shards])
    table = rows.sparkSession.range(1).select(F.posexplode(owners).alias("__slot", "__owner"))
    table = table.select("__slot", F.get(names, F.col("__owner").cast("int")).alias("__shard"))
    slot = F.pmod(F.xxhash64(F.lit("shard"), F.col(key_col)), F.lit(SLOTS)).cast("int")
    kept = [c for c in rows.columns if c != shard_col]
    placed = rows.withColumn("__slot", slot).join(F.broadcast(table), "__slot", "left")
    return placed.select(*kept, F.col("__shard").alias(shard_col))
