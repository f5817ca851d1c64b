"""Mixing sources to target weights by hash-threshold histograms.

Every source gets a budget of words. What goes beyond whole passes over the
source is met by the documents whose hash lies below a threshold. The
threshold comes from a histogram of words by source and hash bucket: the
bucket in which the running sum crosses the budget is refined once, and all
other buckets are taken or left as a whole. No document is sorted, and a
smaller budget always takes a subset of what a larger one takes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from starmart.llm.tables import written

#: Bits of the hash that name the bucket, and that refine the boundary bucket.
COARSE_BITS, FINE_BITS = 12, 20
#: A source is repeated this many times at most.
MOST_PASSES = 3


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float]) -> DataFrame:
    """``source, source_size, target`` for the sizes of all sources.

    Sources in code point order, null last, weigh ``weights`` in turn and share
    the total. A target ends at MOST_PASSES times its source's size, and what
    is left over goes to the others by weight. ``sizes`` has one row per source.
    """
    everything = Window.partitionBy(F.lit(0))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("place") % len(weights) + 1).cast("int"))
    ranked = (
        sizes.withColumn("place", F.row_number().over(everything.orderBy(F.col("source").asc_nulls_last())) - 1)
        .withColumn("weight", weight)
        .withColumn("most", F.col("source_size") * float(MOST_PASSES))
    )
    # The common rate per weight: sources reach their end in the order of most / weight.
    order = everything.orderBy(F.col("most") / F.col("weight"), "place")
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    rate = (F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0.0))) / F.sum("weight").over(after)
    rated = ranked.withColumn("rate", rate).withColumn("free", F.col("most") > F.col("rate") * F.col("weight"))
    common = F.min_by(F.when(F.col("free"), F.col("rate")), F.when(F.col("free"), F.col("most") / F.col("weight"))).over(everything)
    target = F.least("most", F.coalesce(common * F.col("weight"), F.col("most")))
    return rated.withColumn("target", target).select("source", "source_size", "target")


def _name(source_col: str) -> Column:
    """The source's name, never null, sorting as the source does with null last."""
    return F.coalesce(F.concat(F.lit("0"), F.col(source_col).cast("string")), F.lit("1"))


def _hash(id_col: str) -> Column:
    return F.shiftrightunsigned(F.xxhash64(F.lit("mix"), F.col(id_col)), 64 - COARSE_BITS - FINE_BITS)


def _passes() -> Column:
    """How often a document is taken: in each whole pass, and once more if its hash is low enough."""
    return F.col("passes") + (F.col("hash") <= F.col("last")).cast("long")


def _sized(docs: DataFrame, id_col: str, text_col: str, source_col: str) -> DataFrame:
    sized = docs.select(
        F.col(id_col).alias("id"), _name(source_col).alias("source"), word_count(F.col(text_col)).alias("size"), _hash(id_col).alias("hash")
    )
    return written(sized, "sized")


def _plan(sized: DataFrame, weights: Sequence[float]) -> DataFrame:
    """``source, source_size, target, passes, last``: whole passes and the last hash of the one after them."""
    coarse = F.shiftright("hash", FINE_BITS)
    buckets = written(sized.groupBy("source", coarse.alias("bucket")).agg(F.sum("size").alias("size")), "buckets")
    targets = source_targets(buckets.groupBy("source").agg(F.sum("size").alias("source_size")), weights)
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = written(
        targets.withColumn("passes", passes).withColumn("rest", F.col("target") - F.col("passes") * F.col("source_size")), "targets"
    )

    # The bucket in which each source's running sum crosses the rest of its budget.
    running = buckets.withColumn("upto", F.sum("size").over(Window.partitionBy("source").orderBy("bucket")))
    crossed = (
        running.join(targets, "source").where(F.col("upto") > F.col("rest"))
        .groupBy("source", "rest").agg(F.min_by(F.struct("bucket", (F.col("upto") - F.col("size")).alias("before")), "bucket").alias("at"))
        .select("source", "rest", "at.*")
    )
    fine = (
        sized.withColumn("bucket", coarse).join(crossed, ["source", "bucket"])
        .groupBy("source", "rest", "before", "hash").agg(F.sum("size").alias("size"))
    )
    upto = F.col("before") + F.sum("size").over(Window.partitionBy("source").orderBy("hash"))
    # The running sum nearest to the budget ends the selection.
    near = fine.withColumn("upto", upto).withColumn("miss", F.abs(F.col("upto") - F.col("rest")))
    ends = near.groupBy("source").agg(
        F.min(F.struct("miss", "hash")).alias("best"), F.first("rest").alias("rest"), F.first("before").alias("before"), F.min("hash").alias("least")
    )
    ends = ends.select(
        "source",
        F.when(F.col("rest") - F.col("before") <= F.col("best.miss"), F.col("least") - 1).otherwise(F.col("best.hash")).alias("last"),
    )
    # Written, so that its size is known: a table of few sources is then sent to the documents.
    return written(
        targets.join(ends, "source", "left").withColumn("last", F.coalesce("last", F.lit(-1))).drop("rest"), "mix_plan"
    )


def mixed_sources(
    docs: DataFrame, weights: Sequence[float] = (5, 2, 1), id_col: str = "doc_id", text_col: str = "text", source_col: str = "source"
) -> DataFrame:
    """``id_col, size, source_size, target, taken`` for every row of ``docs``.

    ``size`` is the text's number of words (0 for null) and ``taken`` the words
    that the mix takes of it: a whole multiple of its size, repeats counted.
    Null sources are one source. Rows with equal ids in a source are taken
    alike, and reruns agree. A source without words has target 0; an empty
    table gives no rows.
    """
    sized = _sized(docs, id_col, text_col, source_col)
    return sized.join(_plan(sized, weights), "source").select(
        F.col("id").alias(id_col), "size", "source_size", "target", (F.col("size") * _passes()).cast("long").alias("taken")
    )


def mixed_documents(
    docs: DataFrame, weights: Sequence[float] = (5, 2, 1), id_col: str = "doc_id", text_col: str = "text", source_col: str = "source"
) -> DataFrame:
    """The rows of ``docs`` as often as ``mixed_sources`` takes them: left out, once, or repeated."""
    plan = _plan(_sized(docs, id_col, text_col, source_col), weights).select(F.col("source").alias("__source"), "passes", "last")
    rows = docs.select(F.struct("*").alias("row"), _name(source_col).alias("__source"), _hash(id_col).alias("hash"))
    times = rows.join(plan, "__source").withColumn("times", _passes()).where("times > 0")
    return times.select("row", F.explode(F.sequence(F.lit(1).cast("long"), "times"))).select("row.*")
