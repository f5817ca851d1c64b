"""Prepares a document table for training: five stages from raw text to shards.

``STAGES`` lists the stages in order. Each takes a session, the documents that
the stage before kept, and the folder of the other tables, and returns what it
keeps, with the columns of ``documents`` (the last adds the shard). ``run``
applies them all; every stage's result is written to the shared folder and
read again, so a lost executor never costs an earlier stage.

The first three judge each row by its own text, also where an id is missing or
stands on several texts. Empty tables pass through every stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from starmart.llm.decontamination import benchmark_matches
from starmart.llm.idsets import without_ids
from starmart.llm.language import language_scores
from starmart.llm.mixing import mixed_documents
from starmart.llm.near_duplicates import near_duplicate_classes
from starmart.llm.queries import SHARDS, is_contaminated
from starmart.llm.sharding import sharded
from starmart.llm.tables import written


def _row_key() -> Column:
    """The same for rows with equal ids and texts only; never null."""
    return F.concat_ws(" ", F.coalesce(F.sha2("text", 256), F.lit("-")), F.col("doc_id").cast("string"))


def _keyed(docs: DataFrame) -> DataFrame:
    return docs.withColumn("doc_id", _row_key())


def _without_rows(docs: DataFrame, gone: DataFrame) -> DataFrame:
    """``docs`` less the rows whose key is in column ``doc_id`` of ``gone``."""
    keys = gone.select(F.col("doc_id").alias("__key"))
    return without_ids(docs.withColumn("__key", _row_key()), keys, "__key").select(docs.columns)


def in_known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents of no recognisable language: null texts and texts without a letter."""
    scores = language_scores(_keyed(docs), docs)
    return _without_rows(docs, written(scores.where("lang_pred = 'und'").select("doc_id"), "unknown_language"))


def one_of_each_class(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps the document with the smallest id of each near-duplicate class, one without an id only if none has one.

    Of rows with equal ids and texts, one stays.
    """
    if docs.groupBy("doc_id").count().where("count > 1 or doc_id is null").isEmpty():
        classes = written(near_duplicate_classes(docs), "document_classes")
        return without_ids(docs, classes.where("component_id <> doc_id"), "doc_id")
    # The ids don't tell the rows apart, so numbers do.
    rows = written(docs.withColumn("__row", F.monotonically_increasing_id()), "numbered")
    classes = near_duplicate_classes(rows.select("__row", "text"), "__row").select("__row", F.col("component_id").alias("__class"))
    classes = written(rows.select("__row", "doc_id").join(classes, "__row"), "document_classes")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "__row"))["__row"].alias("__first")
    copies = classes.join(classes.groupBy("__class").agg(first), "__class").where("__row <> __first").select("__row")
    # Texts without words are in no class.
    blank = rows.where(F.coalesce(~F.col("text").rlike(r"[^\t-\r ]"), F.lit(True))).select("__row", "doc_id", "text")
    firsts = blank.groupBy("doc_id", "text").agg(F.min("__row").alias("__row"))
    gone = copies.unionByName(blank.select("__row").join(firsts.select("__row"), "__row", "left_anti"))
    return without_ids(rows, written(gone, "copies"), "__row").select(docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents of which benchmark passages make up a twentieth or more."""
    matches = benchmark_matches(_keyed(docs), spark.read.parquet(f"{folder}/benchmark.parquet"))
    return _without_rows(docs, written(matches.where(is_contaminated()).select("doc_id"), "contaminated"))


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeats or drops documents so that the sources' words meet the mix's targets.

    A document taken three times becomes three equal rows.
    """
    return mixed_documents(docs, (5, 2, 1))


def in_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Adds the shard of each document in column ``shard``."""
    return sharded(docs, SHARDS)


STAGES = [
    ("language identification", in_known_language),
    ("near duplicates", one_of_each_class),
    ("benchmark decontamination", without_benchmarks),
    ("source mixing", mixed),
    ("sharding", in_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The sharded training documents made from ``documents`` and ``benchmark`` in ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.replace(" ", "_"))
    return docs
