"""The text operators applied to the tables of a folder.

Each function takes a session and a folder with one Parquet dataset per
table, and returns the operator's full result for the whole table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from starmart.llm.alignment import aligned_tokens
from starmart.llm.clusters import centroid_digest, vector_clusters
from starmart.llm.decontamination import benchmark_matches
from starmart.llm.html_text import page_texts
from starmart.llm.language import language_scores
from starmart.llm.licenses import license_matches
from starmart.llm.mixing import mixed_sources
from starmart.llm.near_duplicates import near_duplicate_classes
from starmart.llm.neighbours import nearest_neighbours
from starmart.llm.quality import quality_scores
from starmart.llm.repeated_lines import without_repeated_lines
from starmart.llm.sharding import sharded
from starmart.llm.warc import archived_pages


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's number of 5-word shingles and its near-duplicate class (Jaccard 0.8 or more)."""
    return near_duplicate_classes(_table(spark, folder, "documents"))


def _remainder(column: str, divisor: int) -> Column:
    return F.crc32(F.col(column).cast("string").cast("binary")) % divisor


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's quality score; a third of the ids is held out from learning, to measure it."""
    docs = _table(spark, folder, "documents")
    learned = _table(spark, folder, "labels").where(_remainder("doc_id", 3) != 1)
    scores = quality_scores(docs, learned)
    return scores.select("doc_id", (_remainder("doc_id", 3) == 1).alias("held_out"), "score", "predicted")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's language; a quarter of the ids is held out from learning, to measure it."""
    docs = _table(spark, folder, "documents")
    scores = language_scores(docs, docs.where(_remainder("doc_id", 4) != 2))
    return scores.select("doc_id", (_remainder("doc_id", 4) == 2).alias("held_out"), "lang_pred", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one by id, among all."""
    vectors = _table(spark, folder, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"), 20)


def page_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Each web page's article text and its length."""
    return page_texts(_table(spark, folder, "pages").select("page_id", "url", "html"))


#: Names of the shards that training data is dealt to.
SHARDS = [f"shard-{i:03d}" for i in range(64)]


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of each document."""
    return sharded(_table(spark, folder, "documents").select("doc_id"), SHARDS)


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix takes whose sources weigh 5, 2 and 1 in turn."""
    return mixed_sources(_table(spark, folder, "documents"), (5, 2, 1))


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in each document; it is contaminated if they make up a twentieth of its words."""
    matches = benchmark_matches(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    items = F.array_sort(F.array_distinct(F.transform("matches", lambda m: m["item_id"])))
    return matches.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ",").cast("binary"), 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"),
    )


def is_contaminated() -> Column:
    """Whether benchmark passages make up at least a twentieth of a document's words."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """What web archives of all pages hold, read back record by record."""
    records = archived_pages(_table(spark, folder, "pages"), date="2024-01-01T00:00:00Z")
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that each document names, and how like its closest notice is to the licence's own."""
    matches = license_matches(_table(spark, folder, "documents"))
    return matches.select(
        "doc_id",
        F.array_sort(F.array_distinct(F.transform("matches", lambda m: m["license"]))).alias("licenses"),
        F.array_max(F.transform("matches", lambda m: m["likeness"])).alias("likeness"),
        "matches",
    )


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of each 64-dimensional embedding among 40, with the clusters' inertia."""
    clusters = vector_clusters(_table(spark, folder, "embeddings"), k=40, rounds=5, width=64, scale=256, seed=2)
    return clusters.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", centroid_digest().alias("centroid_sha256"))


def document_token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and a piece tokenizer meet in each document, and how common their links are."""
    return aligned_tokens(_table(spark, folder, "documents"))


def document_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines each document loses because five or more documents hold them, and a digest of the rest."""
    cleaned = without_repeated_lines(_table(spark, folder, "documents"), least_chars=40, least_docs=5)
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
