"""Bounded samples of labelled texts, to fit a classifier on."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, per_label: int) -> pd.DataFrame:
    """Up to ``per_label`` texts of each label: columns ``id, text, label, of`` (rows with that label).

    ``docs`` has ``id, text`` and ``labels`` has ``id, label``. The rows with
    the smallest hash of their id are taken, so a rerun takes the same ones.
    They are chosen among ids alone; only their texts are then read. Null
    labels, ids and texts are left out.
    """
    known = labels.where("id is not null and label is not null").dropDuplicates(["id"])
    counts = known.groupBy("label").agg(F.count("*").alias("of"))
    # One row per label, so the driver can hold them and every task as well.
    counts = F.broadcast(docs.sparkSession.createDataFrame(counts.collect(), counts.schema))
    hashed = F.xxhash64("id")
    # Only hashes low enough to be among the smallest reach the ranking, however common the label is.
    low = known.join(counts, "label").where(hashed / 2.0**64 + 0.5 <= 4.0 * per_label / F.col("of")).drop("of")
    first = Window.partitionBy("label").orderBy(hashed, "id")
    chosen = low.withColumn("place", F.row_number().over(first)).where(F.col("place") <= per_label).drop("place")
    # At most per_label ids for each label, so the broadcast has a fixed bound.
    texts = docs.where("text is not null").join(F.broadcast(chosen), "id").dropDuplicates(["id"])
    return texts.join(counts, "label").select("id", "text", "label", "of").toPandas().sort_values("id", ignore_index=True)
