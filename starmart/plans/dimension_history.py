"""Every past version of a dimension, and facts matched to the version valid on their day.

A dimension is delivered whole from time to time. Its history holds one row per
version: a key's run of consecutive deliveries with equal values, from the day
of the first one (``valid_from``) to the day of the first delivery that no
longer has it (``valid_to``, exclusive; null while it is current).

Each delivery is compared with the current versions only, written as a new
version of the history table and published in one step.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart import storage
from starmart.operators.quality import MissingTableError

# File in a version's folder: the day of the last delivery.
_DELIVERED = "_DELIVERED"
_PERIOD = ["valid_from", "valid_to"]


class DeliveryError(ValueError):
    """A delivery cannot extend the history."""


def stored_history(spark: SparkSession, folder: str) -> DataFrame:
    """All versions recorded in ``folder``: the dimension's columns, ``valid_from`` and ``valid_to``."""
    version = storage.published_version(spark, folder)
    if version is None:
        raise MissingTableError(f"no history is stored in {folder}")
    return spark.read.parquet(version)


def record_delivery(delivery: DataFrame, folder: str, day: date, key: str) -> bool:
    """Extend the history in ``folder`` by ``delivery``, the whole dimension as of ``day``.

    Two rows are equal if all columns are; nulls equal each other. Exact copies
    of a row count once. Fails if a key is null or has different rows, or if
    ``day`` lies before the last delivery. The same day again changes nothing
    and gives False, so a stopped load can simply be repeated.
    """
    spark, columns = delivery.sparkSession, delivery.columns
    rows = delivery.distinct()
    bad = rows.groupBy(key).count().where(F.col(key).isNull() | (F.col("count") > 1)).first()
    if bad is not None:
        raise DeliveryError(f"{key} {bad[key]!r} is null or has {bad['count']} different rows")
    published = storage.published_version(spark, folder)
    if published is None:
        extended = rows.select(*columns, F.lit(day).alias("valid_from"), F.lit(None).cast("date").alias("valid_to"))
    else:
        last = date.fromisoformat(storage.read_text(spark, f"{published}/{_DELIVERED}"))
        if day <= last:
            if day == last:
                return False
            raise DeliveryError(f"the delivery of {day} comes after that of {last}")
        history = spark.read.parquet(published)
        extended = history.where("valid_to is not null").unionByName(_compared(history.where("valid_to is null"), rows, day, key))
    version = storage.new_version(folder)
    extended.write.parquet(version)
    storage.write_text(spark, f"{version}/{_DELIVERED}", day.isoformat())
    storage.publish_version(spark, version)
    return True


def _compared(current: DataFrame, delivered: DataFrame, day: date, key: str) -> DataFrame:
    """Current versions, closed where the delivery differs, and the versions that it opens."""
    columns, today = delivered.columns, F.lit(day)
    old = current.select(F.col(key).alias("_key"), F.struct(*columns).alias("_old"), F.col("valid_from").alias("_since"))
    new = delivered.select(F.col(key).alias("_key"), F.struct(*columns).alias("_new"))
    same = F.col("_old").eqNullSafe(F.col("_new"))

    def version(row: str, since, until):
        return F.struct(*[F.col(row)[c].alias(c) for c in columns], since.alias("valid_from"), until.cast("date").alias("valid_to"))

    kept = F.when(F.col("_old").isNotNull(), version("_old", F.col("_since"), F.when(~same, today)))
    opened = F.when(F.col("_new").isNotNull() & ~same, version("_new", today, F.lit(None)))
    both = old.join(new, "_key", "full").select(F.explode(F.array_compact(F.array(kept, opened))).alias("version"))
    return both.select("version.*")


def count_by_version(facts: DataFrame, history: DataFrame, code: str, day: str, key: str, history_code: str) -> DataFrame:
    """``history`` with column ``arrivals``: the rows of ``facts`` that fall to each version.

    A fact counts for the version that is valid on its ``day`` and has its
    ``code``; if several have it, for the one with the lowest ``key``. Facts are first
    counted by code and day, so the join never sees single ones, and a common code is no burden.
    """
    daily = facts.where(F.col(code).isNotNull() & F.col(day).isNotNull()).groupBy(
        F.col(code).alias("_code"), F.col(day).alias("_day")
    ).agg(F.count(F.lit(1)).alias("_rows"))
    versions = history.select(F.col(history_code).alias("_code"), F.col(key).alias("_key"), *_PERIOD)
    valid = (F.col("valid_from") <= F.col("_day")) & (F.col("valid_to").isNull() | (F.col("_day") < F.col("valid_to")))
    met = daily.join(versions, "_code").where(valid).groupBy("_code", "_day").agg(
        F.min(F.struct("_key", "valid_from")).alias("_version"), F.first("_rows").alias("_rows")
    )
    totals = met.groupBy(F.col("_version._key").alias("_key"), F.col("_version.valid_from").alias("_since")).agg(
        F.sum("_rows").alias("arrivals")
    )
    of_version = (F.col(key) == F.col("_key")) & (F.col("valid_from") == F.col("_since"))
    return history.join(totals, of_version, "left").select(*history.columns, F.coalesce("arrivals", F.lit(0).cast("bigint")).alias("arrivals"))
