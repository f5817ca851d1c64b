"""The port-month report, kept current from corrections and removals alone.

The folder of a report stores how many fact rows each port, month and address
state has. That is all the report needs, and a change to the fact table moves
these counts by one for each row it adds or removes, so an update reads the
stored counts and the changed rows, never the fact table. The counts are
bounded by ports, months and states, whatever the number of arrivals.

Every update writes a new version and publishes it in one step. The version
names the batches that it holds, so a batch that is sent again after a stop
changes nothing. One process at a time may update a report.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart import storage
from starmart.operators.quality import MissingTableError

_CELL = ["port", "year", "month", "state_code"]
_COUNTS = "port string, year int, month int, state_code string, rows bigint"
# File in a version's folder: the batches applied so far.
_BATCHES = "_BATCHES"


class UnknownRowsError(ValueError):
    """A batch removes rows that the report does not count."""


def _publish(counts: DataFrame, folder: str, batches: list[str]) -> None:
    spark, version = counts.sparkSession, storage.new_version(folder)
    counts.write.parquet(version)
    missing = spark.read.schema(_COUNTS).parquet(version).where("rows < 0").first()
    if missing is not None:
        raise UnknownRowsError(f"more rows are removed than counted: {missing.asDict()}")
    storage.write_text(spark, f"{version}/{_BATCHES}", json.dumps(batches))
    storage.publish_version(spark, version)


def _current(spark: SparkSession, folder: str) -> str:
    version = storage.published_version(spark, folder)
    if version is None:
        raise MissingTableError(f"no port-month report is stored in {folder}")
    return version


def start_report(fact: DataFrame, folder: str) -> None:
    """Count all rows of ``fact`` once, and store the counts in ``folder``, replacing an earlier report there."""
    _publish(fact.groupBy(*_CELL).agg(F.count(F.lit(1)).alias("rows")), folder, [])


def update_report(changes: DataFrame, folder: str, batch: str) -> bool:
    """Apply the fact rows in ``changes`` to the stored report; False if ``batch`` was applied before.

    Column ``change`` is 1 for a row that was added and -1 for one that was
    removed; a corrected row is removed as it was and added as it is now.
    Equal rows count singly. A batch that removes unknown rows fails and leaves the report as it was.
    """
    spark = changes.sparkSession
    version = _current(spark, folder)
    done = json.loads(storage.read_text(spark, f"{version}/{_BATCHES}") or "[]")
    if batch in done:
        return False
    stored = spark.read.schema(_COUNTS).parquet(version)
    moved = changes.groupBy(*_CELL).agg(F.sum("change").cast("bigint").alias("rows"))
    counts = stored.unionByName(moved).groupBy(*_CELL).agg(F.sum("rows").alias("rows")).where("rows <> 0")
    _publish(counts, folder, [*done, batch])
    return True


def stored_report(spark: SparkSession, folder: str) -> DataFrame:
    """``port, year, month, arrivals, destination_states`` as of the last update.

    A missing port is a group of its own, and groups without rows are absent.
    A missing state counts as an arrival but not as a destination.
    """
    counts = spark.read.schema(_COUNTS).parquet(_current(spark, folder))
    return counts.groupBy("port", "year", "month").agg(
        F.sum("rows").alias("arrivals"), F.count("state_code").alias("destination_states")
    )
