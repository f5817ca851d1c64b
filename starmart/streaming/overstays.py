"""Alerts for visitors who are still in the country after the day they were admitted until.

Visitors are watched by a small keyed state with a timer in Spark's state store.
The timer rings once the stream has reached a later day, so an alert waits for
no further event of that visitor. State and alerts move on together with the
stream's progress: a restart neither loses nor repeats an alert.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from starmart.functions.dates import parse_date_text, sas_days_to_date
from starmart.functions.numbers import whole_number
from starmart.streaming.jobs import run_to_end

EVENTS = "immigration_number bigint, day date, departure boolean, admitted_until date"
ALERTS = "immigration_number bigint, admitted_until date, arrival_date date"
_FOUND = "immigration_number bigint, last int, day int"
# Visitors with neighbouring numbers share one state and timer; calling Python for each visitor alone is slow.
_NEIGHBOURS = 4096
# Rows of whole numbers, days counted from 1970: (visitor, earliest departure) and (visitor, last day, arrival).
_STATE = "departed binary, stays binary"
# Stands for the arrival of a stay that was reported; earlier than any day, so it outlasts repeated arrivals.
_REPORTED = np.iinfo(np.int64).min
_DAY_MS = 86_400_000


def visitor_events(arrivals: DataFrame) -> DataFrame:
    """One event per arrival day and per departure day of the raw arrival records.

    ``admitted_until`` is null for departures and where the text is no date,
    such as ``D/S``. Records without a number belong to no visitor and are left out.
    """
    number = whole_number("cicid", "bigint").alias("immigration_number")
    nothing = F.lit(None).cast("date")
    came = F.struct(sas_days_to_date("arrdate").alias("day"), F.lit(False).alias("departure"), parse_date_text("dtaddto", "MMddyyyy").alias("admitted_until"))
    went = F.struct(sas_days_to_date("depdate").alias("day"), F.lit(True).alias("departure"), nothing.alias("admitted_until"))
    events = arrivals.select(number, F.explode(F.array(came, went)).alias("event")).select("immigration_number", "event.*")
    return events.where("immigration_number is not null and day is not null")


def _earliest(*tables: np.ndarray) -> np.ndarray:
    """The rows of all tables in order, of those that differ in the last column alone the smallest."""
    rows = np.concatenate(tables)
    rows = rows[np.lexsort(rows.T[::-1])]
    first = np.ones(len(rows), bool)
    first[1:] = (rows[1:, :-1] != rows[:-1, :-1]).any(axis=1)
    return rows[first]


def _watch(key: tuple[int], batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Takes in new events of some visitors, reports their stays that are over time and sets the timer for the next."""
    kept = state.get if state.exists else (b"", b"")
    departed, stays = (np.frombuffer(rows, np.int64).reshape(-1, width) for rows, width in zip(kept, (2, 3)))
    for batch in () if state.hasTimedOut else batches:
        left = batch["departure"].to_numpy(bool)
        came = ~left & batch["last"].notna().to_numpy()
        departed = _earliest(departed, batch.loc[left, ["immigration_number", "day"]].to_numpy(np.int64))
        stays = _earliest(stays, batch.loc[came, ["immigration_number", "last", "day"]].astype(np.int64).to_numpy())
    # The watermark stays one day behind the latest event.
    today = state.getCurrentWatermarkMs() // _DAY_MS + 1
    if len(departed):
        at = np.minimum(np.searchsorted(departed[:, 0], stays[:, 0]), len(departed) - 1)
        in_time = (departed[at, 0] == stays[:, 0]) & (departed[at, 1] <= stays[:, 1])
        stays = stays[~in_time | (stays[:, 2] == _REPORTED)]
    over = (stays[:, 2] != _REPORTED) & (stays[:, 1] < today)
    if over.any():
        yield pd.DataFrame(stays[over], columns=["immigration_number", "last", "day"])
        stays = stays.copy()
        stays[over, 2] = _REPORTED
    state.update((departed.tobytes(), stays.tobytes()))
    watched = stays[stays[:, 2] != _REPORTED, 1]
    if len(watched):
        state.setTimeoutTimestamp(max((int(watched.min()) - 1) * _DAY_MS, state.getCurrentWatermarkMs(), 1))


def start_overstay_stream(
    spark: SparkSession, source: str, sink: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Writes an alert to ``sink`` for every stay that is over time, from event files landing in ``source``.

    The files hold the columns of ``visitor_events`` and land in order of their
    days; events of one day may be spread over several. A stay, given by the visitor and
    the day admitted until, is reported once, when the stream has an event of a
    later day and no departure of the visitor up to that day. Events more than
    a day older than the latest are too late and change nothing.
    """
    days = F.unix_date("day")
    events = spark.readStream.schema(EVENTS).parquet(source).withColumn("at", F.col("day").cast("timestamp")).withWatermark("at", "1 day")
    alerts = (
        events.select("immigration_number", "at", days.alias("day"), "departure", F.unix_date("admitted_until").alias("last"))
        .withColumn("neighbours", F.floor(F.col("immigration_number") / _NEIGHBOURS))
        .groupBy("neighbours")
        .applyInPandasWithState(_watch, _FOUND, _STATE, "append", GroupStateTimeout.EventTimeTimeout)
        .select("immigration_number", F.date_from_unix_date("last").alias("admitted_until"), F.date_from_unix_date("day").alias("arrival_date"))
    )
    writer = alerts.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def stream_overstay_alerts(spark: SparkSession, source: str, sink: str, checkpoint: str) -> DataFrame:
    """Runs the alert stream over all event files present and returns every alert raised so far."""
    run_to_end(start_overstay_stream(spark, source, sink, checkpoint))
    return spark.read.schema(ALERTS).parquet(sink)
