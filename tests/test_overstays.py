"""Overstay alerts over made-up visitors: timers, restarts and repeated events."""

from __future__ import annotations

import datetime
import os

from pyspark.sql import types as T

from starmart.streaming import overstays

RAW = T.StructType([
    T.StructField("cicid", T.DoubleType()), T.StructField("arrdate", T.DoubleType()),
    T.StructField("depdate", T.DoubleType()), T.StructField("dtaddto", T.StringType()),
])


def day(number):
    return datetime.date(2016, 1, number)


def arrival(visitor, on, until):
    return (visitor, day(on), False, until and day(until))


def departure(visitor, on):
    return (visitor, day(on), True, None)


def test_alerts_across_restarts(spark, scratch):
    source, sink, progress = (os.path.join(scratch, name) for name in ("events", "alerts", "progress"))

    def land(*events):
        spark.createDataFrame(list(events), overstays.EVENTS).write.mode("append").parquet(source)
        found = [tuple(r) for r in overstays.stream_overstay_alerts(spark, source, sink, progress).collect()]
        assert len(found) == len(set(found))
        return {(visitor, until.day, arrived.day) for visitor, until, arrived in found}

    # 1 stays too long, 2 leaves on the last day, 3 has no last day, 1000 was over time when it came.
    assert land(arrival(1, 1, 5), arrival(1, 1, 5), arrival(2, 1, 5), arrival(3, 2, None), arrival(1000, 4, 3)) == {(1000, 3, 4)}
    # Not over yet on the last day itself.
    assert land(departure(2, 5), arrival(4, 5, 9)) == {(1000, 3, 4)}
    # An event of someone else is enough; a late departure and a repeated arrival change nothing.
    first = {(1000, 3, 4), (1, 5, 1)}
    assert land(arrival(5, 6, 20)) == first
    assert land(departure(1, 7), arrival(1, 7, 5), arrival(1, 7, 12)) == first
    # Nothing new: the restart repeats nothing. Visitor 1 left before the 12th.
    assert {tuple((r[0], r[1].day, r[2].day)) for r in overstays.stream_overstay_alerts(spark, source, sink, progress).collect()} == first
    assert land(arrival(6, 15, None)) == first | {(4, 9, 5)}


def test_events_of_records(spark):
    rows = [(7.0, 20454.0, 20460.0, "01102016"), (8.0, 20454.9, None, "D/S"), (9.0, None, None, "01102016"), (None, 20454.0, None, None)]
    events = overstays.visitor_events(spark.createDataFrame(rows, RAW))
    assert events.schema.simpleString() == spark.createDataFrame([], overstays.EVENTS).schema.simpleString()
    assert {tuple(r) for r in events.collect()} == {
        (7, day(1), False, day(10)), (7, day(7), True, None), (8, day(1), False, None),
    }


def test_neighbouring_visitors_share_a_state(spark, scratch):
    source, sink, progress = (os.path.join(scratch, name) for name in ("events", "alerts", "progress"))
    events = [arrival(visitor, 1, 5) for visitor in range(2000)] + [departure(visitor, 4) for visitor in range(0, 2000, 2)] + [arrival(5000, 9, None)]
    spark.createDataFrame(events, overstays.EVENTS).write.parquet(source)
    query = overstays.start_overstay_stream(spark, source, sink, progress)
    query.awaitTermination()
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] == 2
    assert {r.immigration_number for r in spark.read.parquet(sink).collect()} == set(range(1, 2000, 2))
