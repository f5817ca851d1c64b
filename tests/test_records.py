"""Stored distinct records: one whole-row dedup per input, reused while the input is unchanged."""

from __future__ import annotations

import glob
import os

from starmart.plans.arrival_reports import gender_mix_by_port, stored_records, visitors_present_by_month


def _attempts(spark):
    root = spark.conf.get("spark.checkpoint.dir")
    return sorted(glob.glob(os.path.join(root, "starmart", "records-*", "attempt-*")))


ARRIVALS = "cicid double, i94port string, gender string, source_file string"


def test_records_are_stored_once_and_follow_input_changes(spark, scratch):
    path = os.path.join(scratch, "arrivals")
    rows = [(1.0, "NYC", "F", "jan"), (1.0, "NYC", "F", "jan"), (2.0, None, None, None), (2.0, None, None, None), (3.0, "BOS", "M", "jan")]
    spark.createDataFrame(rows, ARRIVALS).write.parquet(path)
    before = set(_attempts(spark))

    first = stored_records(spark.read.parquet(path), path)
    assert sorted(map(tuple, first.collect()), key=repr) == sorted(set(rows), key=repr)
    made = set(_attempts(spark)) - before
    assert len(made) == 1

    again = stored_records(spark.read.parquet(path), path)
    assert set(_attempts(spark)) - before == made
    assert sorted(map(tuple, again.collect()), key=repr) == sorted(set(rows), key=repr)
    by_port = {r.port: (r.arrivals, r.female, r.male) for r in gender_mix_by_port(again).collect()}
    assert by_port == {"NYC": (1, 1, 0), None: (1, 0, 0), "BOS": (1, 0, 1)}

    # A new month is stored beside the rows that are there, which stay as they are.
    new = [(4.0, "BOS", "F", "feb"), (4.0, "BOS", "F", "feb")]
    spark.createDataFrame(new, ARRIVALS).coalesce(1).write.mode("append").parquet(path)
    assert sorted(map(tuple, stored_records(spark.read.parquet(path), path).collect()), key=repr) == sorted(set(rows + new), key=repr)
    month = set(_attempts(spark)) - before - made
    assert len(month) == 1 and made <= set(_attempts(spark))
    assert [r.cicid for r in spark.read.parquet(*month).collect()] == [4.0]

    # More files of earlier months repeat stored rows, nulls included; only the others are added.
    more = [rows[0], rows[2], (5.0, "BOS", None, "jan")]
    spark.createDataFrame(more, ARRIVALS).write.mode("append").parquet(path)
    assert sorted(map(tuple, stored_records(spark.read.parquet(path), path).collect()), key=repr) == sorted(set(rows + new + more), key=repr)
    assert len(set(_attempts(spark)) - before) == 3

    # A replaced file takes its rows away.
    spark.createDataFrame(new, ARRIVALS).write.mode("overwrite").parquet(path)
    assert [tuple(r) for r in stored_records(spark.read.parquet(path), path).collect()] == [new[0]]


def test_repeated_record_numbers_from_narrow_counts(spark):
    from starmart.plans.arrival_reports import distinct_records, duplicate_record_ids

    # Made-up rows: a NaN record number on two different rows, an exact
    # repeat (not a conflict), a number on two different rows and null numbers.
    rows = [(float("nan"), "A"), (float("nan"), "B"), (1.0, "A"), (1.0, "A"),
            (2.0, "A"), (2.0, "B"), (2.0, "B"), (None, "A"), (None, "B")]
    df = spark.createDataFrame(rows, "cicid double, i94port string")
    got = sorted(map(tuple, duplicate_record_ids(df, distinct_records(df)).collect()), key=repr)
    assert got == [(2, 3, 2), (None, 2, 2)]


def test_visitors_count_at_month_ends_between_arrival_and_departure(spark):
    # Made-up stays; day 20454 is 2016-01-01, and the months reported are January and March 2016.
    rows = [
        (1.0, 1.0, "NY", 20454.0, 20454.0 + 31),  # leaves on February 1st: present at the end of January only
        (2.0, 1.0, "NY", 20454.0 + 30, 20454.0 + 30),  # leaves on the day of arrival
        (3.0, 3.0, "NY", 20000.0, 20454.0 + 95),  # came long before the first month, leaves in April
        (4.0, 3.0, None, 20454.0 + 45, None),  # came in February, no departure known
        (5.0, 3.0, "CA", 20454.0 + 80, 20454.0 + 60),  # leaves before arriving
        (6.0, 3.0, "CA", None, 20454.0 + 99),
    ]
    records = spark.createDataFrame(
        [(i, 2016.0, month, state, came, left) for i, month, state, came, left in rows],
        "cicid double, i94yr double, i94mon double, i94addr string, arrdate double, depdate double",
    )
    got = {tuple(r) for r in visitors_present_by_month(records).collect()}
    assert got == {(2016, 1, "NY", 2, 0), (2016, 3, "NY", 1, 0), (2016, 3, None, 0, 1)}
    assert visitors_present_by_month(records.where("false")).count() == 0
