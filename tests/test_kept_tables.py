"""Stored reports and histories that grow by changes, compared with a full recount."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import date

import pytest

from starmart import storage
from starmart.operators.sinks import sink_sql_table
from starmart.plans.dimension_history import DeliveryError, count_by_version, record_delivery, stored_history
from starmart.plans.port_month_store import UnknownRowsError, start_report, stored_report, update_report

FACT = "immigration_number long, city string, state_code string, port string, month int, year int"


def _recount(rows):
    groups = defaultdict(list)
    for _, _, state, port, month, year in rows:
        groups[port, year, month].append(state)
    return {(*k, len(v), len(set(v) - {None})) for k, v in groups.items()}


def test_report_equals_a_recount_after_every_batch(spark, scratch):
    rng = random.Random(2)

    def row():
        return (rng.randint(1, 9), "x", rng.choice(["NY", "TX", None]), rng.choice(["NYC", "MIA", None]), rng.randint(1, 2), 2016)

    rows = [row() for _ in range(60)]
    start_report(spark.createDataFrame(rows, FACT), scratch)
    for batch in range(3):
        gone = rng.sample(rows, 15)
        came = [row() for _ in range(4 * batch)]
        for r in gone:
            rows.remove(r)
        rows += came
        changes = spark.createDataFrame([(*r, -1) for r in gone] + [(*r, 1) for r in came], FACT + ", change int")
        assert update_report(changes, scratch, f"batch {batch}")
        assert not update_report(changes, scratch, f"batch {batch}")
        assert {tuple(r) for r in stored_report(spark, scratch).collect()} == _recount(rows)


def test_removing_unknown_rows_fails_and_leaves_the_report(spark, scratch):
    start_report(spark.createDataFrame([(1, "x", "NY", "NYC", 1, 2016)], FACT), scratch)
    unknown = spark.createDataFrame([(1, "x", "TX", "NYC", 1, 2016, -1)], FACT + ", change int")
    with pytest.raises(UnknownRowsError):
        update_report(unknown, scratch, "wrong")
    assert [tuple(r) for r in stored_report(spark, scratch).collect()] == [("NYC", 2016, 1, 1, 1)]


def test_history_has_a_row_for_each_run_of_equal_deliveries(spark, scratch):
    schema = "id string, name string, code string"
    deliveries = {
        date(2012, 1, 1): [("a", "A", None), ("b", "B", "X"), ("b", "B", "X")],
        date(2013, 1, 1): [("a", "A", None), ("b", "B2", "X"), ("c", None, "X")],
        date(2014, 1, 1): [("a", "A", "X"), ("c", None, "X")],
        date(2015, 1, 1): [("a", "A", "X"), ("b", "B2", "X")],
    }
    for day, rows in deliveries.items():
        assert record_delivery(spark.createDataFrame(rows, schema), scratch, day, "id")
        assert not record_delivery(spark.createDataFrame(rows, schema), scratch, day, "id")
    y = [date(year, 1, 1) for year in range(2012, 2016)]
    want = {
        ("a", "A", None, y[0], y[2]): 0, ("a", "A", "X", y[2], None): 3, ("b", "B", "X", y[0], y[1]): 2,
        ("b", "B2", "X", y[1], y[2]): 1, ("b", "B2", "X", y[3], None): 0, ("c", None, "X", y[1], y[3]): 0,
    }
    days = ["2011-12-31", "2012-01-01", "2012-12-31", "2013-01-01", "2014-01-01", "2015-01-01", "2019-01-01", None]
    facts = spark.createDataFrame([("X", d) for d in days] + [(None, "2012-01-01"), ("?", "2012-01-01")], "port string, day string")
    facts = facts.selectExpr("port", "cast(day as date) as day")
    got = count_by_version(facts, stored_history(spark, scratch), "port", "day", "id", "code").collect()
    assert {tuple(r)[:5]: r.arrivals for r in got} == want and len(got) == len(want)

    published = storage.published_version(spark, scratch)
    for rows, day in (([("a", "A", "X"), ("a", "B", "X")], date(2016, 1, 1)), ([(None, "A", "X")], date(2016, 1, 1)), ([("a", "A", "X")], date(2013, 6, 1))):
        with pytest.raises(DeliveryError):
            record_delivery(spark.createDataFrame(rows, schema), scratch, day, "id")
    assert storage.published_version(spark, scratch) == published


def test_a_failed_write_leaves_the_catalog_table_readable(spark, scratch):
    name = "published_numbers"

    def refuse(written):
        raise ValueError(f"{written.count()} rows are not enough")

    sink_sql_table(spark.range(3), name, scratch)
    reader = spark.table(name)
    with pytest.raises(ValueError, match="2 rows"):
        sink_sql_table(spark.range(2), name, scratch, refuse)
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        sink_sql_table(spark.range(2).selectExpr("id div 0 as id"), name, scratch)
    assert spark.table(name).count() == 3
    sink_sql_table(spark.range(5), name, scratch)
    assert spark.table(name).count() == 5 and reader.count() == 3
    sink_sql_table(spark.range(2).selectExpr("id", "'x' as more"), name, scratch)
    assert spark.table(name).columns == ["id", "more"]
    spark.sql(f"DROP TABLE {name}")
