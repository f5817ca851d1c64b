"""File intake on hand-written input, and sinks after a stop."""

from __future__ import annotations

import datetime
import os

import pandas as pd
import pytest

from starmart.operators.sinks import sink_parquet_partitioned
from starmart.plans.arrival_reports import quarantined_arrivals
from starmart.sources.arrival_files import read_arrival_parquet, read_arrival_sas
from starmart.sources.files import scan_csv
from starmart.sources.tables import ARRIVAL_SCHEMA, MissingColumnsError
from starmart.streaming.merge import append_new_rows, stored_partitions

REQUIRED = "1.0D cicid, 2016.0D i94yr, 4.0D i94mon, 20545.0D arrdate, 'NY' i94addr"


def test_csv_fields_with_quotes_separators_and_line_breaks(spark, scratch):
    path = os.path.join(scratch, "airports.csv")
    with open(path, "w") as f:
        f.write('ident,name,type\nA1,"The ""Old"" Field, North",small\nA2,"Two\nlines",large\n')
    got = [tuple(r) for r in scan_csv(spark, path, multi_line=True).collect()]
    assert got == [("A1", 'The "Old" Field, North', "small"), ("A2", "Two\nlines", "large")]


def test_each_arrival_file_is_checked_and_named(spark, scratch):
    good, bad = os.path.join(scratch, "good"), os.path.join(scratch, "bad")
    spark.sql(f"SELECT {REQUIRED}, 'AAA' i94port, 'own.sas7bdat' source_file").coalesce(1).write.parquet(good)
    spark.sql(f"SELECT {REQUIRED}, 'BBB' i94port").coalesce(1).write.mode("append").parquet(good)
    names = {r.i94port: r.source_file for r in read_arrival_parquet(spark, good).collect()}
    assert names["AAA"] == "own.sas7bdat" and names["BBB"].endswith(".parquet")
    spark.sql(f"SELECT {REQUIRED}, 'AAA' i94port").write.parquet(bad)
    spark.sql(f"SELECT {REQUIRED}").write.mode("append").parquet(bad)
    with pytest.raises(MissingColumnsError, match="parquet lacks required columns: i94port"):
        read_arrival_parquet(spark, bad)


def test_arrival_files_in_folders_with_odd_names(spark, scratch):
    folder = os.path.join(scratch, "march & april 100%", "part one")
    spark.sql(f"SELECT {REQUIRED}, 'AAA' i94port").write.parquet(folder)
    assert read_arrival_parquet(spark, folder).count() == 1


def test_dates_decoded_from_sas_files_become_day_counts(spark, scratch):
    with open(os.path.join(scratch, "arr.sas7bdat"), "wb") as f:
        f.write(b"stand-in")

    def decoder(content):
        row = {"cicid": 1.0, "i94yr": 2016.0, "i94mon": 4.0, "i94port": b"AAA", "i94addr": b"NY"}
        yield pd.DataFrame([row | {"arrdate": pd.Timestamp(2016, 4, 1), "depdate": pd.NaT}])

    got = read_arrival_sas(spark, scratch, decoder).first()
    assert got.arrdate == (datetime.date(2016, 4, 1) - datetime.date(1960, 1, 1)).days == 20545
    assert got.depdate is None or got.depdate != got.depdate


def test_large_whole_numbers_are_valid_ids(spark):
    ids = [2e18, 1.5, None, float("nan"), float("inf"), 7.0]
    names = ARRIVAL_SCHEMA.fieldNames()
    rows = [tuple({"cicid": i, "i94yr": 2016.0, "i94mon": 13.0 if i == 7.0 else 4.0}.get(n) for n in names) for i in ids]
    got = [(r.cicid, r.reason) for r in quarantined_arrivals(spark.createDataFrame(rows, ARRIVAL_SCHEMA)).collect()]
    assert len(got) == 5 and (7.0, "bad_period") in got and all(i != 2e18 for i, _ in got)


def test_replacing_a_table_removes_old_partitions(spark, scratch):
    path, key = os.path.join(scratch, "table"), "spark.sql.sources.partitionOverwriteMode"
    spark.conf.set(key, "dynamic")
    try:
        for year in (2015, 2016):
            sink_parquet_partitioned(spark.sql(f"SELECT 1 v, {year} year"), path, ["year"])
    finally:
        spark.conf.unset(key)
    assert [r.year for r in spark.read.parquet(path).collect()] == [2016]


def test_replayed_batch_adds_nothing_and_reads_its_months_only(spark, scratch):
    path = os.path.join(scratch, "sink")
    rows = spark.createDataFrame([(i, 2016, i % 3 or None) for i in range(30)], "id int, year int, month int")
    touched = append_new_rows(rows, path, rows.schema, ["year", "month"])
    os.remove(os.path.join(path, "_SUCCESS"))  # as after a stop, or on a cluster that writes none
    append_new_rows(rows, path, rows.schema, ["year", "month"])
    assert spark.read.parquet(path).count() == 30
    one = stored_partitions(spark, path, rows.schema, [r for r in touched if r.month is None], ["year", "month"])
    assert one.count() == 10 and one.inputFiles()
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "PartitionFilters: []" not in plan
