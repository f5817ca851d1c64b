"""Streams over monthly files: dedup across micro-batches, restart from progress."""

from __future__ import annotations

import os
import re

from pyspark.sql import functions as F

from reference import compare, data_dir, run_reference
from starmart.plans import jobs, monthly_load
from starmart.plans.reference_sql import reference_sql
from starmart.sources.tables import ARRIVALS, LABEL_LINES, read_table
from starmart.streaming import jobs as streams


def monthly_files(spark, folder, target, months=4):
    """Split the first months of the arrival table into one Parquet folder per file,
    plus a repeat of one month's rows in a later file."""
    arrivals = read_table(spark, folder, ARRIVALS)
    names = [r.source_file for r in arrivals.select("source_file").distinct().orderBy("source_file").limit(months).collect()]
    for i, name in enumerate(names):
        part = arrivals.where(F.col("source_file") == name)
        part.coalesce(1).write.parquet(os.path.join(target, f"{i:02d}-{name}.parquet"))
    repeat = arrivals.where(F.col("source_file") == names[0]).limit(50)
    repeat.coalesce(1).write.parquet(os.path.join(target, f"{months:02d}-repeat.parquet"))
    return arrivals.where(F.col("source_file").isin(names))


def flatten(spark, source, target):
    # The file source watches one folder of files: move each part file up.
    os.makedirs(target)
    for sub in sorted(os.listdir(source)):
        for f in os.listdir(os.path.join(source, sub)):
            if f.endswith(".parquet"):
                os.link(os.path.join(source, sub, f), os.path.join(target, f"{sub}-{f}"))


def test_fact_stream_dedups_across_batches_and_restarts(spark, scratch):
    folder = data_dir("sf0.001")
    staged = os.path.join(scratch, "staged")
    landing = os.path.join(scratch, "landing")
    expected_rows = monthly_files(spark, folder, staged)
    flatten(spark, staged, landing)
    lines = read_table(spark, folder, LABEL_LINES)
    sink, progress = os.path.join(scratch, "fact"), os.path.join(scratch, "progress")
    # A first run that sees the first two files only, as if it had stopped there.
    later = sorted(os.listdir(landing))[2:]
    waiting = os.path.join(scratch, "waiting")
    os.makedirs(waiting)
    for name in later:
        os.rename(os.path.join(landing, name), os.path.join(waiting, name))
    before = streams.stream_fact_immigration(spark, landing, lines, sink, progress).count()
    for name in later:
        os.rename(os.path.join(waiting, name), os.path.join(landing, name))
    got = streams.stream_fact_immigration(spark, landing, lines, sink, progress)
    assert 0 < before < got.count()
    from starmart.plans.warehouse import fact_immigration, port_lookup

    want = fact_immigration(expected_rows, port_lookup(lines))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    assert got.count() == got.distinct().count()


def test_port_month_stream_matches_reference(spark, scratch):
    folder = data_dir("sf0.001")
    sink, progress = os.path.join(scratch, "sink"), os.path.join(scratch, "progress")
    got = streams.stream_port_month_arrivals(spark, os.path.join(folder, "i94_arrivals.parquet"), sink, progress)
    expected = run_reference(reference_sql()["stream_port_month_arrivals"], folder)
    assert compare(got, expected) == []
    # A restart with nothing new keeps the same result.
    again = streams.stream_port_month_arrivals(spark, os.path.join(folder, "i94_arrivals.parquet"), sink, progress)
    assert compare(again, expected) == []


def test_a_new_file_goes_on_from_stored_progress(spark, scratch):
    arrivals = read_table(spark, data_dir("sf0.001"), ARRIVALS)
    names = [r.source_file for r in arrivals.select("source_file").distinct().orderBy("source_file").limit(3).collect()]
    landing = os.path.join(scratch, "i94_arrivals.parquet")

    def land(name):
        arrivals.where(F.col("source_file") == name).coalesce(1).write.mode("append").parquet(landing)

    def batches():
        """Names of the finished micro-batches in the only progress folder."""
        base = spark.conf.get("spark.checkpoint.dir")
        found = [d for d, _, _ in os.walk(base) if d.endswith("/progress/commits") and "stream_port_month_arrivals" in d and os.path.getmtime(d) >= started]
        assert len(found) == 1
        return sorted(int(n) for n in os.listdir(found[0]) if n.isdigit())

    started = os.path.getmtime(scratch)
    for i, name in enumerate(names):
        land(name)
        got = {(r.port, r.year, r.month): r.arrivals for r in jobs.stream_port_month_arrivals(spark, scratch).collect()}
        seen = arrivals.where(F.col("source_file").isin(names[: i + 1])).selectExpr(
            "cicid", "i94addr", "i94port", "int(i94yr) as year", "int(i94mon) as month").distinct()
        assert got == {(r.i94port, r.year, r.month): r["count"] for r in seen.groupBy("i94port", "year", "month").count().collect()}
        assert batches() == list(range(i + 1))


def test_files_that_landed_together_are_merged_once(spark, scratch):
    arrivals = read_table(spark, data_dir("sf0.001"), ARRIVALS)
    landing, sink, progress = (os.path.join(scratch, name) for name in ("landing", "sink", "progress"))
    arrivals.repartition(5).write.parquet(landing)
    got = streams.stream_port_month_arrivals(spark, landing, sink, progress)
    assert got.agg(F.sum("arrivals")).first()[0] == arrivals.select("cicid", "i94addr", "i94port", "i94yr", "i94mon").distinct().count()
    assert [n for n in os.listdir(f"{progress}/commits") if n.isdigit()] == ["0"]
    # One file for each small month.
    months = [files for _, _, files in os.walk(f"{sink}/keys") if any(f.startswith("part-") for f in files)]
    assert months and all(sum(f.startswith("part-") for f in files) == 1 for files in months)


def test_records_without_a_month_are_loaded(spark, scratch):
    records = read_table(spark, data_dir("sf0.001"), ARRIVALS).limit(20)
    lines = read_table(spark, data_dir("sf0.001"), LABEL_LINES)
    monthly_load.start_monthly_tables(records, lines, scratch)
    odd = records.limit(3).withColumn("i94mon", F.lit(None).cast("double"))
    for _ in range(2):
        monthly_load.load_each_month(odd, lines, scratch)
    stored = monthly_load.stored_fact(spark, scratch)
    assert stored.where("month is null").count() == odd.select("cicid", "i94addr", "i94port", "i94yr").distinct().count()


def read_columns(query, capsys):
    """Names and types of the columns that a finished stream read from its files."""
    streams.run_to_end(query)
    capsys.readouterr()
    query.explain()
    return re.search(r"ReadSchema: struct<(.*)>", capsys.readouterr().out)[1].split(",")


def test_fact_stream_reads_only_its_columns(spark, scratch, capsys):
    folder = data_dir("sf0.001")
    query = streams.start_fact_stream(
        spark, os.path.join(folder, "i94_arrivals.parquet"), read_table(spark, folder, LABEL_LINES),
        os.path.join(scratch, "fact"), os.path.join(scratch, "progress"),
    )
    assert sorted(read_columns(query, capsys)) == [
        "cicid:double", "i94addr:string", "i94mon:double", "i94port:string", "i94yr:double",
    ]


def test_arrival_month_stream_reads_only_its_columns(spark, scratch, capsys):
    query = streams.start_arrival_month_stream(
        spark, os.path.join(data_dir("sf0.001"), "i94_arrivals.parquet"), os.path.join(scratch, "sink"), os.path.join(scratch, "progress")
    )
    assert sorted(read_columns(query, capsys)) == [
        "arrdate:double", "cicid:double", "i94mon:double", "i94port:string", "i94yr:double",
    ]
