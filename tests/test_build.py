"""Checks, gates, the build and its resume, publishing and the month refresh."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from reference import data_dir
from starmart.operators.quality import EmptyTableError, MissingTableError, check_non_empty
from starmart.operators.sinks import sink_parquet_partitioned
from starmart.plans import build, jobs
from starmart.plans.warehouse import FACT_IMMIGRATION_SCHEMA, fact_immigration, port_lookup
from starmart.storage import published_version
from starmart.sources.tables import ARRIVALS, LABEL_LINES, RAW_TABLES, read_inputs, read_table, table_path


def test_missing_and_empty_tables_raise_different_errors(spark, scratch):
    empty = spark.createDataFrame([], "x int")
    with pytest.raises(MissingTableError):
        build.checked_write("t", None, os.path.join(scratch, "t"))
    with pytest.raises(EmptyTableError):
        build.checked_write("t", empty, os.path.join(scratch, "t"))
    with pytest.raises(MissingTableError):
        check_non_empty({"t": None})
    assert check_non_empty({"t": empty}).first().passed is False


def test_failed_check_leaves_previous_output(spark, scratch):
    path = os.path.join(scratch, "dim_immigrant")
    good = spark.createDataFrame([(1, 2, 3, 4, "F")], "a long, b int, c int, d int, e string")
    build.checked_write("dim_immigrant", good, path)
    before = published_version(spark, path)
    with pytest.raises(EmptyTableError):
        build.checked_write("dim_immigrant", good.where("a < 0"), path)
    assert published_version(spark, path) == before
    assert spark.read.parquet(before).count() == 1


def test_write_that_stops_midway_leaves_previous_table(spark, scratch):
    path = os.path.join(scratch, "dim_immigrant")
    rows = spark.range(100).selectExpr("id as immigration_number", "cast(id as int) as age")
    build.checked_write("dim_immigrant", rows, path)
    broken = rows.withColumn("age", F.when(F.col("age") == 99, F.raise_error(F.lit("stopped"))).otherwise(F.col("age")))
    with pytest.raises(Exception, match="stopped"):
        build.checked_write("dim_immigrant", broken, path)
    assert spark.read.parquet(published_version(spark, path)).count() == 100
    # The next good write replaces it, older versions and failed ones aside.
    build.checked_write("dim_immigrant", rows.where("age < 7"), path)
    assert spark.read.parquet(published_version(spark, path)).count() == 7


def test_build_then_resume_rebuilds_only_missing_tables(spark, scratch):
    folder = data_dir("sf0.001")
    inputs = read_inputs(spark, folder)
    paths = [table_path(folder, n) for n in RAW_TABLES]
    built = {r.table_name: r.rows for r in build.build_warehouse(spark, inputs, scratch, paths).collect()}
    assert set(built) == set(build.BUILD_ORDER) and all(n > 0 for n in built.values())
    # Simulate a stop: one table was written but not published, another was never written.
    os.rename(os.path.join(scratch, "dim_airport", "_published"), os.path.join(scratch, "stale_airport"))
    os.rename(os.path.join(scratch, "dim_temperature"), os.path.join(scratch, "stale_temperature"))
    resumed = {r.table_name: (r.rows, r.rebuilt) for r in
               build.resume_warehouse_build(spark, inputs, paths, scratch).collect()}
    assert {t for t, (_, again) in resumed.items() if again} == {"dim_airport", "dim_temperature"}
    assert {t: n for t, (n, _) in resumed.items()} == built
    again = build.resume_warehouse_build(spark, inputs, paths, scratch).collect()
    assert not any(r.rebuilt for r in again)


def test_partitioned_layout_and_partition_pruning(spark, scratch):
    folder = data_dir("sf0.001")
    build.build_warehouse(spark, read_inputs(spark, folder), scratch)
    temps = build.read_back(spark, scratch, "dim_temperature")
    assert any(d.startswith("country=") for d in os.listdir(published_version(spark, os.path.join(scratch, "dim_temperature"))))
    plan = temps.where(F.col("country") == "United States")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(country" in plan


def test_json_export_round_trip_keeps_nulls(spark, scratch):
    folder = data_dir("odd")
    got = build.export_fact_json(
        spark, read_table(spark, folder, ARRIVALS), read_table(spark, folder, LABEL_LINES),
        os.path.join(scratch, "json"),
    )
    want = jobs.fact_immigration(spark, folder)
    assert got.schema == FACT_IMMIGRATION_SCHEMA
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    assert got.where(F.col("city").isNull()).count() > 0


def test_month_refresh_replaces_only_loaded_months(spark, scratch):
    folder = data_dir("sf0.001")
    arrivals = read_table(spark, folder, ARRIVALS)
    lines = read_table(spark, folder, LABEL_LINES)
    april = arrivals.where("i94yr = 2016 AND i94mon = 4")
    may = arrivals.where("i94yr = 2016 AND i94mon = 5")
    path = os.path.join(scratch, "fact")
    build.refresh_fact_months(spark, april, lines, path)
    build.refresh_fact_months(spark, may.limit(3), lines, path)
    want = sorted(fact_immigration(april.unionByName(may), port_lookup(lines)).collect())
    # The corrected May replaces the partial one; loading it again changes nothing.
    for _ in range(2):
        got = build.refresh_fact_months(spark, may, lines, path)
        assert sorted(got.collect()) == want


def test_catalog_tables_are_queryable_by_name(spark):
    folder = data_dir("sf0.001")
    counts = {r.table_name: r.rows for r in jobs.register_warehouse_tables(spark, folder).collect()}
    assert counts["fact_immigration"] == spark.table("fact_immigration").count() > 0


def test_null_keys_stop_the_write(spark, scratch):
    from starmart.operators.quality import NullKeyError

    rows = spark.createDataFrame([(None, 1, 2, 3, "F")], "immigration_number long, a int, b int, c int, g string")
    with pytest.raises(NullKeyError):
        build.checked_write("dim_immigrant", rows, os.path.join(scratch, "dim_immigrant"))
    assert published_version(spark, os.path.join(scratch, "dim_immigrant")) is None


def test_partition_values_read_back_unchanged(spark, scratch):
    from pyspark.sql import types as T

    from starmart.operators.sinks import read_parquet, sink_parquet_partitioned

    schema = T.StructType([T.StructField("v", T.IntegerType()), T.StructField("state_name", T.StringType()),
                           T.StructField("city_name", T.StringType())])
    df = spark.createDataFrame([(1, "007", "a/b"), (2, "", "x y"), (3, None, "ü")], schema)
    path = os.path.join(scratch, "t")
    sink_parquet_partitioned(df, path, ["state_name", "city_name"])
    got = read_parquet(spark, path, schema)
    assert sorted(got.collect(), key=lambda r: r.v) == [(1, "007", "a/b"), (2, None, "x y"), (3, None, "ü")]


def test_many_small_folders_are_written_by_several_tasks(spark, scratch):
    rows = spark.range(60).selectExpr("id", "id % 30 as city")
    sink_parquet_partitioned(rows, f"{scratch}/cities", ["city"])
    parts = [[f.split("-")[1] for f in files if f.startswith("part-")] for _, _, files in os.walk(f"{scratch}/cities")]
    assert sum(map(len, parts)) == 30 and len({task for names in parts for task in names}) > 3
