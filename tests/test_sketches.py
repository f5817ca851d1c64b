"""Approximate summaries checked against exact answers on the same rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from reference import data_dir
from starmart.plans import arrival_reports
from starmart.sources.tables import ARRIVALS, read_table


def test_heavy_hitters_bounds(spark):
    arrivals = read_table(spark, data_dir("sf0.01"), ARRIVALS)
    n = arrivals.count()
    exact = {r.i94port: r["count"] for r in arrivals.where(F.col("i94port").isNotNull()).groupBy("i94port").count().collect()}
    got = {r.port: r.estimated_arrivals for r in arrival_reports.heavy_hitter_ports(arrivals.repartition(8)).collect()}
    assert {p for p, c in exact.items() if c >= 0.01 * n} <= set(got)
    assert all(exact[p] >= 0.009 * n for p in got)
    assert all(abs(got[p] - exact[p]) <= 0.001 * n for p in got)


def test_heavy_hitters_with_a_tiny_summary_stay_within_bounds(spark):
    # Made-up skewed column: one value holds a third of the rows.
    rows = [("hot",)] * 300 + [(f"v{i % 97}",) for i in range(600)] + [(None,)] * 10
    df = spark.createDataFrame(rows, "i94port string").repartition(5)
    from starmart.operators.sketches import heavy_hitters

    got = {r.item: r.estimated_count for r in heavy_hitters(df, "i94port", support=0.05, tracked=60).collect()}
    assert set(got) == {"hot"} and 0 <= got["hot"] - 300 <= len(rows) * 2.7 / 60


def test_approx_distinct_within_five_percent(spark):
    arrivals = read_table(spark, data_dir("sf0.01"), ARRIVALS)
    exact = {(r.port, r.year): r.n for r in arrivals.groupBy(
        F.col("i94port").alias("port"), F.col("i94yr").cast("int").alias("year")
    ).agg(F.count_distinct("admnum").alias("n")).collect()}
    got = {(r.port, r.year): r.estimated_travellers for r in
           arrival_reports.approx_distinct_travellers_by_port(arrivals).collect()}
    assert set(got) == set(exact)
    for key, n in exact.items():
        assert abs(got[key] - n) <= 0.05 * n


def test_approx_quantiles_within_rank_error(spark):
    arrivals = read_table(spark, data_dir("odd"), ARRIVALS)
    got = arrival_reports.approx_age_quantiles_by_port(arrival_reports.distinct_records(arrivals)).collect()
    ages = (
        arrivals.distinct().where(F.col("i94bir").isNotNull())
        .groupBy("i94port").agg(F.collect_list(F.col("i94bir").cast("int")).alias("ages")).collect()
    )
    by_port = {r.i94port: sorted(r.ages) for r in ages}
    for row in got:
        values = by_port[row.port]
        assert row.records == len(values)
        for q, v in ((0.5, row.median_age), (0.9, row.p90_age)):
            below = sum(a < v for a in values) / len(values)
            at_or_below = sum(a <= v for a in values) / len(values)
            assert below <= q + 0.01 and at_or_below >= q - 0.01


def test_sample_is_repeatable_and_stratified(spark):
    arrivals = read_table(spark, data_dir("sf0.01"), ARRIVALS)
    one = arrival_reports.sample_arrivals_by_port(arrivals)
    two = arrival_reports.sample_arrivals_by_port(arrivals.repartition(3))
    assert one.exceptAll(two).count() == 0 and two.exceptAll(one).count() == 0
    ports_in = arrivals.select("i94port").distinct().count()
    assert one.select("i94port").distinct().count() >= 0.9 * ports_in
    assert 0 < one.count() < arrivals.count()
