"""The grid radius join against brute force, and the shape of key plans."""

from __future__ import annotations

import math
import random

from reference import data_dir
from starmart.functions.geo import EARTH_RADIUS_KM
from starmart.operators.joins import within_radius
from starmart.plans import jobs


def brute_force(left, right, radius):
    out = set()
    for i, (a, b) in enumerate(left):
        for j, (c, d) in enumerate(right):
            p1, p2 = math.radians(a), math.radians(c)
            h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(d - b) / 2) ** 2
            if 2 * EARTH_RADIUS_KM * math.asin(math.sqrt(min(1.0, h))) <= radius:
                out.add((i, j))
    return out


def test_radius_join_matches_brute_force(spark):
    rng = random.Random(7)
    # Made-up points, dense near the date line and the poles.
    left = [(rng.uniform(-89.9, 89.9), rng.uniform(-180, 180)) for _ in range(150)]
    left += [(89.5, 10.0), (-89.95, -170.0), (0.0, 179.9), (0.0, -179.95)]
    right = [(a + rng.uniform(-1.5, 1.5), b + rng.uniform(-1.5, 1.5)) for a, b in left]
    right = [(max(-90.0, min(90.0, a)), ((b + 180) % 360) - 180) for a, b in right]
    right += [(89.9, -100.0), (0.0, -179.99)]
    ldf = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(left)], "li int, la double, lo double")
    rdf = spark.createDataFrame([(j, a, b) for j, (a, b) in enumerate(right)], "rj int, ra double, ro double")
    for radius in (100.0, 250.0):
        got = {(r.li, r.rj) for r in within_radius(ldf, rdf, radius, ("la", "lo"), ("ra", "ro")).collect()}
        assert got == brute_force(left, right, radius)


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_fact_plan_has_no_python_and_broadcasts_the_port_lookup(spark):
    plan = plan_of(jobs.fact_immigration(spark, data_dir("sf0.001")))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_scans_read_only_needed_columns(spark):
    plan = plan_of(jobs.dim_immigrant(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<cicid:double,i94bir:double,i94visa:double,biryear:double,gender:string>" in plan


def test_radius_analyses_have_no_cartesian_product(spark):
    for job in (jobs.arrivals_vs_foreign_born, jobs.airport_nearest_climate):
        plan = plan_of(job(spark, data_dir("sf0.001")))
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_reports_over_stored_tables_scan_only_their_columns(spark):
    plan = plan_of(jobs.gender_mix_by_port(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<i94port:string,gender:string>" in plan
    plan = plan_of(jobs.port_rank_by_month(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<port:string,month:int,year:int>" in plan
    assert "i94_arrivals" not in plan
