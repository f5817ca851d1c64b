"""Lookups by port label: made for each label, not for each arrival."""

from __future__ import annotations

import os

import pytest

from starmart.plans import analyses
from starmart.plans.warehouse import DIM_AIRPORT_SCHEMA, DIM_DEMOGRAPHICS_SCHEMA, FACT_IMMIGRATION_SCHEMA


@pytest.fixture()
def fact(spark, scratch):
    rows = [(1, "ALPHA, NY", "NY", "AAA", 1, 2016), (2, None, None, None, 1, 2016), (3, None, "NY", "ZZZ", 2, 2016)]
    path = os.path.join(scratch, "fact")
    spark.createDataFrame(rows, FACT_IMMIGRATION_SCHEMA).write.parquet(path)
    return spark.read.parquet(path)


def table(spark, schema, **values):
    return spark.createDataFrame([tuple(values.get(name) for name in schema.fieldNames())], schema)


def test_labels_are_taken_apart_after_counting(spark, fact, capsys):
    cities = table(spark, DIM_DEMOGRAPHICS_SCHEMA, city_id="Alpha_New York", city_name="Alpha", state_code="NY")
    analyses.diversity_vs_growth(fact, cities).explain()
    # The report goes on from stored counts: no step after them reads the arrivals.
    assert "FileScan" not in capsys.readouterr().out


def test_star_keys_are_added_without_moving_arrivals(spark, fact, capsys):
    airports = table(spark, DIM_AIRPORT_SCHEMA, airport_id="K1", iata_code="AAA")
    cities = table(spark, DIM_DEMOGRAPHICS_SCHEMA, city_id="Alpha_New York", city_name="Alpha", state_code="NY")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        keyed = analyses.conform_fact_keys(fact, airports, cities)
        keyed.explain()
        assert "Exchange hashpartitioning" not in capsys.readouterr().out
        got = {(r.immigration_number, r.airport_id, r.city_id) for r in keyed.collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert got == {(1, "K1", "Alpha_New York"), (2, None, None), (3, None, None)}
