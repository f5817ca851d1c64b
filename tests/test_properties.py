"""Properties that hold for any input: generated rows, including nulls and repeats."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starmart.operators.joins import lookup_enrich
from starmart.operators.relational import pivot_sum
from starmart.plans.warehouse import fact_immigration
from starmart.sources.labels import PORT_ENTRY
from starmart.sources.tables import ARRIVAL_SCHEMA

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))

codes = st.sampled_from(["AAA", "BBB", "CCC", None])
rows = st.lists(
    st.tuples(codes, st.sampled_from(["x", "y", None]), st.one_of(st.none(), st.integers(-5, 5))),
    min_size=0, max_size=25,
)


@SETTINGS
@given(rows)
def test_lookup_keeps_every_row(spark, data):
    df = spark.createDataFrame(data, "k string, c string, v int")
    lookup = spark.createDataFrame([("AAA", "A"), ("BBB", "B")], "code string, label string")
    out = lookup_enrich(df, "k", lookup, "code", "label", "label", max_lookup_rows=2)
    assert out.count() == len(data)
    assert out.where(F.col("k").isin("AAA", "BBB") & F.col("label").isNull()).count() == 0


@SETTINGS
@given(rows)
def test_pivot_totals_equal_long_totals(spark, data):
    df = spark.createDataFrame(data, "k string, c string, v int")
    wide = pivot_sum(df.where("c IS NOT NULL"), ["k"], "c", "v", values=["x", "y"])
    wide_total = wide.select(F.coalesce(F.sum("x"), F.lit(0)) + F.coalesce(F.sum("y"), F.lit(0))).first()[0]
    long_total = df.where("c IS NOT NULL").select(F.coalesce(F.sum("v"), F.lit(0))).first()[0]
    assert wide_total == long_total


arrival_rows = st.lists(
    st.tuples(
        st.sampled_from([1.0, 2.0, 2.5, None]), st.sampled_from([2015.0, 2016.0]),
        st.sampled_from([1.0, 12.0]), codes, st.sampled_from(["NY", None]),
    ),
    min_size=1, max_size=30,
)


@SETTINGS
@given(arrival_rows, st.integers(1, 5))
def test_fact_ignores_input_partitioning(spark, data, parts):
    names = ARRIVAL_SCHEMA.fieldNames()
    full = [dict.fromkeys(names) | dict(zip(["cicid", "i94yr", "i94mon", "i94port", "i94addr"], r)) for r in data]
    df = spark.createDataFrame([tuple(r[n] for n in names) for r in full], ARRIVAL_SCHEMA)
    ports = spark.createDataFrame([("AAA", "ALPHA, NY")], "code string, label string")
    key = lambda r: tuple("" if v is None else str(v) for v in r)
    one = sorted(map(tuple, fact_immigration(df.coalesce(1), ports).collect()), key=key)
    many = sorted(map(tuple, fact_immigration(df.repartition(parts), ports).collect()), key=key)
    assert one == many


@SETTINGS
@given(st.text(alphabet="AB' =", min_size=0, max_size=12))
def test_port_entry_pattern_never_fails_on_text(spark, line):
    df = spark.createDataFrame([(line,)], "line string")
    code, label = (F.regexp_extract("line", PORT_ENTRY, k) for k in (1, 2))
    got = df.select(code, label).first()
    assert got[0] is not None and got[1] is not None
