"""Rules of the warehouse tables on small hand-made inputs."""

from __future__ import annotations

from starmart.plans.warehouse import (
    dim_demographics,
    dim_immigrant,
    dim_temperature,
    fact_immigration,
)
from starmart.sources.tables import ARRIVAL_SCHEMA, DEMOGRAPHIC_COLUMNS, TEMPERATURE_COLUMNS

TEMP_SCHEMA = ", ".join(f"{c} string" for c in TEMPERATURE_COLUMNS)
DEMO_SCHEMA = ", ".join(f"`{c}` string" for c in DEMOGRAPHIC_COLUMNS)


def reading(dt, value, city="Town", country="United States", lat="40.00N", lon="70.00W"):
    return (dt, value, None, city, country, lat, lon)


def test_temperature_rules(spark):
    rows = [
        reading("1989-12-01", "99"),                       # before 1990
        reading("1990-01-01", "10"),
        reading("1990-01-01", "10.0"),                     # same reading written differently
        reading("1990-01-01", "40"),
        reading("1991-01-01", "10"),                       # same value, another year
        reading("1990-02-01", "5", country="united states"),
        reading("1990-02-01", "5", country=None),
        reading("1990-02-01", None),
        reading("1990-02-01", "n/a"),
        reading("1990-03-01", "7", lat="41.00N"),          # same name, second location
        reading("1990-03-01", "8"),
    ]
    temps = spark.createDataFrame(rows, TEMP_SCHEMA)
    out = {(r.city, r.latitude, r.month): (r.temperature_id, r.average_temperature)
           for r in dim_temperature(temps).collect()}
    # January: 10 and 40 in 1990, 10 in 1991 -> (10 + 40 + 10) / 3.
    assert out[("Town", "40.00N", 1)][1] == 20.0
    assert ("Town", "40.00N", 2) not in out
    assert out[("Town", "41.00N", 3)][1] == 7.0 and out[("Town", "40.00N", 3)][1] == 8.0
    assert sorted(v[0] for v in out.values()) == [1, 2, 3]


def test_temperature_ids_ignore_partitioning(spark):
    rows = [reading(f"1995-{m:02d}-01", str(m), city=f"C{c}") for m in range(1, 13) for c in range(7)]
    temps = spark.createDataFrame(rows, TEMP_SCHEMA)
    one = {tuple(r[1:]) + (r[0],) for r in dim_temperature(temps.coalesce(1)).collect()}
    many = {tuple(r[1:]) + (r[0],) for r in dim_temperature(temps.repartition(7)).collect()}
    assert one == many and len(one) == 84


def demo(city="Town", state="State A", race="White", count="10", median="30.5", code="AX"):
    return (city, state, median, "100", "110", "210", "5", "50", "2.5", code, race, count)


def test_demographics_rules(spark):
    rows = [
        demo(count="10"), demo(count="10"), demo(count="5"),          # dedup then sum: 15
        demo(race="Hispanic or Latino", count="3"),
        demo(city="Other", state=None),                                # null state: no key
        demo(city="Split", median="30.5"), demo(city="Split", median="31.5"),
        demo(city="Town", state="State B", count="x"),                 # bad count: null
    ]
    out = dim_demographics(spark.createDataFrame(rows, DEMO_SCHEMA))
    assert "asian_population" in out.columns
    got = {(r.city_id, r.median_age): r for r in out.collect()}
    town = got[("Town_State A", 30.5)]
    assert town.white_population == 15 and town.hispanic_or_latino_population == 3
    assert town.asian_population is None
    assert ("Split_State A", 30.5) in got and ("Split_State A", 31.5) in got
    assert got[("Town_State B", 30.5)].white_population is None
    assert not any(k[0] is None or k[0].startswith("Other") for k in got)


def arrival(**values):
    row = {name: None for name in ARRIVAL_SCHEMA.fieldNames()}
    row.update(values)
    return tuple(row[n] for n in ARRIVAL_SCHEMA.fieldNames())


def test_fact_and_person_dedup(spark):
    base = dict(cicid=1.0, i94yr=2016.0, i94mon=4.0, i94port="AAA", i94addr="NY", i94bir=30.0,
                i94visa=2.0, biryear=1986.0, gender="F", source_file="f")
    rows = [arrival(**base), arrival(**base), arrival(**{**base, "i94port": "BBB"}),
            arrival(**{**base, "cicid": 2.0, "i94port": None})]
    arrivals = spark.createDataFrame(rows, ARRIVAL_SCHEMA)
    ports = spark.createDataFrame([("AAA", "ALPHA, NY")], "code string, label string")
    fact = {(r.immigration_number, r.port): r.city for r in fact_immigration(arrivals, ports).collect()}
    assert fact == {(1, "AAA"): "ALPHA, NY", (1, "BBB"): None, (2, None): None}
    people = dim_immigrant(arrivals)
    assert people.columns == ["immigration_number", "age", "visa_type", "birth_year", "gender"]
    assert people.count() == 2
