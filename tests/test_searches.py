"""Searches against brute force: nearest places, misspelt names, minimal keys and the two-way regression."""

from __future__ import annotations

import itertools
import math
import random

import numpy as np
import pytest

from starmart.operators.keys_found import minimal_keys
from starmart.operators.nearest import nearest_in_groups, places_by_cell
from starmart.operators.spelling import closest_names
from starmart.operators.stats import two_way_effect


def _km(a, b):
    (lat1, lon1), (lat2, lon2) = ([math.radians(x) for x in p] for p in (a, b))
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * 6371.0 * math.asin(math.sqrt(min(1.0, h)))


def test_nearest_places_everywhere_on_earth(spark):
    rng = random.Random(6)
    points = [(i, rng.uniform(-90, 90), rng.uniform(-180, 180)) for i in range(40)]
    points += [(90, 90.0, 0.0), (91, -90.0, 180.0), (92, 0.0, 180.0), (93, 10.0, -180.0), (94, 40.1, -80.0)]
    places = [(m, f"p{i:02d}", lat, lon) for i in range(25) for lat, lon in [(rng.uniform(-90, 90), rng.uniform(-180, 180))] for m in (1, 2)]
    places += [(1, f"near{i}", 40.0 + i / 50, -80.0) for i in range(6)] + [(1, "same", 40.0, -80.0), (3, "lonely", 0.5, 179.5)]
    got = nearest_in_groups(
        spark.createDataFrame(points, "id int, lat double, lon double"),
        spark.createDataFrame(places, "month int, name string, p_lat double, p_lon double"),
        3, "id", "month", ["name"], ("lat", "lon"), ("p_lat", "p_lon"),
    )
    want = set()
    for i, lat, lon in points:
        for month in (1, 2, 3):
            ranked = sorted((_km((lat, lon), p[2:]), p[1]) for p in places if p[0] == month)
            want |= {(i, month, name) for _, name in ranked[:3]}
    assert sorted((r.id, r.month, r.name) for r in got.collect()) == sorted(want)
    none = spark.createDataFrame([], "month int, name string, p_lat double, p_lon double")
    points = spark.createDataFrame(points, "id int, lat double, lon double")
    assert nearest_in_groups(points, none, 3, "id", "month", ["name"], ("lat", "lon"), ("p_lat", "p_lon")).count() == 0


def test_far_points_are_compared_with_few_places(spark):
    rng = random.Random(3)
    points = spark.createDataFrame([(i, rng.uniform(-60, -20), rng.uniform(60, 150)) for i in range(2000)], "id int, lat double, lon double")
    places = spark.createDataFrame([([1], rng.uniform(25, 50), rng.uniform(-120, -70)) for _ in range(500)], "_groups array<int>, _lat double, _lon double")
    cells, side = places_by_cell(points, places, 3, ("lat", "lon"))
    assert cells.count() < 50 * cells.select("_y", "_x").distinct().count() and side < 2


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_misspelt_names_match_brute_force(spark):
    rng = random.Random(8)
    names = ["", "A", "LIMA", "LIME", "SÃO PAULO", "NEW YORK", "中文名"] + ["".join(rng.choices("ABCÉ ", k=rng.randint(2, 9))) for _ in range(50)]
    entries = [*names[:9], "NEW YRK", "SAO PAULO", "SÃO PULO", "Z" * 3000, "中名"] + ["".join(rng.choices("ABCÉ ", k=rng.randint(0, 9))) for _ in range(60)]
    got = closest_names(
        spark.createDataFrame([(e, 1) for e in [*entries, None]], "entry string, name int"),
        spark.createDataFrame([(n,) for n in [*names, None, names[3]]], "name string"),
    )
    want = {}
    for entry in entries:
        found = sorted((edits(entry, name), name) for name in set(names) if abs(len(entry) - len(name)) <= 2)
        found = [f for f in found if f[0] == found[0][0] <= 2]
        want[entry] = (found[0][1] if len(found) == 1 else None, found[0][0] if found else None, len(found))
    assert {r.entry: (r.name, r.distance, r.candidates) for r in got.collect()} == want
    assert {r.candidates for r in closest_names(spark.createDataFrame([("A",)], "entry string"), spark.createDataFrame([], "name string")).collect()} == {0}


@pytest.mark.parametrize("seed", range(5))
def test_all_minimal_keys_are_found(spark, seed):
    rng = random.Random(seed)
    rows = [(rng.choice([None, 0, 1]), rng.choice(["a", "null", None]), rng.choice([0.0, -0.0, 2.5]), rng.randint(0, 2 + 4 * seed), i // 2) for i in range(2, 9 + seed)]
    rows = list({tuple(map(repr, (a, b, (c or 0) + 0.0, d, e))): (a, b, c, d, e) for a, b, c, d, e in rows}.values())
    columns = ["d", "b", "c", "a", "row"]
    keys = []
    for size in range(1, 6):
        for chosen in itertools.combinations(range(5), size):
            if len({tuple(row[i] for i in chosen) for row in rows}) == len(rows) and not any(set(k) <= set(chosen) for k in keys):
                keys.append(chosen)
    df = spark.createDataFrame(rows, "d int, b string, c double, a int, row int")
    assert minimal_keys(df) == sorted(sorted(columns[i] for i in key) for key in keys)
    assert minimal_keys(df.union(df.limit(1))) == []
    assert minimal_keys(df.limit(1)) == minimal_keys(df.limit(0)) == [["a"], ["b"], ["c"], ["d"], ["row"]]


def test_two_way_effect_equals_a_dense_fit(spark):
    rng = np.random.default_rng(1)
    rows = [(u, p, float(rng.normal() + u * p), float(rng.normal() + 0.7 * u * p + p)) for u in range(12) for p in range(9) if rng.random() < 0.7]
    design = np.zeros((len(rows), 22))
    for i, (u, p, x, _) in enumerate(rows):
        design[i, [u, 12 + p]] = 1
        design[i, 21] = x
    want = np.linalg.lstsq(design, np.array([r[3] for r in rows]), rcond=None)[0][21]
    df = spark.createDataFrame(rows, "u int, p int, x double, y double")
    assert two_way_effect(df, "u", "p", "x", "y") == pytest.approx(want, rel=1e-9)
    # An x that a period determines has no effect of its own, nor has any x within one unit.
    assert two_way_effect(df.selectExpr("u", "p", "p * 0.3 as x", "y"), "u", "p", "x", "y") is None
    assert two_way_effect(df.where("u = 1"), "u", "p", "x", "y") is None
    assert two_way_effect(df.limit(0), "u", "p", "x", "y") is None
