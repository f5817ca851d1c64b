"""The relational steps, on hand-made rows with nulls and repeats."""

from __future__ import annotations

from starmart.operators import pivot_sum, rename_by_mapping
from starmart.operators.relational import distinct_rows, split_repeated


def test_pivot_and_renames(spark):
    rows = [("a", "r1", 10), ("a", "r1", 5), ("a", "r2", None), ("b", "r1", 1), (None, None, None)]
    df = spark.createDataFrame(rows, "k string, c string, v int")
    wide = {r.k: r for r in pivot_sum(df, ["k"], "c", "v", values=["r1", "r2", "r3"]).collect()}
    assert wide["a"].r1 == 15 and wide["a"].r2 is None and wide["a"].r3 is None
    assert pivot_sum(df.where("c IS NOT NULL"), ["k"], "c", "v").columns == ["k", "r1", "r2"]
    assert rename_by_mapping(df, {"k": "key", "absent": "q"}).columns == ["key", "c", "v"]


def test_surrogate_key_numbers_rows_in_order_across_partitions(spark):
    import random

    from starmart.operators.keys import surrogate_key

    rng = random.Random(3)
    # Unique (a, b) pairs; some a are null and sort first.
    keys = {(rng.choice([None, *range(40)]), rng.randrange(10_000)) for _ in range(3000)}
    df = spark.createDataFrame(sorted(keys, key=repr), "a int, b int").repartition(7)
    got = {(r.a, r.b): r.id for r in surrogate_key(df, "id", ["a", "b"], partitions=5).collect()}
    ordered = sorted(keys, key=lambda k: (k[0] is not None, k[0] or 0, k[1]))
    assert got == {k: i + 1 for i, k in enumerate(ordered)}


def test_only_rows_that_may_repeat_are_set_apart(spark):
    nan = float("nan")
    rows = [(i, float(i), "x") for i in range(50)]
    rows += [(None, nan, None), (None, nan, None), (7, 0.0, "a"), (7, -0.0, "a"), (None, 1.0, "b"), (1, 1.0, None), (3, 3.0, "x")]
    df = spark.createDataFrame(rows, "a int, b double, c string")
    once, others = split_repeated(df)
    assert (once.count(), others.count()) == (51, 6)
    want = sorted(map(repr, df.distinct().selectExpr("a", "b + 0.0 as b", "c").collect()))
    assert sorted(map(repr, distinct_rows(df).selectExpr("a", "b + 0.0 as b", "c").collect())) == want
    # Where too many hashes repeat, all rows are compared.
    once, others = split_repeated(df, most=2)
    assert (once.count(), others.count()) == (0, 57)
    assert distinct_rows(df.limit(0)).count() == 0
