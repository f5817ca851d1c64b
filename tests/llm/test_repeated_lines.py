"""Repeated lines over documents made up for the tests, against a plain version."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from starmart.llm.repeated_lines import without_repeated_lines

SCHEMA = "doc_id long, text string, id string, last int"


def _key(line):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(" \t\n\v\f\r"))


def _plain(rows, least_chars, least_docs):
    held = defaultdict(list)
    for i, text in rows:
        for key in {_key(line) for line in (text or "").split("\n")}:
            held[key].append(-1 if i is None else i)
    out = []
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [
            x for x in lines
            if len(k := _key(x)) < least_chars or len(held[k]) < least_docs or max(held[k]) == (-1 if i is None else i)
        ]
        out.append((i, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return out


def _order(rows):
    return sorted(map(tuple, rows), key=str)


@pytest.mark.parametrize("least_docs", [1, 5])
def test_equals_a_plain_version(spark, least_docs):
    rng = random.Random(3)
    shared = [f"{w} and a notice that many pages carry {w}" for w in ("One", "Éé ÀB", " wide", "中文" * 9)] + ["short", "", "  "]
    rows = [(None, None), (None, None), (7, ""), (8, "\n\n"), (9, "x" * 40), (-5, "X" * 40 + "\r\n" + " x" + "x" * 39 + "\t")]
    for i in range(10, 150):
        lines = [rng.choice(["", " ", "\t", "\v"]) + rng.choice([str.upper, str])(rng.choice(shared)) + rng.choice(["", "\r"]) for _ in range(rng.randint(0, 6))]
        rows.append((i * 7, "\n".join([*lines, f"a line of its own, number {i}, long enough to count"])))
    rows += [rows[-1], (rows[-1][0], shared[0]), (None, shared[0]), (None, "\n".join([shared[1]] * 3000))]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], SCHEMA).repartition(5)
    got = without_repeated_lines(docs, least_docs=least_docs)
    assert got.columns == ["doc_id", "n_lines", "n_dropped", "text"]
    assert _order(got.collect()) == _order(_plain(rows, 40, least_docs))


def test_a_line_that_only_documents_without_an_id_hold_stays(spark):
    line = "a notice of more than forty characters, repeated often"
    docs = spark.createDataFrame([(None, f"{i}\n{line}", "x", 1) for i in range(6)], SCHEMA)
    assert {r.n_dropped for r in without_repeated_lines(docs).collect()} == {0}
    assert without_repeated_lines(docs.limit(0)).count() == 0
