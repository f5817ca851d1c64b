"""Each stage of the corpus pipeline on odd rows, and all of them in a row. All texts are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id long, bit string, row int"


def _text(seed: int, n: int = 60) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(n))


PASSAGE = _text(-1, 20)


def _docs(spark, rows):
    """Documents with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "xx", s, 1, 0, "b", 3) for i, t, s in rows], SCHEMA)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    items = [(1, PASSAGE), (2, None), (3, "")]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def _ids(docs):
    return Counter(r.doc_id for r in docs.collect())


def test_texts_without_a_language_go(spark, folder):
    docs = _docs(spark, [(1, _text(1), "a"), (2, None, "a"), (3, "", None), (4, "12 .", "a"), (5, "x" * 100_000, "a"), (None, _text(2), "a")])
    kept = pipeline.in_known_language(spark, docs, folder)
    assert kept.columns == docs.columns
    assert _ids(kept) == {1: 1, 5: 1, None: 1}


def test_one_document_of_each_class_stays(spark, folder):
    near = _text(1) + " ending"
    rows = [(7, _text(1), "a"), (4, near, "b"), (9, _text(1), None), (5, _text(5), "a"), (5, _text(5), "a"), (6, None, "a"), (8, "", "a")]
    # One id with two texts, and rows without an id: nothing says that they are copies.
    rows += [(20, _text(20), "a"), (20, _text(21), "a"), (None, _text(30), "a"), (None, _text(31), "a")]
    kept = pipeline.one_of_each_class(spark, _docs(spark, rows), folder)
    assert _ids(kept) == {4: 1, 5: 1, 6: 1, 8: 1, 20: 2, None: 2}


def test_contaminated_documents_go(spark, folder):
    rows = [
        (1, _text(1) + " " + PASSAGE, "a"), (2, _text(2), "a"), (3, None, "a"), (4, "", "a"),
        (5, _text(5, 2000) + " " + PASSAGE, "a"),  # the passage is less than a twentieth
    ]
    assert _ids(pipeline.without_benchmarks(spark, _docs(spark, rows), folder)) == {2: 1, 3: 1, 4: 1, 5: 1}


def test_rows_are_judged_by_their_own_text(spark, folder):
    def kept(stage, rows):
        return Counter((r.doc_id, r.text) for r in stage(spark, _docs(spark, [(i, t, "a") for i, t in rows]), folder).collect())

    a, b, taken = _text(6), _text(2), _text(3) + " " + PASSAGE
    assert kept(pipeline.in_known_language, [(7, "12"), (7, a), (None, "12"), (None, None), (None, b)]) == {(7, a): 1, (None, b): 1}
    rows = [(3, a), (7, a), (7, b), (None, a), (None, _text(4)), (None, _text(4))]
    assert kept(pipeline.one_of_each_class, rows) == {(3, a): 1, (7, b): 1, (None, _text(4)): 1}
    assert kept(pipeline.without_benchmarks, [(7, taken), (7, a), (None, taken), (None, b)]) == {(7, a): 1, (None, b): 1}


def test_mixing_repeats_whole_rows(spark, folder):
    docs = _docs(spark, [(i, _text(i, 10), "a" if i < 20 else "b") for i in range(120)] + [(900, None, None)])
    taken = _ids(pipeline.mixed(spark, docs, folder))
    # Source a may be taken three times and no more; b gets the rest of the words.
    assert {taken[i] for i in range(20)} == {3}
    assert sum(taken[i] for i in range(20, 120)) == 60 and max(taken.values()) == 3


def test_shards_are_added(spark, folder):
    docs = _docs(spark, [(i, None, None) for i in range(50)] + [(None, None, None)])
    placed = pipeline.in_shards(spark, docs, folder)
    assert placed.columns == [*docs.columns, "shard"] and placed.where("shard is not null").count() == 51


def test_all_stages_in_a_row(spark, folder):
    rows = [(i, _text(i), "a") for i in range(10, 40)]
    rows += [(50, _text(10), "a"), (51, _text(51) + " " + PASSAGE, "a"), (52, None, "a")]
    _docs(spark, rows).write.parquet(f"{folder}/documents.parquet")
    assert _ids(pipeline.run(spark, folder)) == {i: 1 for i in range(10, 40)}


def test_empty_tables_pass_every_stage(spark, folder):
    docs = _docs(spark, [])
    for _, stage in pipeline.STAGES:
        docs = stage(spark, docs, folder)
        assert docs.count() == 0
