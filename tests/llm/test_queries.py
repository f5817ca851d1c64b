"""Every column of the table-wide text queries, against values worked out in plain Python. All texts are made up."""

from __future__ import annotations

import hashlib
import random
import zlib

import pytest

from starmart.llm import queries

LETTERS = {"en": "etaoin", "xx": "qzjkwv"}


def _sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _text(rng: random.Random, letters: str, words: int) -> str:
    return " ".join("".join(rng.choices(letters, k=5)) for _ in range(words))


def _write(spark, folder, name, rows, columns):
    spark.createDataFrame(rows, columns).write.parquet(f"{folder}/{name}.parquet")


def _labelled(spark, folder, flipped):
    """Forty documents of two kinds. Where ``flipped`` holds for an id, its labels are wrong."""
    rng, docs, labels = random.Random(3), [], []
    for i in range(40):
        kind, wrong = i % 2, flipped(i)
        docs.append((i, _text(rng, list(LETTERS.values())[kind], 80), list(LETTERS)[kind ^ wrong], "s"))
        labels.append((i, kind ^ wrong))
    _write(spark, folder, "documents", docs, "doc_id long, text string, lang string, source string")
    _write(spark, folder, "labels", labels, "doc_id long, quality int")


def _left_out(i, divisor, remainder):
    return zlib.crc32(str(i).encode()) % divisor == remainder


def test_quality_learns_nothing_from_held_out_labels(spark, scratch):
    _labelled(spark, f"{scratch}/right", lambda i: False)
    _labelled(spark, f"{scratch}/wrong", lambda i: _left_out(i, 3, 1))
    right, wrong = (sorted(queries.document_quality(spark, f"{scratch}/{name}").collect()) for name in ("right", "wrong"))
    assert right == wrong
    for r in right:
        assert (r.held_out, r.predicted) == (_left_out(r.doc_id, 3, 1), r.doc_id % 2)
        assert 0 <= r.score <= 1 and r.predicted == (r.score >= 0.5)


def test_languages_learn_nothing_from_held_out_documents(spark, scratch):
    _labelled(spark, f"{scratch}/right", lambda i: False)
    _labelled(spark, f"{scratch}/wrong", lambda i: _left_out(i, 4, 2))
    right, wrong = (sorted(queries.document_languages(spark, f"{scratch}/{name}").collect()) for name in ("right", "wrong"))
    for r, w in zip(right, wrong, strict=True):
        assert (r.held_out, r.lang_pred) == (_left_out(r.doc_id, 4, 2), list(LETTERS)[r.doc_id % 2])
        assert (w.doc_id, w.lang_pred, w.score) == (r.doc_id, r.lang_pred, pytest.approx(r.score))


def test_contamination(spark, scratch):
    passage = " ".join(f"w{i}" for i in range(13))
    docs = [
        (1, passage.upper() + " more"), (2, "short ITEM " + "x " * 38), (3, "short item " + "x " * 39),
        (4, f"{passage}, short item"), (5, passage[:-4]), (6, None), (7, ""),
    ]
    _write(spark, scratch, "documents", docs, "doc_id long, text string")
    items = [("b10", passage), ("b9", "Short item"), ("b2", "short-item"), ("none", None), ("mark", "!")]
    _write(spark, scratch, "benchmark", items, "item_id string, text string")
    got = {r.doc_id: tuple(r)[1:] for r in queries.document_contamination(spark, scratch).collect()}
    nothing = (0, 0, _sha(""), False)
    assert got == {
        1: (14, 13, 1, _sha("b10"), True), 2: (40, 2, 2, _sha("b2,b9"), True), 3: (41, 2, 2, _sha("b2,b9"), False),
        4: (15, 15, 3, _sha("b10,b2,b9"), True), 5: (12, *nothing), 6: (0, *nothing), 7: (0, *nothing),
    }


def test_mix(spark, scratch):
    rows = [(i, "w " * 10, source) for i, source in enumerate(["a"] * 30 + ["b"] * 10 + [None] * 10)] + [(50, None, "a"), (51, "", "b")]
    _write(spark, scratch, "documents", rows, "doc_id long, text string, source string")
    got = queries.document_mix(spark, scratch).collect()
    # 500 words in all; the sources weigh 5, 2 and 1.
    want = {"a": (300, 312.5), "b": (100, 125.0), None: (100, 62.5)}
    taken = dict.fromkeys(want, 0)
    for r in got:
        _, text, source = rows[r.doc_id]
        assert (r.size, r.source_size, r.target) == (len((text or "").split()), *want[source])
        assert r.taken <= 3 * r.size and (r.size == 0 or r.taken % r.size == 0)
        taken[source] += r.taken
    assert len(got) == len(rows) and all(abs(taken[s] - target) <= 10 for s, (_, target) in want.items())


def test_archive(spark, scratch):
    long = "ä" * 50
    pages = [(3, long), (1, long), (2, long), (4, "short"), (5, "short"), (6, None), (None, long)]
    _write(spark, scratch, "pages", [(i, f"http://example.org/{i}", html) for i, html in pages], "page_id long, url string, html string")
    got = {r.page_id: tuple(r)[1:] for r in queries.page_archive(spark, scratch).collect()}
    assert got == {
        i: (len((html or "").encode()), _sha(html or ""), "revisit" if i in (2, 3, None) else "response", 1 if i in (2, 3, None) else None)
        for i, html in pages
    }
