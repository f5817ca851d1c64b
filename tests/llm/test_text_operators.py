"""The text operators against brute force, round trips and held-out accuracy, on rows made up for the tests."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from starmart.llm.components import connected_components
from starmart.llm.decontamination import benchmark_matches
from starmart.llm.html_text import main_text, page_texts
from starmart.llm.language import language_scores
from starmart.llm.license_texts import TEMPLATES
from starmart.llm.licenses import LIKENESS, _matches, _Templates, license_matches
from starmart.llm.mixing import mixed_documents, mixed_sources, source_targets
from starmart.llm.near_duplicates import near_duplicate_classes
from starmart.llm.neighbours import nearest_neighbours
from starmart.llm.quality import quality_scores
from starmart.llm.sharding import lookup_table, sharded
from starmart.llm.warc import archived_pages

DOCS = "doc_id long, text string, source string, id string, token int"


def _words(rng: random.Random, n: int, letters: str = "abcdefgh") -> list[str]:
    return ["".join(rng.choices(letters, k=rng.randint(2, 6))) for _ in range(n)]


def _docs(spark, rows):
    """Documents with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, s, "x", 7) for i, t, s in rows], DOCS)


def test_near_duplicates_match_brute_force(spark):
    rng = random.Random(5)
    rows = [(0, None, "a"), (1, "", "a"), (2, " \n ", "a"), (3, "One two", "a"), (4, "one  TWO", "a"), (5, "one", None)]
    for family in range(12):
        base = _words(rng, rng.choice([6, 40, 300]))
        for _ in range(rng.choice([1, 2, 9])):
            copy = list(base)
            for _ in range(rng.randint(0, 4)):
                copy[rng.randrange(len(copy))] = "changed" + str(rng.random())
            rows.append((len(rows), " ".join(copy), f"s{family}"))
    rows.append((len(rows), "word " * 5000, "long"))

    def shingles(text):
        words = (text or "").lower().split()
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = {i: shingles(t) for i, t, _ in rows}
    root = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and root[a] > root[b]:
                    root[a], changed = root[b], True
    got = near_duplicate_classes(_docs(spark, rows)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(sets[i]), root[i]) for i in sets}
    assert near_duplicate_classes(_docs(spark, [])).count() == 0


def test_near_duplicates_of_very_many_short_texts_in_one_batch(spark):
    texts = [f"text {i // 2} of many short ones" for i in range(9500)]
    docs = _docs(spark, [(i, t, "s") for i, t in enumerate(texts)]).coalesce(1)
    got = near_duplicate_classes(docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (2, i - i % 2) for i in range(9500)}


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(8, 60)] + [(7, 7), (8, 7)]
    got = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert got == {i: 100 for i in range(100, 141)} | {i: 7 for i in range(7, 60)}


def test_quality_learns_from_labels_and_scores_odd_texts(spark):
    rng = random.Random(1)
    rows, labels = [], []
    for i in range(400):
        good = i % 2
        text = " ".join(_words(rng, 80)) if good else " ".join(w + "$$$" for w in _words(rng, 80))
        rows.append((i, text, "s"))
        labels.append((i, good))
    rows += [(1000, None, "s"), (1001, "", None)]
    known = spark.createDataFrame(labels, "doc_id long, quality int").where("doc_id % 4 < 2")
    got = {r.doc_id: r for r in quality_scores(_docs(spark, rows), known).collect()}
    held_out = [i for i in range(400) if i % 4 >= 2]
    assert np.mean([got[i].predicted == i % 2 for i in held_out]) > 0.95
    assert got[1000].score == got[1001].score and 0 <= got[1000].score <= 1
    one_class = known.where("quality = 1")
    assert {r.predicted for r in quality_scores(_docs(spark, rows[:5]), one_class).collect()} == {1}
    assert quality_scores(_docs(spark, []), known).count() == 0


def test_language_is_told_apart_on_held_out_texts(spark):
    rng = random.Random(2)
    letters = {"xx": "abcdst", "yy": "eghinoé"}
    rows = [(i, " ".join(_words(rng, 30, letters["xx" if i % 2 else "yy"])), "xx" if i % 2 else "yy") for i in range(300)]
    odd = [(900, None, None), (901, "12 !?", "xx"), (902, "a" * 5000, None)]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string")
    got = {r.doc_id: r for r in language_scores(docs, docs.where("doc_id < 200")).collect()}
    assert np.mean([got[i].lang_pred == lang for i, _, lang in rows if i >= 200]) > 0.98
    assert got[900].lang_pred == got[901].lang_pred == "und"
    assert got[902].lang_pred == "xx" and 0 <= got[902].score <= 1
    assert {r.lang_pred for r in language_scores(docs, docs.limit(0)).collect()} == {"und"}


def test_neighbours_are_exact_with_ties_and_odd_vectors(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(300, 8)).astype("float32").round(2)
    vectors[50:90] = vectors[50]  # more equal vectors than neighbours wanted
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    rows += [(300, None, "x"), (301, [0.0] * 8, "x"), (302, [float("nan")] * 8, "x"), (303, [None] * 8, "x"), (304, [1.0], "x")]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>, id string")
    got = nearest_neighbours(frame, frame.where("vec_id % 20 = 0"), 5).orderBy("query_id", "rank").collect()
    exact = vectors.astype(float)
    want = []
    for q in range(0, 300, 20):
        scores = (exact * exact[q]).sum(axis=1)
        order = [i for i in np.lexsort((np.arange(300), -scores)) if i != q][:5]
        want += [(q, rank + 1, i, scores[i]) for rank, i in enumerate(order)]
    assert [(r.query_id, r.rank, r.vec_id) for r in got] == [w[:3] for w in want]
    assert np.allclose([r.score for r in got], [w[3] for w in want], rtol=1e-12)
    assert nearest_neighbours(frame.limit(0), frame, 5).count() == 0


def test_page_text_keeps_the_article_alone(spark):
    html = """<html><body class="with-sidebar"><header><h1>Site</h1></header><nav><a href="/">Home</a></nav>
    <div id="cookieNotice">We use cookies on this site, and on all our other sites, to serve you better every day.</div>
    <article><h1>Title &amp; more</h1><p>First  <b>bold</b>
    line<br>goes on.<div class="ad">Buy</div><p>Short.</article>
    <section class="comments"><article><p>A reader's comment that is long enough to look like a part of the text.</p></article></section>
    <script>var t = "</p>";</script><footer>About</footer></body></html>"""
    want = "Title & more\n\nFirst bold line goes on.\n\nShort."
    assert main_text(html) == want
    pages = spark.createDataFrame([(1, "u", html, 5), (2, None, None, 5), (3, "u", "", 5)], "page_id int, url string, html string, n_chars int")
    got = {r.page_id: (r.text, r.n_chars) for r in page_texts(pages).collect()}
    assert got == {1: (want, len(want)), 2: ("", 0), 3: ("", 0)}


LONG = "A paragraph of the article that is long enough to be told apart from menus, notices and other short texts."


@pytest.mark.parametrize(
    "page",
    [
        "<div class='content-sidebar-wrap'><article>{}</article><div class='sidebar'>Other things to read</div></div>",
        "<div class='has-sidebar'><main>{}</main></div>",
        "<main><div class='has-sidebar'><article>{}</article></div></main>",
        "<div class='has-sidebar'><div>{}</div><div class='widget'>Other things to read</div></div>",
        "<form action='/'><input name='state'><div>{}</div><div class='footer'>About</div></form>",
        "<form action='/'><div class='no-sidebar'><div>{}</div></div></form>",
        "<div>{}</div><div class='related'><article>Another article</article></div>",
        "<article>{}</article><div class='comments'><article>" + 9 * "A reader's long comment. " + "</article></div>",
        "<article>{}</article><div class='cookie-notice'>" + 9 * "We use cookies on this site. " + "</div>",
    ],
)
def test_page_text_is_kept_inside_marked_wrappers(page):
    assert main_text(f"<html><body><nav>Menu</nav>{page.format(f'<p>{LONG}</p>')}</body></html>") == LONG


@pytest.mark.parametrize(
    "page",
    [
        "<main><p>Short intro.</p><aside>Other things to read</aside><p>{}</p><p>Short end.</p></main>",
        "<main><div><p>Short intro.</p></div><nav>Parts</nav><div><p>{}</p><p>Short end.</p></div></main>",
        "<div><p>Short intro.</p><p>{}</p><form><input name='mail'></form><p>Short end.</p></div>",
    ],
)
def test_short_paragraphs_stay_beside_removed_elements(page):
    html = f"<html><body><div>Name of the site</div><nav>Menu</nav>{page.format(LONG)}<footer>About</footer><div>Imprint</div></body></html>"
    assert main_text(html) == f"Short intro.\n\n{LONG}\n\nShort end."


@pytest.mark.parametrize(
    ("inside", "want"),
    [
        ('<h2 id="discussion">Discussion</h2><p>{0}</p><h2 id="related-work">Related work</h2><p>{0}</p>', "Discussion\n\n{0}\n\nRelated work\n\n{0}"),
        ('<p>{0}</p><section id="discussion"><h2>Discussion</h2><p>Few <a href="#">linked</a> words.</p></section>', "{0}\n\nDiscussion\n\nFew linked words."),
        ('<p>{0}</p><section id="related"><a href="#">Another story</a> <a href="#">One more</a></section>', "{0}"),
        ('<p>{0}</p><section id="comments"><p>A reader says that {0}</p></section>', "{0}"),
        ("<p>{0} where <math><mi>x</mi><mo>=</mo><mn>2</mn></math> holds, see <svg><g><text>icon</text></g></svg>above<button>Copy</button>.</p>", "{0} where x=2 holds, see above."),
        ('<p><a href="#">The whole article is this link.</a></p>', "The whole article is this link."),
    ],
)
def test_sections_and_inline_elements_of_an_article_stay(inside, want):
    page = f'<html><body><nav><a href="/">Home</a></nav><article>{inside.format(LONG)}</article><footer>About</footer></body></html>'
    assert main_text(page) == want.format(LONG)


def test_shards_are_even_and_stable(spark):
    shards = [f"s{i}" for i in range(10)]
    table, fewer = lookup_table(shards), lookup_table(shards[:-1])
    sizes = np.bincount(table)
    assert sizes.max() - sizes.min() <= 1
    moved = sum(a != b for a, b in zip(table, fewer, strict=True) if a != 9)
    assert moved < 0.2 * len(table)
    rows = spark.range(1000).selectExpr("id as doc_id", "'old' as shard").union(spark.sql("select cast(null as long), 'old'"))
    placed = sharded(rows, shards)
    assert placed.columns == ["doc_id", "shard"] and placed.count() == 1001
    assert {r.shard for r in placed.collect()} == set(shards)
    with pytest.raises(ValueError):
        lookup_table(["a", "a"])


def test_mix_meets_its_targets_and_repeats_whole_documents(spark):
    rng = random.Random(4)
    rows = [(i, " ".join(["w"] * rng.randint(1, 30)), rng.choice(["a", "b", "b", "b", "c", None])) for i in range(3000)]
    rows += [(5000, None, "a"), (5001, "", "empty")]
    docs = _docs(spark, rows)
    got = mixed_sources(docs).collect()
    source = {i: s for i, _, s in rows}
    assert len(got) == len(rows) and sum({source[r.doc_id]: r.target for r in got}.values()) == pytest.approx(sum(r.size for r in got))
    for name in ("a", "b", "c", None):
        own = [r for r in got if source[r.doc_id] == name]
        assert sum(r.taken for r in own) == pytest.approx(own[0].target, abs=30)
        assert all(r.taken % r.size == 0 and r.taken <= 3 * r.size for r in own if r.size)
    repeated = {r.doc_id: r["count"] for r in mixed_documents(docs).groupBy("doc_id").count().collect()}
    assert all(repeated.get(r.doc_id, 0) == r.taken // r.size for r in got if r.size)
    assert mixed_sources(_docs(spark, [])).count() == 0


def test_targets_end_at_three_times_a_source(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 500), (None, 90)], "source string, source_size long")
    got = {r.source: r.target for r in source_targets(sizes, (5, 2, 1)).collect()}
    assert got == pytest.approx({"a": 30, "b": 570 * 2 / 3, None: 570 / 3})


def test_archives_give_back_every_page(spark):
    long = "<p>café</p>" * 50
    rows = [(5, "http://a/ b\r\nX: y", long), (3, None, long), (9, "u", long), (1, "u", "short"), (2, "u", "short"), (4, "u", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r for r in archived_pages(pages, "2024-01-01T00:00:00Z").collect()}
    assert {i: (got[i].record_type, got[i].refers_to) for i in got} == {
        5: ("revisit", 3), 3: ("response", None), 9: ("revisit", 3), 1: ("response", None), 2: ("response", None), 4: ("response", None)
    }
    for i, _, html in rows:
        data = (html or "").encode()
        assert (got[i].payload_bytes, got[i].payload_digest) == (len(data), hashlib.sha256(data).hexdigest())
    assert bytes(got[3].payload).decode() == long


def test_license_notices_are_found_by_likeness(spark):
    rows = [
        (1, "Some text here.\nReleased under the MIT License.\nMore text.", "s"),
        (2, "this work is licensed under the gnu general public licence version 3", "s"),
        (3, "Licensed drivers only.", "s"), (4, None, "s"), (5, "", "s"), (6, "word", "s"),
    ]
    got = {r.doc_id: [m.license for m in r.matches] for r in license_matches(_docs(spark, rows), likeness=0.8).collect()}
    assert got == {1: ["MIT"], 2: ["GPL-3.0"], 3: [], 4: [], 5: [], 6: []}


def test_license_notices_are_found_inside_other_text(spark):
    texts = {name: text for name, text in TEMPLATES if name in ("Apache-2.0", "MIT") and 200 < len(text) < 2000}
    apache = texts["Apache-2.0"].replace("You may obtain", "\n#\n# You may obtain").replace("Unless required", "\n#\n# Unless required")
    mit = texts["MIT"].replace("The above copyright", "\n\nThe above copyright").replace("THE SOFTWARE IS", "\n\nTHE SOFTWARE IS")
    rows = [
        (1, f"# Copyright 2020 Someone\n#\n# {apache}\n\nimport os\n", "s"),
        (2, f"A list of parts.\n\nCopyright (c) 2020 Someone\n\n{mit}\n\nAnd other parts.", "s"),
        (3, "This project is licensed under the MIT License. See the file.", "s"),
        (4, "Copyright 2020 X. All rights reserved.", "s"),
        (5, "Released under the MIT licence, released under the MIT License and all rights to it are reserved.", "s"),
        (6, "Released under the\nMIT", "s"), (7, "License. All rights", "s"), (8, "reserved.", "s"),
    ]
    got = {r.doc_id: [(m.license, m.start, m.end) for m in r.matches] for r in license_matches(_docs(spark, rows)).collect()}
    assert [m[0] for m in got.pop(1)] == ["Apache-2.0"] and [m[0] for m in got.pop(2)] == ["MIT"]
    rights = "LicenseRef-all-rights-reserved"
    assert got == {3: [("MIT", 3, 8)], 4: [(rights, 3, 6)], 5: [("MIT", 0, 5), ("MIT", 5, 10)], 6: [], 7: [], 8: []}


def test_common_licenses_are_told_apart():
    gnu = "This {} is free software: you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version."
    full = {name: text for name, text in TEMPLATES if len(text) > 1400}
    cases = [(text, name) for name, text in full.items()] + [
        (gnu.format("program", "Affero General Public License", 3), "AGPL-3.0-or-later"),
        (gnu.format("program", "General Public License", 3), "GPL-3.0-or-later"),
        (gnu.format("library", "Lesser General Public License", "2.1"), "LGPL-2.1-or-later"),
        ("This work is licensed under the GNU General Public License, version 2.", "GPL-2.0"),
        ("This work is licensed under the GNU General Public License.", "GPL-1.0-or-later"),
        ("Licensed under CC BY-NC-SA 4.0.", "CC-BY-NC-SA-4.0"),
        ("// SPDX-License-Identifier: GPL-2.0-or-later", "GPL-2.0-or-later"),
    ]
    assert {"Apache-2.0", "BSD-3-Clause", "CC0-1.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0"} <= set(full)
    known = _Templates(TEMPLATES, LIKENESS)
    for text, name in cases:
        data = f"Some words before.\n{text}\nSome words after.".encode()
        assert [m[1] for m in _matches(data, np.array([0, len(data)]), known)] == [name]


def test_license_runs_match_brute_force():
    rng = random.Random(8)
    for likeness in (0.6, 0.8, 0.9):
        for _ in range(150):
            template, text = (" ".join(rng.choices("abcd", k=n)) for n in (rng.randint(2, 9), rng.randint(2, 25)))
            grams, words = (list(zip(x.split(), x.split()[1:], strict=False)) for x in (template, text))
            alike = {
                (i, j + 1): 2 * len(set(words[i:j]) & set(grams)) / (len(set(words[i:j])) + len(set(grams)))
                for i in range(len(words)) for j in range(i + 1, len(words) + 1)
            }
            data = text.encode()
            got = _matches(data, np.array([0, len(data)]), _Templates([("x", template)], likeness))
            assert all(alike[begin, end] == value for _, _, value, begin, end in got)
            # Every run that is like enough is reported, or overlaps one that is.
            for (i, j), value in alike.items():
                assert value < likeness or any(i < end - 1 and begin < j - 1 for *_, begin, end in got)


def test_benchmark_passages_match_brute_force(spark):
    rng = random.Random(6)
    items = [(i, " ".join(_words(rng, n, "abc"))) for i, n in enumerate([40, 13, 14, 3, 1])] + [(9, None), (10, "...")]
    items.append((11, items[0][1]))
    rows = [(100, None, "s"), (101, "", "s"), (102, items[3][1].upper() + "!", "s")]
    for i in range(60):
        words, passage = _words(rng, rng.randint(0, 60), "abc"), rng.choice(items[:3])[1].split()
        at, start = rng.randint(0, len(words)), rng.randint(0, 5)
        rows.append((i, " ".join(words[:at] + passage[start : start + rng.choice([12, 13, 25])] + words[at:]), "s"))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for r in benchmark_matches(_docs(spark, rows), benchmark).collect():
        text = next(t for i, t, _ in rows if i == r.doc_id)
        words, hit, found = (text or "").lower().replace("!", "").split(), set(), set()
        for item, passage in items:
            own = (passage or "").replace(".", "").split()
            n = min(13, len(own))
            for i in range(len(own) - n + 1 if n else 0):
                for k in range(len(words) - n + 1):
                    if words[k : k + n] == own[i : i + n]:
                        hit |= set(range(k, k + n))
                        found.add(str(item))
        assert (r.n_words, r.n_hit, {m.item_id for m in r.matches}) == (len(words), len(hit), found)
    assert benchmark_matches(_docs(spark, rows), benchmark.limit(0)).agg(F.sum("n_hit")).first()[0] == 0


def test_repeated_full_licenses_are_each_found():
    text = next(text for name, text in TEMPLATES if name == "Apache-2.0" and len(text) > 5000).encode() + b"\n"
    found = _matches(text * 20, np.array([0, 20 * len(text)]), _Templates(TEMPLATES, LIKENESS))
    whole = sorted((begin, end) for _, name, alike, begin, end in found if name == "Apache-2.0" and alike > 0.99)
    assert len(whole) == 20 and all(a[1] <= b[0] for a, b in zip(whole, whole[1:]))
