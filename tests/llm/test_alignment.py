"""Tokens of two tokenizers aligned over rows made up for the tests, against a plain version."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict

import pytest
import sentencepiece
from tokenizers import Tokenizer

from starmart.llm.alignment import BYTE_LEVEL, PIECES, _byte_letters, aligned_tokens, token_groups_of

SCHEMA = "doc_id long, text string, row string, pairs int"


@pytest.fixture(scope="module")
def tokenizers():
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(os.path.join(folder, BYTE_LEVEL))
    a.encode_special_tokens = True
    return a, sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, PIECES))


def _plain(tokenizers, text):
    """Groups of (A ids, B ids), token by token."""
    a, b = tokenizers
    letters = _byte_letters()
    if not text:
        return []
    whole = (" " + text).encode()
    cut = []
    ids = a.encode(" " + text, add_special_tokens=False).ids
    cut.append([(i, bytes(letters[c] for c in a.id_to_token(i))) for i in ids])
    pieces = [(i, b.id_to_piece(i)) for i in b.encode(text)]
    cut.append([(i, bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode()) for i, p in pieces])
    if any(b"".join(t for _, t in tokens) != whole for tokens in cut):
        return []
    ends = []
    for tokens in cut:
        at, found = 0, {}
        for i, token in tokens:
            at += len(token)
            found[at] = i
        ends.append(found)
    groups, now = [], ([], [])
    for at in range(1, len(whole) + 1):
        for kind in (0, 1):
            if at in ends[kind]:
                now[kind].append(ends[kind][at])
        if at in ends[0] and at in ends[1]:
            groups.append(now)
            now = ([], [])
    return groups


def _texts():
    rng = random.Random(4)
    signs = "ab eé中文😀\n\t 0'9.  ́ßЖ\u0000"
    texts = [None, "", " ", "\n", "<|endoftext|> </s> <unk> is plain text", "under▁score", "It's  the end.", "It's  the end.", "z" * 3000]
    texts += ["".join(rng.choices(signs, k=rng.randint(1, 40))) for _ in range(60)]
    texts += [" ".join("".join(rng.choices("etaoinshr", k=rng.randint(1, 9))) for _ in range(50)) for _ in range(20)]
    return [*texts, "中" * 500 + "ab" * 700, "long text, " * 4000]


@pytest.mark.parametrize("common", [0, 40, 1 << 20])
def test_alignment_equals_a_plain_version(spark, tokenizers, common):
    texts = _texts()
    groups = [_plain(tokenizers, text) for text in texts]
    linked = [Counter((a, b) for ga, gb in g for a in ga for b in gb) for g in groups]
    count = Counter(pair for pairs in linked for pair in pairs)
    most = defaultdict(int)
    for (a, _), n in count.items():
        most[a] = max(most[a], n)
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], SCHEMA).repartition(3)
    got = {r.doc_id: r for r in aligned_tokens(docs, common_pairs=common).collect()}
    assert len(got) == len(texts)
    for i, (g, pairs) in enumerate(zip(groups, linked, strict=True)):
        spelled = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in g)
        assert tuple(got[i])[1:] == (
            sum(len(a) for a, _ in g), sum(len(b) for _, b in g), len(g), sum(pairs.values()),
            sum(n for p, n in pairs.items() if count[p] == most[p[0]]), sum(n * count[p] for p, n in pairs.items()),
            hashlib.sha256(spelled.encode()).hexdigest() if g else "",
        ), texts[i]


def test_groups_are_listed_and_an_empty_table_has_none(spark, tokenizers):
    docs = spark.createDataFrame([(1, "Tokenizers disagree.", "x", 1), (1, "Tokenizers disagree.", "x", 1), (None, None, None, None)], SCHEMA)
    got = token_groups_of(docs).collect()
    spelled = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in _plain(tokenizers, "Tokenizers disagree."))
    assert sorted(r.groups for r in got) == ["", spelled, spelled]
    assert token_groups_of(docs.limit(0)).count() == 0
    assert aligned_tokens(docs.limit(0)).count() == 0


def test_a_long_run_without_common_ends_is_one_group():
    import numpy as np

    from starmart.llm.alignment import token_groups

    ends_a = np.append(np.arange(1, 4001, 4), 4002)
    ends_b = np.append(np.arange(3, 4001, 4), 4002)
    a, b, n = token_groups(ends_a, ends_b)
    assert n == 1 and set(a) == set(b) == {0}
