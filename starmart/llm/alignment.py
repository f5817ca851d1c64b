"""Alignment of two tokenizers' tokens over the same texts.

A byte-level tokenizer A and a piece tokenizer B cut each text at different
places. Tokens whose bytes overlap belong together, and so do tokens that such
overlaps connect; the groups are the shortest stretches that both cut out.

Groups are found by pointer jumping: every token points to the token that
overlaps it and reaches farthest right, and following two pointers at once
doubles the distance with each step, until all tokens of a group point to its
last one. All texts of a batch take these steps together, as arrays.

How many documents link a pair of ids is counted over the whole corpus. The
most frequent pairs, a bounded number, go to every task; the others are joined.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, functions as F

from starmart.llm.tables import written
from starmart.llm.words import slices

#: How the byte-level tokenizer splits a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Most id pairs whose counts are sent to every task.
COMMON_PAIRS = 1 << 20
#: Pairs that a task expands or counts at once; bounds its memory.
PAIRS_AT_ONCE = 1 << 21

#: Files of both tokenizers in the folder of vocabularies.
BYTE_LEVEL = "byte_bpe_50k.json"
PIECES = "piece_bpe_32k.model"


def _byte_letters() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary.

    Printable bytes stand for themselves; the others take the characters from U+0100 on, in order.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}


class Tokenizers:
    """Both tokenizers, and the bytes of each of their tokens."""

    def __init__(self, byte_level: bytes, pieces: bytes):
        file = json.loads(byte_level)
        letters = _byte_letters()
        special = {token["id"] for token in file.get("added_tokens", [])}
        ranks = {bytes(map(letters.__getitem__, t)): i for t, i in file["model"]["vocab"].items() if i not in special}
        self.a = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        of_a = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            of_a[i] = token
        of_b = []
        for i in range(self.b.get_piece_size()):
            piece = self.b.id_to_piece(i)
            of_b.append(bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode())
        self.tokens = pa.array(of_a, pa.large_binary()), pa.array(of_b, pa.large_binary())
        self.lengths = tuple(np.array([len(t) for t in tokens]) for tokens in (of_a, of_b))

    def encode(self, texts: list[str]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Each text's ids by A, after a space that B adds itself, and by B. Texts that a tokenizer alters have none."""
        ids_a = [self.a.encode_to_numpy(" " + text, disallowed_special=()).astype(np.int64) if text else [] for text in texts]
        ids_b = [np.array(ids, np.int64) for ids in self.b.encode(texts, num_threads=1)] if texts else []
        joined = [self._joined(kind, ids) for kind, ids in enumerate((ids_a, ids_b))]
        none = np.zeros(0, np.int64)
        for i, text in enumerate(texts):
            whole = b" " + text.encode()
            if not text or any(data[ends[i] : ends[i + 1]] != whole for data, ends in joined):
                ids_a[i] = ids_b[i] = none
        return ids_a, ids_b

    def _joined(self, kind: int, ids: list[np.ndarray]) -> tuple[memoryview, np.ndarray]:
        """The bytes of all tokens in a row, and where each text's bytes begin."""
        flat = np.concatenate([*ids, np.zeros(0, np.int64)]).astype(np.int64)
        data = self.tokens[kind].take(pa.array(flat)).buffers()[2]
        ends = np.append(0, np.cumsum(self.lengths[kind][flat]))
        return memoryview(data or b"").cast("B"), ends[np.append(0, np.cumsum([len(i) for i in ids]))]


@lru_cache(maxsize=1)
def _tokenizers(byte_level: bytes, pieces: bytes) -> Tokenizers:
    return Tokenizers(byte_level, pieces)


def token_groups(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """The group number of each token of A and of B, and the number of groups.

    ``ends_a`` and ``ends_b`` are the offsets where the tokens end, over the same bytes.
    """
    # Tokens of A are numbered first, then those of B. Of two that end together, B's is the last.
    over_a = np.searchsorted(ends_b, ends_a)
    over_b = np.searchsorted(ends_a, ends_b)
    own = np.arange(len(ends_b)) + len(ends_a)
    last = ends_a[over_b] == ends_b if len(ends_a) else np.zeros(0, bool)
    pointer = np.concatenate([over_a + len(ends_a), np.where(last, own, over_b)])
    while True:
        farther = pointer[pointer]
        if np.array_equal(farther, pointer):
            break
        pointer = farther
    number = np.cumsum(last) - 1
    group = number[pointer - len(ends_a)]
    return group[: len(ends_a)], group[len(ends_a) :], int(last.sum())


def _counted(keys: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ``keys`` in order, and the sum of ``times`` of each."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    at = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
    return keys[at], np.add.reduceat(times[order], at) if len(at) else np.zeros(0, np.int64)


def _linked(group_a, ids_a, group_b, ids_b, text_of: np.ndarray, sizes: tuple[int, int]) -> tuple[np.ndarray, np.ndarray]:
    """``(text * size of A + id) * size of B + id`` of each linked id pair, and how often the text links it."""
    a, times_a = _counted(group_a * sizes[0] + ids_a, np.ones(len(ids_a), np.int64))
    b, times_b = _counted(group_b * sizes[1] + ids_b, np.ones(len(ids_b), np.int64))
    first = np.searchsorted(b // sizes[1], np.arange(len(text_of) + 1))
    partners = np.diff(first)[a // sizes[0]]
    done = np.append(0, np.cumsum(partners))
    keys, times, start = [], [], 0
    while start < len(a):
        stop = max(start + 1, int(np.searchsorted(done, done[start] + PAIRS_AT_ONCE, "right")) - 1)
        i = np.repeat(np.arange(start, stop), partners[start:stop])
        j = np.arange(len(i)) - (done[i] - done[start]) + first[a[i] // sizes[0]]
        key = (text_of[a[i] // sizes[0]] * sizes[0] + a[i] % sizes[0]) * sizes[1] + b[j] % sizes[1]
        key, n = _counted(key, times_a[i] * times_b[j])
        keys.append(key)
        times.append(n)
        start = stop
    if len(keys) == 1:
        return keys[0], times[0]
    return _counted(np.concatenate([*keys, np.zeros(0, np.int64)]), np.concatenate([*times, np.zeros(0, np.int64)]))


def _spelled(group_a, ids_a, group_b, ids_b, n_groups: int, names: pa.Array) -> tuple[memoryview, np.ndarray]:
    """``a1,a2|b1;a3|b2,b3`` over all groups with a last ``;``, and where each group's part begins.

    ``names`` holds the text of each id followed by ``,``, then by ``|``, then by ``;``.
    """
    in_a, in_b = np.bincount(group_a, minlength=n_groups), np.bincount(group_b, minlength=n_groups)
    at_a = np.arange(len(ids_a)) + (np.cumsum(in_b) - in_b)[group_a]
    at_b = np.arange(len(ids_b)) + np.cumsum(in_a)[group_b]
    third = len(names) // 3
    codes = np.zeros(len(ids_a) + len(ids_b), np.int64)
    codes[at_a] = ids_a + third * np.append(group_a[1:] != group_a[:-1], True)[: len(ids_a)]
    codes[at_b] = ids_b + 2 * third * np.append(group_b[1:] != group_b[:-1], True)[: len(ids_b)]
    spelled = names.take(pa.array(codes))
    offsets = np.frombuffer(spelled.buffers()[1], np.int64)[: len(codes) + 1]
    return memoryview(spelled.buffers()[2] or b""), offsets[np.append(0, np.cumsum(in_a + in_b))]


def _aligned(texts: DataFrame, byte_level: bytes, pieces: bytes, digest: bool) -> DataFrame:
    """``row, id``, the numbers of tokens, groups and links, the groups, and the linked pairs with their times.

    With ``digest``, the SHA-256 of the groups' text stands for it. Pairs are
    given as differences, which take a fraction of the space when stored.
    """
    sent = texts.sparkSession.sparkContext.broadcast((byte_level, pieces))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = _tokenizers(*sent.value)
        sizes = len(both.lengths[0]), len(both.lengths[1])
        names = pa.array([f"{i}{end}".encode() for end in ",|;" for i in range(max(sizes))], pa.large_binary())
        for batch in batches:
            for first, last, data, offsets in slices(batch.column("text")):
                ids = both.encode([data[offsets[i] : offsets[i + 1]].decode() for i in range(last - first)])
                n_a, n_b = (np.array([len(x) for x in kind]) for kind in ids)
                ids_a, ids_b = (np.concatenate([*kind, np.zeros(0, np.int64)]).astype(np.int64) for kind in ids)
                ends_a, ends_b = np.cumsum(both.lengths[0][ids_a]), np.cumsum(both.lengths[1][ids_b])
                group_a, group_b, n = token_groups(ends_a, ends_b)
                # Every group has a token of A; the text of its last one is the group's.
                text_of = np.zeros(n, np.int64)
                text_of[group_a] = np.repeat(np.arange(last - first), n_a)
                groups = np.bincount(text_of, minlength=last - first)
                links = np.zeros(last - first, np.int64)
                np.add.at(links, text_of, np.bincount(group_a, minlength=n) * np.bincount(group_b, minlength=n))
                keys, times = _linked(group_a, ids_a, group_b, ids_b, text_of, sizes)
                text, pairs = np.divmod(keys, sizes[0] * sizes[1])
                starts = np.searchsorted(text, np.arange(last - first + 1))
                steps = np.diff(pairs, prepend=0)
                filled = starts[:-1][np.diff(starts) > 0]
                steps[filled] = pairs[filled]
                spelled, begin = _spelled(group_a, ids_a, group_b, ids_b, n, names)
                begin = begin[np.append(0, np.cumsum(groups))]
                # Without the last ';' of a text.
                parts = [spelled[s : max(s, e - 1)] for s, e in zip(begin[:-1], begin[1:], strict=True)]
                told = [hashlib.sha256(p).hexdigest() if digest and len(p) else bytes(p).decode() for p in parts]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(c).slice(first, last - first) for c in ("row", "id")]
                    + [pa.array(x, pa.int64()) for x in (n_a, n_b, groups, links)]
                    + [pa.array(told, pa.string())]
                    + [pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(x)) for x in (steps, times)],
                    ["row", "id", "n_a", "n_b", "n_groups", "n_links", "groups", "pairs", "times"],
                )

    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(
        run,
        f"row long, id {kind}, n_a long, n_b long, n_groups long, n_links long, groups string, pairs array<long>, times array<long>",
    )


def _pairs(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The linked pairs of all rows, their times, and where each row's pairs begin."""
    lists = batch.column("pairs")
    starts = lists.offsets.to_numpy() - lists.offsets[0].as_py()
    steps = np.append(0, np.cumsum(lists.flatten().to_numpy()))
    pairs = steps[1:] - np.repeat(steps[starts[:-1]], np.diff(starts))
    return pairs, batch.column("times").flatten().to_numpy(), starts


def _pair_counts(aligned: DataFrame, size_b: int) -> DataFrame:
    """``pair, n, best``: in how many rows each pair is linked, and whether no pair of its A id has more."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept, waiting = [], 0

        def counted() -> pa.RecordBatch:
            pairs, n = np.unique(np.concatenate(kept), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(n, pa.int64())], ["pair", "n"])

        for batch in batches:
            kept.append(_pairs(batch)[0])
            waiting += len(kept[-1])
            if waiting >= PAIRS_AT_ONCE:
                yield counted()
                kept, waiting = [], 0
        if kept:
            yield counted()

    counts = aligned.select("pairs", "times").mapInArrow(run, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    counts = written(counts.withColumn("a", F.expr(f"pair div {size_b}")), "pair_counts")
    # One row for each id of the vocabulary at most, so every task can hold them.
    most = F.broadcast(counts.groupBy("a").agg(F.max("n").alias("most")))
    return counts.join(most, "a").select("pair", "n", (F.col("n") == F.col("most")).alias("best"))


def _common(counts: DataFrame, limit: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The most frequent pairs, ``limit`` at most, in order, with their counts and whether each is its A id's best."""
    least, total = None, 0
    for row in counts.groupBy("n").agg(F.count("*").alias("pairs")).orderBy(F.desc("n")).toLocalIterator():
        total += row["pairs"]
        if total > limit:
            break
        least = row["n"]
    rows = counts.where(F.col("n") >= F.lit(least).cast("long")).toPandas().sort_values("pair")
    return rows["pair"].to_numpy(np.int64), rows["n"].to_numpy(np.int64), rows["best"].to_numpy(bool)


def _link_sums(aligned: DataFrame, counts: DataFrame, limit: int) -> DataFrame:
    """``row, n_best, count_sum`` over all links of each row."""
    sent = aligned.sparkSession.sparkContext.broadcast(_common(counts, limit))

    def known(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        common = sent.value[0]
        at = np.minimum(np.searchsorted(common, pairs), max(len(common) - 1, 0))
        return at, common[at] == pairs if len(common) else np.zeros(len(pairs), bool)

    def common_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, n, best = sent.value
        for batch in batches:
            pairs, times, starts = _pairs(batch)
            at, hit = known(pairs)
            sums = []
            for weight in (best, n):
                done = np.append(0, np.cumsum(np.where(hit, times * weight[at], 0) if len(weight) else np.zeros(len(pairs), np.int64)))
                sums.append(pa.array(done[starts[1:]] - done[starts[:-1]], pa.int64()))
            yield pa.RecordBatch.from_arrays([batch.column("row"), *sums], ["row", "n_best", "count_sum"])

    def rare_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs, times, starts = _pairs(batch)
            rare = np.flatnonzero(~known(pairs)[1])
            row = np.repeat(batch.column("row").to_numpy(), np.diff(starts))
            yield pa.RecordBatch.from_arrays([pa.array(x[rare]) for x in (row, pairs, times)], ["row", "pair", "times"])

    links = aligned.select("row", "pairs", "times")
    rare = links.mapInArrow(rare_links, "row long, pair long, times long").join(counts, "pair").select(
        "row", F.when(F.col("best"), F.col("times")).otherwise(0).alias("n_best"), (F.col("times") * F.col("n")).alias("count_sum")
    )
    both = links.mapInArrow(common_links, "row long, n_best long, count_sum long").unionByName(rare)
    return both.groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))


def _files(byte_level: str | None, pieces: str | None) -> tuple[bytes, bytes]:
    paths = (byte_level or os.path.join(os.environ["TOKENIZER_DIR"], BYTE_LEVEL), pieces or os.path.join(os.environ["TOKENIZER_DIR"], PIECES))
    contents = []
    for path in paths:
        with open(path, "rb") as file:
            contents.append(file.read())
    return contents[0], contents[1]


def _texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))


def token_groups_of(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", byte_level: str | None = None, pieces: str | None = None
) -> DataFrame:
    """``id_col, n_a, n_b, n_groups, n_links, groups`` for every row of ``docs``.

    ``groups`` lists the ids of both tokenizers group by group, as in
    ``a1,a2|b1;a3|b2,b3``. Both see the text after a space. Null and empty
    texts, and those that a tokenizer does not give back byte for byte, have no tokens: zeros
    and an empty string. Strings of special tokens are plain text. Repeated
    rows each get their own result, and an empty table gives none. The files
    are paths on the driver, by default BYTE_LEVEL and PIECES in the folder
    that TOKENIZER_DIR names.
    """
    aligned = _aligned(_texts(docs, id_col, text_col), *_files(byte_level, pieces), digest=False)
    return aligned.select(F.col("id").alias(id_col), "n_a", "n_b", "n_groups", "n_links", "groups")


def aligned_tokens(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", byte_level: str | None = None, pieces: str | None = None,
    common_pairs: int = COMMON_PAIRS,
) -> DataFrame:
    """How well the corpus supports the links between both tokenizers' tokens in each row of ``docs``.

    A link is a token of A and one of B in the same group. The count of an id
    pair is the number of rows that link it somewhere. Returns ``id_col, n_a,
    n_b, n_groups, n_links``; ``n_best``, the links whose pair has the highest
    count of all pairs with its A id (ties included); ``count_sum``, the sum of
    the counts over all links; and ``groups_sha256``, the digest of what
    ``token_groups_of`` gives, which also states how odd texts are treated.
    """
    byte_level, pieces = _files(byte_level, pieces)
    aligned = written(_aligned(_texts(docs, id_col, text_col), byte_level, pieces, digest=True), "aligned")
    counts = written(_pair_counts(aligned, _tokenizers(byte_level, pieces).b.get_piece_size()), "link_counts")
    return aligned.join(_link_sums(aligned, counts, common_pairs), "row").select(
        F.col("id").alias(id_col), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", F.col("groups").alias("groups_sha256")
    )
