"""Benchmark passages in training text, found through suffix arrays.

The training text's words are the shards' content: for each slice of a
partition, all suffixes are sorted by their first words. Every suffix of every
benchmark item is then looked up by binary search, and each place found is
followed to the end of the verbatim match. Matches come with their location,
so affected documents can be removed or cut.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from starmart.llm.words import ALNUM_WORDS, slices, words_of

#: Words that must agree in a row; an item of fewer words must occur as a whole.
WINDOW = 13
#: Words of benchmark text that one pass over the training text looks up. More take more passes.
WORDS_PER_PASS = 2_000_000
#: Places followed at once.
_STEP = 1 << 20

_MATCHES = "array<struct<item_id:string,start:long,end:long>>"


@dataclass(frozen=True)
class Suffixes:
    """Benchmark words of several items, one after the other."""

    items: list[str]
    words: np.ndarray
    first: np.ndarray

    def starts(self, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Suffixes that can begin a window, each one's item, and the words that it must match."""
        sizes = np.diff(self.first)
        item = np.repeat(np.arange(len(sizes)), sizes)
        at = np.arange(len(self.words))
        needed = np.minimum(sizes, window)[item]
        fits = at + needed <= self.first[1:][item]
        return at[fits], item[fits], needed[fits]


def _leading(words: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The order of suffixes: 16 bits of each of the first four words, 0 past the end."""
    short = (words >> np.uint64(48)) | np.uint64(1)
    keys = short << np.uint64(48)
    at = np.arange(len(words))
    for k in range(1, 4):
        more = np.zeros(len(words), np.uint64)
        more[:-k] = short[k:]
        keys |= np.where(at + k < ends, more, np.uint64(0)) << np.uint64(48 - 16 * k)
    return keys


def find_matches(words: np.ndarray, first: np.ndarray, tests: Suffixes, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All longest verbatim matches of at least a window: text, item, first word and end in the text."""
    none = np.zeros(0, np.int64)
    at, item, needed = tests.starts(window)
    if not len(at) or not len(words):
        return none, none, none, none
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    ends = first[1:][text]
    keys = _leading(words, ends)
    array = np.argsort(keys)
    keys = keys[array]
    wanted = _leading(tests.words, tests.first[1:][np.repeat(np.arange(len(tests.items)), np.diff(tests.first))])[at]
    open_end = np.where(needed < 4, (np.uint64(1) << (np.uint64(64) - np.uint64(16) * np.minimum(needed, 4).astype(np.uint64)) % np.uint64(64)) - np.uint64(1), np.uint64(0))
    low = np.searchsorted(keys, wanted, "left")
    found = np.searchsorted(keys, wanted | open_end, "right") - low
    out = []
    upto = np.cumsum(found)
    begin = 0
    while begin < len(at):
        stop = max(begin + 1, int(np.searchsorted(upto, (upto[begin - 1] if begin else 0) + _STEP, "right")))
        counts = found[begin:stop]
        which = np.repeat(np.arange(begin, stop), counts)
        place = array[low[which] + np.arange(len(which)) - np.repeat(np.cumsum(counts) - counts, counts)]
        out.append(_followed(words, first, text, tests, place, at[which], item[which], needed[which]))
        begin = stop
    return tuple(np.concatenate(x) for x in zip(*out, strict=True))


def _followed(
    words: np.ndarray, first: np.ndarray, text: np.ndarray, tests: Suffixes, place: np.ndarray, test: np.ndarray, item: np.ndarray, needed: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Follows each pair of suffixes to the end of its match; keeps those long enough that can't begin earlier."""
    earlier = (place > first[text[place]]) & (test > tests.first[item])
    earlier[earlier] = words[place[earlier] - 1] == tests.words[test[earlier] - 1]
    place, test, item, needed = (x[~earlier] for x in (place, test, item, needed))
    room = np.minimum(first[1:][text[place]] - place, tests.first[1:][item] - test)
    length = np.zeros(len(place), np.int64)
    alive = np.flatnonzero(room > 0)
    while len(alive):
        same = words[place[alive] + length[alive]] == tests.words[test[alive] + length[alive]]
        alive = alive[same]
        length[alive] += 1
        alive = alive[length[alive] < room[alive]]
    good = length >= needed
    start = place[good] - first[text[place[good]]]
    return text[place[good]], item[good], start, start + length[good]


def _scan(texts: DataFrame, tests: Suffixes, window: int, last: bool) -> DataFrame:
    sent = texts.sparkSession.sparkContext.broadcast(tests)
    fields = pa.struct([("item_id", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = pa.array(sent.value.items, pa.string())
        for batch in batches:
            for a, b, data, offsets in slices(batch.column("text")):
                words, first = words_of(data, offsets, ALNUM_WORDS)
                text, item, start, end = find_matches(words, first, sent.value, window)
                order = np.argsort(text, kind="stable")
                values = pa.StructArray.from_arrays(
                    [names.take(pa.array(item[order])), pa.array(start[order]), pa.array(end[order])], fields=list(fields)
                )
                lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(text[order], np.arange(b - a + 1)), pa.int32()), values)
                kept = pa.nulls(b - a, pa.string()) if last else batch.column("text").slice(a, b - a)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(a, b - a), kept, pa.array(np.diff(first), pa.int64()), batch.column("matches").slice(a, b - a), lists],
                    ["id", "text", "n_words", "matches", "found"],
                )

    kind = texts.schema["id"].dataType.simpleString()
    scanned = texts.select("id", "text", "matches").mapInArrow(run, f"id {kind}, text string, n_words long, matches {_MATCHES}, found {_MATCHES}")
    return scanned.withColumn("matches", F.concat("matches", "found")).drop("found")


def _covered(matches: Column) -> Column:
    """Words in any of the matches."""
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("upto"))

    def add(done: Column, one: Column) -> Column:
        more = F.greatest(one["end"] - F.greatest(one["start"], done["upto"]), F.lit(0))
        return F.struct((done["n"] + more).alias("n"), F.greatest(done["upto"], one["end"]).alias("upto"))

    spans = F.array_sort(F.transform(matches, lambda m: F.struct(m["start"].alias("start"), m["end"].alias("end"))))
    return F.aggregate(spans, start, add, lambda done: done["n"])


def benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", window: int = WINDOW
) -> DataFrame:
    """``id_col, n_words, n_hit, matches`` for every row of ``docs``.

    ``matches`` lists the longest verbatim matches with each benchmark item:
    its id as a string, and the first word and end of the match in the document.
    ``n_hit`` counts the words in any match. Words are runs of ASCII letters,
    digits and characters beyond ASCII, A-Z lower-cased. A match has at least
    ``window`` words, or all of an item that has fewer. Null and empty texts have no
    words and no matches; items without words are never found, and repeated
    items are each found. Repeated rows give repeated results.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.array().cast(_MATCHES).alias("matches"))
    found, passes = texts, list(_passes(benchmark, item_col, text_col))
    for i, tests in enumerate(passes):
        found = _scan(found, tests, window, last=i == len(passes) - 1)
    return found.select(F.col("id").alias(id_col), "n_words", _covered(F.col("matches")).alias("n_hit"), "matches")


def _passes(benchmark: DataFrame, item_col: str, text_col: str) -> Iterator[Suffixes]:
    """The benchmark's words in parts of about WORDS_PER_PASS, read one partition at a time; at least one part."""
    rows = benchmark.select(F.col(item_col).cast("string"), text_col).where(F.col(text_col).isNotNull())
    items, texts, size = [], [], 0
    for item, text in rows.toLocalIterator():
        items.append(item)
        texts.append(text.encode())
        size += len(texts[-1])
        if size > 6 * WORDS_PER_PASS:
            yield _suffixes(items, texts)
            items, texts, size = [], [], 0
    if items or not size:
        yield _suffixes(items, texts)


def _suffixes(items: list[str], texts: list[bytes]) -> Suffixes:
    words, first = words_of(b"".join(texts), np.append(0, np.cumsum([len(t) for t in texts])).astype(np.int64), ALNUM_WORDS)
    return Suffixes(list(items), words, first)
