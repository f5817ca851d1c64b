"""Removal of lines that many documents repeat, such as menus and notices.

Line hashes are kept in sorted runs, as a log-structured store keeps its keys.
Documents come in batches, those with the largest ids first. A batch drops the
hashes that the runs already know as repeated, and adds the others as a run of
its own, with their number of documents and the largest id. When a level has
RUNS_PER_LEVEL runs, they are merged into one run on the next level, so each
hash is written again only a logarithmic number of times.

As later batches hold smaller ids only, a hash that has reached its number of
documents needs no more attention: the document that keeps the line is known.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from starmart.llm.tables import written

#: Batches that the documents are dealt to.
BATCHES = 8
#: Runs of one level that are merged into one.
RUNS_PER_LEVEL = 3
#: White space that does not count at a line's ends.
SPACE = " \t\n\v\f\r"

_HASH = ["h1", "h2"]


def line_key(line: str) -> str:
    """The line without outer white space, A-Z in lower case."""
    key = line.strip(SPACE)
    return key.lower() if key.isascii() else key.encode().lower().decode()


def _lines(docs: DataFrame, least_chars: int) -> DataFrame:
    """``id, text_hash, h1, h2, at``: each distinct long line of a document and the numbers of the lines that have it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, hashes, places = [], [], []
            for row, text in enumerate(batch.column("text")):
                found: dict[str, list[int]] = {}
                for i, line in enumerate((text.as_py() or "").split("\n")):
                    if len(line) >= least_chars and len(key := line_key(line)) >= least_chars:
                        found.setdefault(key, []).append(i)
                rows += [row] * len(found)
                hashes += [hashlib.blake2b(key.encode(), digest_size=16).digest() for key in found]
                places += found.values()
            at = pa.array(rows, pa.int64())
            halves = np.frombuffer(b"".join(hashes), np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(at), batch.column("text_hash").take(at)]
                + [pa.array(halves[:, i].copy()) for i in (0, 1)] + [pa.array(places, pa.list_(pa.int32()))],
                ["id", "text_hash", *_HASH, "at"],
            )

    return docs.mapInArrow(run, "id long, text_hash long, h1 long, h2 long, at array<int>")


def _merged(runs: list[DataFrame]) -> DataFrame:
    """One sorted run with the total count and the largest id of each hash."""
    both = reduce(DataFrame.unionByName, runs)
    return both.groupBy(*_HASH).agg(F.sum("docs").alias("docs"), F.max("last").alias("last")).sortWithinPartitions(*_HASH)


def repeated_hashes(lines: DataFrame, least_docs: int, batches: int = BATCHES) -> DataFrame:
    """``h1, h2, last``: hashes that ``least_docs`` rows or more hold, with the largest id among them.

    ``lines`` has a row ``id, h1, h2`` for each document and hash.
    """
    bounds = lines.select(F.percentile_approx("id", [i / batches for i in range(1, batches)]).alias("b")).first()["b"] or []
    edges = [None, *sorted(set(bounds)), None]
    levels: list[list[DataFrame]] = [[]]
    for low, high in reversed(list(zip(edges[:-1], edges[1:], strict=True))):
        inside = F.lit(True)
        if high is not None:
            inside &= F.col("id") <= high
        # Rows without an id rank below all others.
        inside = inside | F.col("id").isNull() if low is None else inside & (F.col("id") > low)
        fresh = lines.where(inside).groupBy(*_HASH).agg(F.count("*").alias("docs"), F.max("id").alias("last"))
        runs = [run for level in levels for run in level]
        if runs:
            known = reduce(DataFrame.unionByName, runs).where(F.col("docs") >= least_docs)
            fresh = fresh.join(known.hint("merge"), _HASH, "left_anti")
        levels[0].append(written(fresh.sortWithinPartitions(*_HASH), "line_run"))
        for depth, level in enumerate(levels):
            if len(level) == RUNS_PER_LEVEL:
                levels[depth] = []
                if depth + 1 == len(levels):
                    levels.append([])
                levels[depth + 1].append(written(_merged(level), "line_run"))
    return _merged([run for level in levels for run in level]).where(F.col("docs") >= least_docs).select(*_HASH, "last")


def without_repeated_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_chars: int = 40, least_docs: int = 5
) -> DataFrame:
    """``id_col, n_lines, n_dropped, text`` for every row of ``docs``.

    Lines end at ``\\n``. Two lines are equal if they differ only in white space at
    their ends and in the case of A-Z. A line of ``least_chars`` characters or
    more that ``least_docs`` rows or more hold stays in the row with the
    largest id among them, in all its places, and goes from all others; the
    rest of the text stays as it is. A null or empty text is one empty line.
    Rows with one id each count, and all keep the line if the id is the largest. Rows
    without an id rank below all others. An empty table gives no rows.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    # The hash of the text tells rows with one id, or without any, apart.
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.xxhash64(text).alias("text_hash"), text.alias("text"))
    lines = written(_lines(texts, least_chars), "lines")
    repeated = written(repeated_hashes(lines.select("id", *_HASH), least_docs), "repeated_lines")
    gone = (
        lines.join(repeated, _HASH)
        .where(~F.col("id").eqNullSafe(F.col("last")))
        .select(F.col("id").alias("of"), F.col("text_hash").alias("of_text"), "h1", "at")
        .groupBy("of", "of_text")
        .agg(F.array_distinct(F.flatten(F.collect_list("at"))).alias("gone"))
    )
    same = (F.col("text_hash") == F.col("of_text")) & (F.coalesce("id", F.lit(0)) == F.coalesce("of", F.lit(0))) & F.col("id").eqNullSafe(F.col("of"))
    # A document's few line numbers are the small side, so the texts need no sorting.
    marked = texts.join(written(gone, "dropped_lines").hint("shuffle_hash"), same, "left").select("id", "text", "gone")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            n_lines, n_dropped, kept = [], [], []
            for whole, numbers in zip(batch["text"], batch["gone"], strict=True):
                n_lines.append(whole.count("\n") + 1)
                n_dropped.append(0 if numbers is None else len(numbers))
                if n_dropped[-1]:
                    dropped = set(numbers)
                    whole = "\n".join(line for i, line in enumerate(whole.split("\n")) if i not in dropped)
                kept.append(whole)
            yield pd.DataFrame({"id": batch["id"], "n_lines": n_lines, "n_dropped": n_dropped, "text": kept})

    return marked.mapInPandas(run, "id long, n_lines long, n_dropped long, text string").withColumnRenamed("id", id_col)
