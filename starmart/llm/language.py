"""Language of a text by unigram models over a fixed public vocabulary.

Each language has a probability for every piece of the vocabulary. A word's
probability is the sum over all ways to cut it into pieces, found by a forward
pass, so no single segmentation has to be right. Piece probabilities are
fitted by expectation maximisation on a bounded sample of labelled texts.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from starmart.llm.samples import labelled_sample
from starmart.llm.words import hash_words, slices, word_bounds

#: Most labelled texts of each language that the model is fitted on.
TEXTS_PER_LANGUAGE = 800
#: The public vocabulary, a file of byte pieces in the folder of vocabularies.
VOCABULARY = "byte_bpe_multi_50k.tiktoken"
#: Longest piece, and longest run of a word scored at once, in bytes.
PIECE_BYTES = 8
RUN_BYTES = 24
#: Runs scored at once; bounds the memory of the forward pass.
RUNS_AT_ONCE = 4096
ROUNDS = 4

#: Letters: ASCII ones in lower case and all bytes of other characters.
LETTERS = bytes(b if b >= 0x80 else ord(chr(b).lower()) if chr(b).isalpha() else 0 for b in range(256))
_MASKS = np.array([(1 << (8 * n)) - 1 for n in range(8)] + [(1 << 64) - 1], np.uint64)


def read_pieces(path: str) -> np.ndarray:
    """The vocabulary's pieces of up to PIECE_BYTES letters, each as a number, sorted.

    A space before a piece and the case of ASCII letters are ignored. Every
    single byte is a piece, so any word can be cut.
    """
    pieces = {bytes([b]) for b in LETTERS if b}
    with open(path, "rb") as file:
        for line in file:
            piece = base64.b64decode(line.split()[0]).strip(b" ").translate(LETTERS)
            if 0 < len(piece) <= PIECE_BYTES and 0 not in piece:
                pieces.add(piece)
    return np.sort(np.array([int.from_bytes(p, "little") for p in pieces], np.uint64))


def _runs(data: bytes, offsets: np.ndarray) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray]:
    """Starts and lengths of all words, longer ones in runs of RUN_BYTES, and each text's first run."""
    padded, starts, lengths, first = word_bounds(data, offsets, LETTERS)
    parts = -(-lengths // RUN_BYTES)
    if len(parts) and parts.max() > 1:
        before = np.append(0, np.cumsum(parts))
        inner = np.arange(before[-1]) - np.repeat(before[:-1], parts)
        starts = np.repeat(starts, parts) + inner * RUN_BYTES
        lengths = np.minimum(np.repeat(lengths, parts) - inner * RUN_BYTES, RUN_BYTES)
        first = before[first]
    return padded, starts, lengths, first


def _cuts(pieces: np.ndarray, padded: bytes, starts: np.ndarray, lengths: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Every piece found in the runs: its start and end in the run, the runs, and the pieces.

    Runs must be sorted by length, longest first. Ends come in rising order.
    """
    eight = np.ndarray((len(padded) - 7,), "<u8", padded, 0, (1,))
    for end in range(1, int(lengths.max(initial=0)) + 1):
        some = int(np.searchsorted(-lengths, -end, "right"))
        for begin in range(max(0, end - PIECE_BYTES), end):
            keys = eight[starts[:some] + begin] & _MASKS[end - begin]
            at = np.minimum(np.searchsorted(pieces, keys), len(pieces) - 1)
            run = np.flatnonzero(pieces[at] == keys)
            yield begin, end, run, at[run]


@dataclass(frozen=True)
class LanguageModel:
    """Piece probabilities: one row per piece, one column per language."""

    languages: list[str]
    pieces: np.ndarray
    chances: np.ndarray
    prior: np.ndarray

    def word_chances(self, padded: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Log probability of each run in each language, over all its segmentations."""
        order = np.argsort(-lengths, kind="stable")
        out = np.empty((len(starts), len(self.languages)))
        for first in range(0, len(order), RUNS_AT_ONCE):
            some = order[first : first + RUNS_AT_ONCE]
            forward = np.zeros((lengths[some[0]] + 1, len(some), len(self.languages)))
            forward[0] = 1
            for begin, end, run, piece in _cuts(self.pieces, padded, starts[some], lengths[some]):
                forward[end, run] += forward[begin, run] * self.chances[piece]
            out[some] = np.log(forward[lengths[some], np.arange(len(some))])
        return out

    def texts(self, data: bytes, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The likeliest language of each text and its posterior probability."""
        padded, starts, lengths, first = _runs(data, offsets)
        _, one, each = np.unique(hash_words(padded, starts, lengths), return_index=True, return_inverse=True)
        chances = self.word_chances(padded, starts[one], lengths[one])[each]
        sums = np.concatenate([np.zeros((1, len(self.languages))), np.cumsum(chances, axis=0)])
        total = sums[first[1:]] - sums[first[:-1]] + np.log(self.prior)
        best = total.argmax(axis=1)
        return best, 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)


def fit_languages(sample: pd.DataFrame, pieces: np.ndarray) -> LanguageModel:
    """A model from labelled texts: columns ``text``, ``label`` and ``of`` (rows of that label)."""
    names, chances, rows = [], [], []
    for name, own in sample.groupby("label"):
        encoded = [t.encode() for t in own["text"]]
        padded, starts, lengths, _ = _runs(b"".join(encoded), np.append(0, np.cumsum([len(t) for t in encoded])))
        _, one, times = np.unique(hash_words(padded, starts, lengths), return_index=True, return_counts=True)
        order = np.argsort(-lengths[one], kind="stable")
        names.append(name)
        rows.append(own["of"].iloc[0])
        chances.append(_fit_pieces(pieces, padded, starts[one][order], lengths[one][order], times[order]))
    return LanguageModel(names, pieces, np.stack(chances, axis=1), np.array(rows) / sum(rows)) if names else None


def _fit_pieces(pieces: np.ndarray, padded: bytes, starts: np.ndarray, lengths: np.ndarray, times: np.ndarray) -> np.ndarray:
    """Probabilities of ``pieces`` that make the counted runs likely, by expectation maximisation."""
    cuts = list(_cuts(pieces, padded, starts, lengths))
    chance = np.full(len(pieces), 1 / len(pieces))
    whole = np.arange(len(starts))
    for _ in range(ROUNDS):
        forward = np.zeros((RUN_BYTES + 1, len(starts)))
        backward = np.zeros((RUN_BYTES + 1, len(starts)))
        forward[0] = 1
        backward[lengths, whole] = 1
        for begin, end, run, piece in cuts:
            forward[end, run] += forward[begin, run] * chance[piece]
        for begin, end, run, piece in reversed(cuts):
            backward[begin, run] += backward[end, run] * chance[piece]
        share = times / backward[0]
        counts = np.full(len(pieces), 0.1)
        for begin, end, run, piece in cuts:
            weight = forward[begin, run] * chance[piece] * backward[end, run] * share[run]
            counts += np.bincount(piece, weight, len(pieces))
        chance = counts / counts.sum()
    return chance


def language_scores(
    docs: DataFrame, labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
    vocabulary: str | None = None,
) -> DataFrame:
    """``id_col, lang_pred, score`` for every row of ``docs``.

    ``labelled`` has the same three columns; at most TEXTS_PER_LANGUAGE of its
    texts per language are learned from. Null texts and texts without a letter
    are ``und`` with score 0, as is every text when nothing is labelled. A tie
    goes to the first language by name. ``vocabulary`` is the path of a piece
    file on the driver, by default VOCABULARY in the folder that TOKENIZER_DIR names.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    known = labelled.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("label"))
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    model = fit_languages(labelled_sample(known.select("id", "text"), known.select("id", "label"), TEXTS_PER_LANGUAGE), read_pieces(path))
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, data, offsets in slices(batch.column("text")):
                best, score = sent.value.texts(data, offsets) if sent.value else (np.zeros(b - a, int), np.zeros(b - a))
                names = pa.array(sent.value.languages if sent.value else ["und"]).take(pa.array(best))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(a, b - a), batch.column("lettered").slice(a, b - a), names.cast(pa.string()), pa.array(score)],
                    ["id", "lettered", "best", "score"],
                )

    kind = docs.schema[id_col].dataType.simpleString()
    lettered = texts.withColumn("lettered", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)))
    scored = lettered.mapInArrow(run, f"id {kind}, lettered boolean, best string, score double")
    return scored.select(
        F.col("id").alias(id_col),
        F.when(F.col("lettered"), F.col("best")).otherwise("und").alias("lang_pred"),
        F.when(F.col("lettered"), F.col("score")).otherwise(0.0).alias("score"),
    )
