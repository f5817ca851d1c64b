"""Text quality by compression: which of two dictionaries describes a text better.

One zstandard dictionary is built from text labelled good and one from text
labelled bad. A text that resembles the good text compresses better with the
good dictionary. The difference of both compressed sizes, over the text's own
size, is the only feature; a logistic curve fitted on labelled texts outside
the dictionaries turns it into a probability. Texts are compressed in blocks,
so that a long text leans on the dictionary to its end and not on itself.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, functions as F

from starmart.llm.samples import labelled_sample

#: Most labelled texts of each class that the classifier is fitted on.
TEXTS_PER_CLASS = 1200
#: Bytes of each dictionary.
DICTIONARY_BYTES = 64 << 10
LEVEL = 3
#: Bytes compressed at once.
BLOCK_BYTES = 2000
#: Added to a text's size, so that a few bytes more or less don't decide on a very short one.
LEAST_BYTES = 20


@dataclass(frozen=True)
class QualityModel:
    """Both dictionaries and the calibration curve ``1 / (1 + exp(-(slope * x + shift)))``."""

    good: bytes
    bad: bytes
    slope: float
    shift: float

    def differences(self, texts: list[bytes]) -> np.ndarray:
        """(size with the bad dictionary - size with the good one) / size of each text; 0 for an empty one."""
        good, bad = (_compressor(d) for d in (self.good, self.bad))
        out = np.zeros(len(texts))
        for i, text in enumerate(texts):
            blocks = [text[k : k + BLOCK_BYTES] for k in range(0, len(text), BLOCK_BYTES)]
            more = sum(len(bad.compress(b)) - len(good.compress(b)) for b in blocks)
            out[i] = more / (len(text) + LEAST_BYTES)
        return out

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """The probability that each text is good."""
        return _logistic(self.slope * self.differences(texts) + self.shift)


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    data = zstandard.ZstdCompressionDict(dictionary)
    data.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(
        level=LEVEL, dict_data=data, write_content_size=False, write_checksum=False, write_dict_id=False
    )


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _dictionary(texts: list[bytes]) -> bytes:
    """A dictionary of what recurs in ``texts``; their own bytes if they are too few to train on."""
    pieces = [t[i : i + BLOCK_BYTES] for t in texts for i in range(0, len(t), BLOCK_BYTES)]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, pieces, k=64, d=8).as_bytes()
    except zstandard.ZstdError:
        return b"\n".join([*texts, bytes(8)])[-DICTIONARY_BYTES:]


def fit_quality(sample: pd.DataFrame) -> QualityModel:
    """A model from labelled texts: columns ``text``, ``label`` (1 good, 0 bad) and ``of`` (rows of that label).

    Two thirds of each class go into its dictionary and the rest set the
    curve, weighted so that both classes count as often as they occur. With
    only one class, or none, every text gets the share of good rows (one half
    without any label).
    """
    groups = {label: rows for label, rows in sample.groupby("label")}
    if set(groups) != {0, 1}:
        return QualityModel(b"", b"", 0.0, 30.0 if 1 in groups else -30.0 if 0 in groups else 0.0)
    texts = {label: [t.encode() for t in rows["text"]] for label, rows in groups.items()}
    built = {label: _dictionary([t for i, t in enumerate(own) if i % 3]) for label, own in texts.items()}
    model = QualityModel(built[1], built[0], 1.0, 0.0)
    rest = {label: own[::3] for label, own in texts.items()}
    x = np.concatenate([model.differences(rest[label]) for label in (0, 1)])
    y = np.repeat([0.0, 1.0], [len(rest[0]), len(rest[1])])
    share = {label: rows["of"].iloc[0] / len(rest[label]) for label, rows in groups.items()}
    weight = np.where(y == 1, share[1], share[0])
    slope, shift = _fit_curve(x, y, weight / weight.sum())
    return QualityModel(model.good, model.bad, slope, shift)


def _fit_curve(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Slope and shift of a weighted logistic regression with a light penalty on the slope."""
    scale = x.std() or 1.0
    points = np.stack([x / scale, np.ones(len(x))], axis=1)
    at = np.zeros(2)
    for _ in range(50):
        p = _logistic(points @ at)
        slope = points.T @ (weight * (y - p)) - np.array([1e-4, 0]) * at
        curve = (points * (weight * p * (1 - p))[:, None]).T @ points + np.diag([1e-4, 1e-9])
        step = np.linalg.solve(curve, slope)
        at = at + step * min(1.0, 2.0 / (np.abs(step).max() + 1e-12))
        if np.abs(step).max() < 1e-8:
            break
    return float(at[0] / scale), float(at[1])


def quality_scores(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, score, predicted`` for every row of ``docs``: how likely its text is good.

    ``labels`` has ``id_col`` and ``quality`` (1 good, 0 bad); at most
    TEXTS_PER_CLASS labelled texts of each class are learned from. Scores depend
    on the text alone, so repeated texts get equal scores. Null and empty texts
    get the score of a text that tells nothing. An empty table gives no rows.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    marks = labels.select(F.col(id_col).alias("id"), F.col("quality").alias("label"))
    model = fit_quality(labelled_sample(texts, marks, TEXTS_PER_CLASS))
    kind = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            score = model.scores([(t or "").encode() for t in batch["text"]])
            yield pd.DataFrame({"id": batch["id"], "score": score, "predicted": (score >= 0.5).astype("int32")})

    return texts.mapInPandas(run, f"id {kind}, score double, predicted int").withColumnRenamed("id", id_col)
