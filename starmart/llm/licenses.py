"""Licence notices in texts, by likeness to templates.

Every run of words of a text is compared with licence templates, wherever it
stands in the text and however it is laid out: both are normalised to
lower-case words, and they are alike by the Dice coefficient of their distinct
word bigrams. Sizes bound the coefficient, so a text meets only those templates
of which it holds enough bigrams, and a run ends where it has grown too large.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from starmart.llm.license_texts import TEMPLATES
from starmart.llm.words import ALNUM_WORDS, mixed, slices, words_of

#: Least Dice coefficient of a match.
LIKENESS = 0.9

_MATCHES = "array<struct<license:string,likeness:double,start:long,end:long>>"


def _words(data: bytes, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, with one spelling of "license", and the index of each text's first word."""
    words, first = words_of(data, offsets, ALNUM_WORDS)
    british, american = words_of(b"licence license", np.array([0, 15]), ALNUM_WORDS)[0]
    words[words == british] = american
    return words, first


def _bigrams(words: np.ndarray) -> np.ndarray:
    return mixed(words[:-1] * np.uint64(3) + words[1:])


class _Text:
    """The bigrams of a text, and the place where each last stood, or -1."""

    def __init__(self, grams: np.ndarray) -> None:
        self.grams = grams
        order = np.argsort(grams, kind="stable")
        same = grams[order[1:]] == grams[order[:-1]]
        self.before = np.full(len(grams), -1)
        self.before[order[1:][same]] = order[:-1][same]
        self.lasts = self.before.tolist()
        self.after = np.full(len(grams), len(grams))
        self.after[order[:-1][same]] = order[1:][same]
        self._starts: dict[int, np.ndarray] = {}

    def starts(self, most: int) -> np.ndarray:
        """For each place, the first start from which at most ``most`` different bigrams lead there.

        ``most`` is rounded up to a power of two, so that many templates share an answer.
        """
        most = 1 << (most - 1).bit_length()
        if most not in self._starts:
            after, start, different, found = self.after.tolist(), 0, 0, []
            for end, last in enumerate(self.lasts):
                different += last < start
                while different > most:
                    different -= after[start] > end
                    start += 1
                found.append(start)
            self._starts[most] = np.array(found)
        return self._starts[most]


class _Templates:
    """The distinct bigrams of each template, and which templates hold a bigram."""

    def __init__(self, templates: Sequence[tuple[str, str]], likeness: float) -> None:
        self.names = [name for name, _ in templates]
        encoded = [text.encode() for _, text in templates]
        self.bigrams = [np.unique(_bigrams(_words(text, np.array([0, len(text)]))[0])) for text in encoded]
        self.sizes = np.array([len(grams) for grams in self.bigrams])
        # A run that is like enough holds at least ``least`` bigrams of the template, and at most ``most`` in all.
        self.least = np.maximum(np.ceil(likeness * self.sizes / (2 - likeness) - 1e-9), 1).astype(int)
        self.most = np.floor(self.sizes * (2 - likeness) / likeness + 1e-9).astype(int)
        self.likeness = likeness
        grams = np.concatenate(self.bigrams)
        order = np.argsort(grams, kind="stable")
        self.known, self.begin = np.unique(grams[order], return_index=True)
        self.count = np.diff(np.append(self.begin, len(grams)))
        self.holders = np.repeat(np.arange(len(templates)), self.sizes)[order]

    def possible(self, pairs: np.ndarray, texts: np.ndarray) -> np.ndarray:
        """``text, template`` wherever a text holds enough of a template's bigrams. ``texts`` has each bigram's text."""
        at = np.minimum(np.searchsorted(self.known, pairs), len(self.known) - 1)
        hits = np.flatnonzero((self.known[at] == pairs) & (texts >= 0))
        held, gram = np.divmod(np.unique(texts[hits] * len(self.known) + at[hits]), len(self.known))
        count = self.count[gram]
        nth = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        holders = self.holders[np.repeat(self.begin[gram], count) + nth]
        both, shared = np.unique(np.repeat(held, count) * len(self.names) + holders, return_counts=True)
        both = both[shared >= self.least[both % len(self.names)]]
        return np.stack(np.divmod(both, len(self.names)), axis=1)

    def runs(self, text: _Text, template: int) -> Iterator[tuple[int, float, int, int]]:
        """Shared bigrams, likeness, first and last bigram of each run of a text that is like the template.

        Of runs that overlap, the likest counts.
        """
        grams = self.bigrams[template]
        hit = grams[np.minimum(np.searchsorted(grams, text.grams), len(grams) - 1)] == text.grams
        places = np.flatnonzero(hit)
        least, most = int(self.least[template]), int(self.most[template])
        # Between the hits of a run lie at most ``most`` different bigrams. Those new to the text are quickly counted.
        begins, ends = places[: len(places) - least + 1], places[least - 1 :]
        new = np.cumsum(text.before < 0)
        close = np.flatnonzero(new[ends] - new[begins] <= most)
        if len(close):
            close = close[begins[close] >= text.starts(most)[ends[close]]]
        groups = np.split(close, np.flatnonzero(np.diff(close) > 1) + 1) if len(close) else []
        parts = [(int(places[group[0]]), int(places[group[-1] + least - 1]) + 1) for group in groups]
        hits = hit.tolist() if parts else []
        while parts:
            low, high = parts.pop()
            if np.count_nonzero(hit[low:high]) < least:
                continue
            best = self._likest(text, hit, hits, template, low, high)
            if best:
                yield best
                parts += [(low, best[2]), (best[3] + 1, high)]

    def _likest(
        self, text: _Text, hit: np.ndarray, hits: list[bool], template: int, low: int, high: int
    ) -> tuple[int, float, int, int] | None:
        """The first run between two places that is like the template, or a liker one that overlaps it.

        ``hit`` and ``hits`` tell where the template's bigrams stand. Only starts that can still win are kept up to
        date, so the time grows with the length of the run, not with that of the text.
        """
        size, least, most = int(self.sizes[template]), self.least[template], self.most[template]
        # For each start, the distinct bigrams up to the current place, and how many of them are the template's.
        own, shared = np.zeros(high - low, np.int32), np.zeros(high - low, np.int32)
        best, start, reach = None, 0, size
        for end in range(high - low):
            stop = min(end, best[3] - low) + 1 if best else end + 1
            since = max(text.lasts[low + end] + 1 - low, start)
            own[since : end + 1] += 1
            if hits[low + end]:
                shared[since : end + 1] += 1
            # A start whose bigram comes again gives the same bigrams as the next start, which is nearer.
            while start < stop and (own[start] > most or (start + 1 < stop and own[start] == own[start + 1])):
                start += 1
            if start == stop:
                if best:
                    break
                continue
            if best:
                if reach == size and end + low == best[3] + most:
                    reach = int(np.count_nonzero(hit[low:high] & (text.before[low:high] < low)))
                # The last start has the fewest foreign bigrams; even with all of the template's it must beat the best.
                if 2 * reach / (reach + int(own[stop - 1] - shared[stop - 1]) + size) <= best[1]:
                    break
            if not hits[low + end] or shared[start] < least:
                continue
            alike = 2 * shared[start:stop] / (own[start:stop] + size)
            at = stop - 1 - int(np.argmax(alike[::-1]))  # the shortest of the likest
            if alike[at - start] >= (np.nextafter(best[1], 2) if best else self.likeness):
                best = (int(shared[at]), float(alike[at - start]), at + low, end + low)
        return best


def _matches(data: bytes, offsets: np.ndarray, templates: _Templates) -> list[tuple[int, str, float, int, int]]:
    """Text, licence, likeness, first word and end of each match."""
    words, first = _words(data, offsets)
    if len(words) < 2:
        return []
    pairs = _bigrams(words)
    texts = np.repeat(np.arange(len(first) - 1), np.diff(first))
    texts = np.where(texts[:-1] == texts[1:], texts[:-1], -1)  # no bigram spans two texts
    possible = templates.possible(pairs, texts)
    out = []
    for group in np.split(possible, np.flatnonzero(np.diff(possible[:, 0])) + 1) if len(possible) else []:
        text = int(group[0, 0])
        own = _Text(pairs[first[text] : first[text + 1] - 1])
        found = [(*run[:2], templates.names[t], *run[2:]) for t in group[:, 1].tolist() for run in templates.runs(own, t)]
        taken = np.zeros(len(own.grams), bool)
        for _, alike, name, begin, end in sorted(found, reverse=True):
            if not taken[begin : end + 1].any():
                taken[begin : end + 1] = True
                out.append((text, name, alike, begin, end + 2))
    return out


def license_matches(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", templates: Sequence[tuple[str, str]] = TEMPLATES, likeness: float = LIKENESS
) -> DataFrame:
    """``id_col, matches`` for every row of ``docs``.

    ``matches`` lists each run of words that is like a template: the licence,
    the coefficient, and the first word and end of the run. Where runs overlap,
    the one that shares most with its template counts, then the likest, then
    the last licence by name. Null texts, empty texts and texts of one word
    have no matches. Repeated rows give repeated results; an empty table gives
    no rows.
    """
    known = _Templates(templates, likeness)
    kind = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fields = [pa.field(n, t) for n, t in (("license", pa.string()), ("likeness", pa.float64()), ("start", pa.int64()), ("end", pa.int64()))]
        for batch in batches:
            for a, b, data, offsets in slices(batch.column("text")):
                found = sorted(_matches(data, offsets, known), key=lambda m: (m[0], m[3], m[4]))
                columns = [pa.array([m[k] for m in found], f.type) for k, f in enumerate(fields, 1)]
                places = np.searchsorted(np.array([m[0] for m in found], int), np.arange(b - a + 1))
                lists = pa.ListArray.from_arrays(pa.array(places, pa.int32()), pa.StructArray.from_arrays(columns, fields=fields))
                yield pa.RecordBatch.from_arrays([batch.column("id").slice(a, b - a), lists], ["id", "matches"])

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(run, f"id {kind}, matches {_MATCHES}").withColumnRenamed("id", id_col)
