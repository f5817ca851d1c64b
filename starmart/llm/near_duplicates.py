"""Near duplicates by word n-grams: a Jaccard join over a token-group matrix.

Documents link when the Jaccard similarity of their n-gram sets reaches a
threshold, and a class is what links connect. The join works on groups:

1. Documents with equal sets become one representative.
2. Similar documents are partitioned into groups: each representative is
   compared with the first document of every posting list that it stands in,
   and verified links join the two.
3. The token-group matrix (which group holds which token) leads each document
   to the other groups that share a token with it. The document's overlap with
   a group's token union bounds its overlap with any member, so only groups
   whose bound reaches the threshold are opened, and their members compared.

Only an n-gram among a document's first ``n - ceil(threshold * n) + 1`` in a
fixed global order can be the one that a partner must share, so posting lists
hold just these. The order puts n-grams found in many documents last, which
keeps common passages out of the lists. No step samples, caps or skips
documents: members of a group need no comparison with each other, since they
are connected already.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from starmart.llm.components import connected_components
from starmart.llm.idsets import id_bit, id_bitmap, is_marked
from starmart.llm.tables import written
from starmart.llm.words import SPACED_WORDS, mixed, slices, words_of

#: Bits of a token. A text's number in its slice takes the other bits while sorting.
TOKEN_BITS = 50
#: Most n-grams that the order treats as common (their list is sent to every task).
COMMON_TOKENS = 1 << 18
#: Different texts of one Arrow batch that must share an n-gram for it to count as common.
COMMON_IN_BATCH = 2
#: Most members in one group of the matrix; larger groups are split.
GROUP_MEMBERS = 64
#: Buckets of tokens in a profile.
BUCKETS = 256

_ODD = np.uint64(0x9E3779B97F4A7C15)


def token_sets(data: bytes, offsets: np.ndarray, n: int, common: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct word n-grams as sorted tokens, and each text's first token.

    A text with fewer than ``n`` words has its whole sequence as its only
    n-gram; one without words has none. Tokens in ``common`` (sorted, the most
    common last in ``ranks``) are replaced by values above all others.
    """
    words, first = words_of(data, offsets, SPACED_WORDS)
    counts = np.diff(first)
    grams = np.zeros(len(words), np.uint64)
    text = np.repeat(np.arange(len(counts)), counts)
    left = first[1:][text] - np.arange(len(words))
    for k in range(n):
        some = words[k:] * np.uint64(2 * k + 1) + np.uint64(int(_ODD) * (k + 1) % (1 << 64))
        some ^= some >> np.uint64(29)
        some *= _ODD
        grams[: len(words) - k] += np.where(left[: len(words) - k] > k, some, np.uint64(0))
    whole = (left >= n) | (np.arange(len(words)) == first[:-1][text])
    tokens = mixed(grams[whole]) >> np.uint64(64 - TOKEN_BITS)
    text = text[whole].astype(np.uint64)
    if common is not None and len(common):
        tokens = _common_last(tokens, common)
    keys = np.sort((text << np.uint64(TOKEN_BITS + 1)) | tokens)
    keys = keys[np.append(True, keys[1:] != keys[:-1])] if len(keys) else keys
    starts = np.searchsorted(keys, np.arange(len(counts), dtype=np.uint64) << np.uint64(TOKEN_BITS + 1))
    # A full slice's end mark would not fit in 64 bits.
    starts = np.append(starts, len(keys))
    return keys & np.uint64((1 << (TOKEN_BITS + 1)) - 1), starts


def _common_last(tokens: np.ndarray, common: np.ndarray) -> np.ndarray:
    """``tokens`` with each one of ``common`` replaced by its place there, above all other tokens."""
    order = np.argsort(common)
    known = common[order]
    low = np.uint64((1 << 22) - 1)
    maybe = np.zeros(1 << 22, bool)
    maybe[known & low] = True
    at = np.flatnonzero(maybe[tokens & low])
    place = np.minimum(np.searchsorted(known, tokens[at]), len(known) - 1)
    hit = known[place] == tokens[at]
    out = tokens.copy()
    out[at[hit]] = np.uint64(1 << TOKEN_BITS) + order[place[hit]].astype(np.uint64)
    return out


def _lists(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(values.view(np.int64)))


def _profiles(tokens: np.ndarray, starts: np.ndarray) -> pa.Array:
    text = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    counts = np.bincount(text * BUCKETS + (tokens % np.uint64(BUCKETS)).astype(np.int64), minlength=BUCKETS * (len(starts) - 1))
    return pa.ListArray.from_arrays(pa.array(np.arange(len(starts)) * BUCKETS, pa.int32()), pa.array(counts, pa.int32()))


def _sums(tokens: np.ndarray, starts: np.ndarray) -> list[np.ndarray]:
    """Two 64-bit sums over each text's tokens, which together tell different sets apart."""
    sums = [np.append(np.uint64(0), np.cumsum(mixed(tokens + s))) for s in (np.uint64(1), _ODD)]
    return [(s[starts[1:]] - s[starts[:-1]]).view(np.int64) for s in sums]


def _fingerprints(texts: DataFrame, n: int) -> DataFrame:
    """``id, n_shingles, d1, d2``: the set's size and two sums over its tokens, equal for equal sets."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, data, offsets in slices(batch.column("text")):
                tokens, starts = token_sets(data, offsets, n)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(a, b - a), pa.array(np.diff(starts), pa.int64())]
                    + [pa.array(s) for s in _sums(tokens, starts)],
                    ["id", "n_shingles", "d1", "d2"],
                )

    return texts.mapInArrow(run, "id long, n_shingles long, d1 long, d2 long")


def _common(texts: DataFrame, n: int) -> np.ndarray:
    """Tokens found in many texts, the most common last; at most COMMON_TOKENS.

    The list only steers the order of tokens, so a missing one costs time and no result.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, met = [np.zeros(0, np.uint64)], np.zeros(0, np.int64)
            for _, _, data, offsets in slices(batch.column("text")):
                tokens, starts = token_sets(data, offsets, n)
                sums = _sums(tokens, starts)[0]
                new = np.zeros(len(sums), bool)
                new[np.unique(sums, return_index=True)[1]] = True
                new &= ~np.isin(sums, met)
                met = np.union1d(met, sums)
                found.append(tokens[np.repeat(new, np.diff(starts))])
            tokens = np.sort(np.concatenate(found))
            at = np.flatnonzero(np.append(True, tokens[1:] != tokens[:-1])) if len(tokens) else np.zeros(0, int)
            counts = np.diff(np.append(at, len(tokens)))
            many = counts >= COMMON_IN_BATCH
            yield pa.RecordBatch.from_arrays(
                [pa.array(tokens[at[many]].view(np.int64)), pa.array(counts[many], pa.int64())], ["token", "n"]
            )

    counts = written(
        texts.select("text").mapInArrow(run, "token long, n long").groupBy("token").agg(F.sum("n").alias("n")), "common"
    )
    # The least count that leaves no more tokens than may be sent.
    least, total = None, 0
    for row in counts.groupBy("n").agg(F.count("*").alias("tokens")).orderBy(F.desc("n")).toLocalIterator():
        total += row["tokens"]
        if total > COMMON_TOKENS:
            break
        least = row["n"]
    rows = counts.where(F.col("n") >= F.lit(least).cast("long")).toPandas().sort_values(["n", "token"], ascending=[True, False])
    return rows["token"].to_numpy(np.int64).view(np.uint64).copy()


def _postings(texts: DataFrame, n: int, percent: int, common: np.ndarray) -> DataFrame:
    """``token, id, n_shingles, rest`` for the tokens that a partner may have to share.

    ``rest`` counts the text's tokens from this one on, in the common order.
    Of texts with equal sets, each task lists only the first that it meets.
    """
    sent = texts.sparkSession.sparkContext.broadcast(common)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        met: set[tuple[int, int]] = set()
        for batch in batches:
            for a, b, data, offsets in slices(batch.column("text")):
                tokens, starts = token_sets(data, offsets, n, sent.value)
                sizes = np.diff(starts)
                new = np.zeros(b - a, bool)
                for i, one in enumerate(zip(*_sums(tokens, starts), strict=True)):
                    new[i] = one not in met
                    met.add(one)
                kept = np.where(new & (sizes > 0), sizes + (-sizes * percent // 100) + 1, 0)
                text = np.repeat(np.arange(b - a), kept)
                at = np.arange(len(text)) - np.repeat(np.cumsum(kept) - kept, kept) + starts[:-1][text]
                ids = batch.column("id").slice(a, b - a).to_numpy(zero_copy_only=False)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(tokens[at].view(np.int64)),
                        pa.array(ids[text]),
                        pa.array(sizes[text], pa.int64()),
                        pa.array(starts[1:][text] - at, pa.int64()),
                    ],
                    ["token", "id", "n_shingles", "rest"],
                )

    return texts.mapInArrow(run, "token long, id long, n_shingles long, rest long")


def _of_texts(ids: DataFrame, texts: DataFrame, n: int, profiles: bool) -> DataFrame:
    """``id, tokens``, the whole sets of the texts with these ids and of a few others; or ``id, profile``.

    A profile counts a set's tokens by bucket. No overlap can exceed the sum
    of the smaller counts of both sets.

    A bitmap of fixed size goes to all tasks and passes every wanted id, so
    neither texts nor the sets of unwanted ones are shuffled.
    """
    sent = texts.sparkSession.sparkContext.broadcast(id_bitmap(ids))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(is_marked(sent.value, batch.column("bit").to_numpy(zero_copy_only=False))))
            for a, b, data, offsets in slices(batch.column("text")):
                tokens, starts = token_sets(data, offsets, n)
                lists = _profiles(tokens, starts) if profiles else _lists(tokens, starts)
                yield pa.RecordBatch.from_arrays([batch.column("id").slice(a, b - a), lists], ["id", kind.split()[0]])

    kind = "profile array<int>" if profiles else "tokens array<long>"
    marked = texts.where("id is not null").withColumn("bit", id_bit("id"))
    return written(marked.mapInArrow(run, f"id long, {kind}"), "profiles" if profiles else "sets")


def _similar(pairs: DataFrame, profiles: DataFrame, texts: DataFrame, n: int, percent: int) -> DataFrame:
    """Those of ``pairs`` (a, b) whose sets reach the threshold."""
    near = pairs.join(profiles.select(F.col("id").alias("a"), F.col("profile").alias("pa")), "a").join(
        profiles.select(F.col("id").alias("b"), F.col("profile").alias("pb")), "b"
    )
    near = near.where((100 + percent) * _overlap_bound("pa", "pb") >= percent * (_total("pa") + _total("pb")))
    near = written(near.select("a", "b"), "pairs")
    sets = _of_texts(near.select(F.explode(F.array("a", "b")).alias("id")), texts, n, profiles=False)
    joined = near.join(sets.select(F.col("id").alias("a"), F.col("tokens").alias("ta")), "a").join(
        sets.select(F.col("id").alias("b"), F.col("tokens").alias("tb")), "b"
    )
    both = joined.select("a", "b", F.size("ta").alias("na"), F.size("tb").alias("nb"), F.size(F.array_intersect("ta", "tb")).alias("n"))
    return both.where(100 * F.col("n") >= percent * (F.col("na") + F.col("nb") - F.col("n"))).select("a", "b")


def _total(profile: str | Column) -> Column:
    return F.aggregate(profile, F.lit(0), lambda done, count: done + count)


def _union(a: Column, b: Column) -> Column:
    return F.zip_with(a, b, lambda x, y: F.greatest(x, y))


def _overlap_bound(a: str, b: str) -> Column:
    """The most tokens that sets with these profiles can share."""
    return _total(F.zip_with(a, b, lambda x, y: F.least(x, y)))


def _close_sizes(a: str, b: str, percent: int) -> Column:
    """Whether sets of these sizes can reach the threshold at all."""
    return 100 * F.least(a, b) >= percent * F.greatest(a, b)


def _enough_left(a: str, b: str, rest_a: str, rest_b: str, percent: int) -> Column:
    """Whether sets of sizes ``a`` and ``b`` can reach the threshold if this is the first token they share."""
    return (100 + percent) * F.least(rest_a, rest_b) >= percent * (F.col(a) + F.col(b))


def near_duplicate_classes(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", n: int = 5, percent: int = 80
) -> DataFrame:
    """``id_col, n_shingles, component_id`` for every row of ``docs``.

    Words are runs of characters other than ASCII white space, A-Z lower-cased.
    Two documents link when ``100 * |A & B| >= percent * |A | B|`` over their
    distinct word ``n``-grams; ``component_id`` is the smallest id reachable by
    links. A text with fewer than ``n`` words has one n-gram, the whole
    sequence. Null texts and texts without words have none and stand alone.
    Rows with equal ids and equal texts each get the same result; with a null
    id, a row takes part under no id and gets its own null component. An empty
    table gives no rows; other columns are ignored.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    prints = written(_fingerprints(texts, n), "fingerprints")
    alike = ["n_shingles", "d1", "d2"]
    classes = prints.where("n_shingles > 0 and id is not null").groupBy(*alike).agg(F.min("id").alias("first"))
    firsts = written(prints.join(classes, alike, "left").select("id", "n_shingles", "first"), "firsts")
    first_of = firsts.where("first is not null").select("id", "first").distinct()

    # Posting lists of the tokens that at least two documents have.
    token = Window.partitionBy("token").orderBy("id")
    shared = written(
        _postings(texts.where("id is not null"), n, percent, _common(texts, n))
        .withColumn("pivot", F.first("id").over(token))
        .withColumn("pivot_n", F.first("n_shingles").over(token))
        .withColumn("pivot_rest", F.first("rest").over(token))
        .withColumn("next", F.lead("id").over(token))
        .where("id <> pivot or next <> id"),
        "postings",
    )

    # Groups: what is similar to the first document of a shared list.
    pairs = shared.where("id <> pivot").where(_close_sizes("n_shingles", "pivot_n", percent))
    pairs = pairs.where(_enough_left("n_shingles", "pivot_n", "rest", "pivot_rest", percent))
    pairs = (
        pairs.select("id", "pivot").distinct()
        .join(first_of.withColumnRenamed("first", "a"), "id")
        .join(first_of.select(F.col("id").alias("pivot"), F.col("first").alias("b")), "pivot")
        .select("a", "b").where("a <> b").distinct()
    )
    profiles = _of_texts(shared.select("id").distinct().join(first_of, "id").select(F.col("first").alias("id")), texts, n, profiles=True)
    links = written(_similar(pairs, profiles, texts, n, percent), "links")
    grouped = written(connected_components(links), "groups")

    # The matrix: which other groups hold a token of the document.
    families = first_of.join(grouped.withColumnRenamed("id", "first"), "first", "left").select(
        "id", "first", F.coalesce("component_id", "first").alias("family")
    )
    holders = Window.partitionBy("token")
    open_lists = written(
        shared.select("token", "id", "n_shingles", "rest")
        .join(families, "id")
        .select("token", F.col("first").alias("id"), "n_shingles", "rest", "family")
        .withColumn("lo", F.min("family").over(holders))
        .withColumn("hi", F.max("family").over(holders))
        .where("lo <> hi")
        .drop("lo", "hi")
        .dropDuplicates(["token", "id"]),
        "open_lists",
    )
    size = open_lists.select("family", "id").distinct().groupBy("family").agg(F.count("*").alias("members"))
    placed = (
        open_lists.select("family", "id", "n_shingles")
        .distinct()
        .join(size, "family")
        .withColumn("part", F.pmod(F.xxhash64("id"), F.ceil(F.col("members") / GROUP_MEMBERS)))
        .drop("members")
    )
    placed = written(placed, "group_members")
    matrix = open_lists.join(placed.select("id", "part"), "id").groupBy("token", "family", "part").agg(
        F.min("n_shingles").alias("least"), F.max("n_shingles").alias("most"), F.max("rest").alias("most_rest")
    )
    asked = (
        open_lists.select("token", "id", "n_shingles", "rest", F.col("family").alias("own"))
        .join(matrix, "token")
        .where("own > family")
        .where(100 * F.col("n_shingles") >= percent * F.col("least"))
        .where(100 * F.col("most") >= percent * F.col("n_shingles"))
        .where(_enough_left("n_shingles", "least", "rest", "most_rest", percent))
        .select("id", "n_shingles", "family", "part")
        .distinct()
    )
    asked = written(asked, "asked")

    # The bound: a member shares no more with the document than the group's union does. Sets are
    # kept as profiles, and the union of profiles has the largest count of each bucket.
    unions = (
        placed.join(asked.select("family", "part").distinct(), ["family", "part"], "left_semi")
        .join(profiles, "id")
        .groupBy("family", "part")
        .agg(F.collect_list("profile").alias("all"))
        .select("family", "part", F.aggregate("all", F.array_repeat(F.lit(0), BUCKETS), _union).alias("union"))
    )
    opened = (
        asked.join(profiles, "id")
        .join(unions, ["family", "part"])
        .where(100 * _overlap_bound("profile", "union") >= percent * F.col("n_shingles"))
        .select(F.col("id").alias("a"), F.col("n_shingles").alias("na"), "family", "part")
    )
    inside = placed.select("family", "part", F.col("id").alias("b"), F.col("n_shingles").alias("nb"))
    across = opened.join(inside, ["family", "part"]).where(_close_sizes("na", "nb", percent)).select("a", "b")
    more = _similar(across, profiles, texts, n, percent)

    joined = written(
        connected_components(links.unionByName(more)).select(F.col("id").alias("first"), "component_id"), "classes"
    )
    return firsts.join(joined, "first", "left").select(
        F.col("id").alias(id_col), "n_shingles", F.coalesce("component_id", "first", "id").alias("component_id")
    )
