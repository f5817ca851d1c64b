"""Words of many texts at once, as 64-bit hashes, with numpy over Arrow buffers.

A batch of texts lies in one contiguous UTF-8 buffer. Words are found by byte
class and hashed eight bytes at a time, so the cost is a few array operations
per word and no Python loop runs over words or texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once; bounds the arrays that a task holds.
SLICE_BYTES = 1 << 20
#: Most texts handled at once (their number must fit beside a token in 64 bits).
SLICE_TEXTS = 1 << 13
#: Words longer than this many bytes are hashed one by one.
LONG_WORD = 256

_LOWER = bytes(range(256)).lower()
_SPACES = set(range(0x09, 0x0E)) | {0x20}
#: Byte classes: lower-cased word bytes, 0 for bytes between words. NUL, where it
#: belongs to words, becomes 0xFF, which UTF-8 never uses.
SPACED_WORDS = bytes(0 if b in _SPACES else (_LOWER[b] or 0xFF) for b in range(256))
ALNUM_WORDS = bytes(
    _LOWER[b] if b >= 0x80 or chr(b).isalnum() else 0 for b in range(256)
)

_MASKS = np.array([(1 << (8 * n)) - 1 for n in range(8)] + [(1 << 64) - 1], np.uint64)
_A, _B = np.uint64(0xFF51AFD7ED558CCD), np.uint64(0xC4CEB9FE1A85EC53)
_S = np.uint64(33)


def mixed(x: np.ndarray) -> np.ndarray:
    """A well-mixed 64-bit hash of each number."""
    x = x ^ (x >> _S)
    x *= _A
    x ^= x >> _S
    x *= _B
    x ^= x >> _S
    return x


def slices(column: pa.Array | pa.ChunkedArray) -> Iterator[tuple[int, int, bytes, np.ndarray]]:
    """Consecutive runs of texts: first and last row, their bytes, and each text's offsets in them.

    Null texts count as empty. A run holds at most SLICE_TEXTS texts and about
    SLICE_BYTES bytes, or one longer text.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, ends, data = column.buffers()
    offsets = np.frombuffer(ends, np.int64)[column.offset : column.offset + len(column) + 1]
    view = memoryview(data) if data is not None else memoryview(b"")
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, "right")) - 1
        last = min(max(last, first + 1), first + SLICE_TEXTS, len(column))
        at = offsets[first : last + 1]
        yield first, last, bytes(view[at[0] : at[-1]]), at - at[0]
        first = last


def word_bounds(data: bytes, offsets: np.ndarray, classes: bytes) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray]:
    """The bytes after ``classes``, each word's start and length, and each text's first word.

    No word spans two texts. The returned bytes end with eight zero bytes.
    """
    padded = data.translate(classes) + bytes(8)
    inside = np.frombuffer(padded, np.uint8)[: len(data)] != 0
    edge = np.ones(len(data) + 1, bool)
    edge[1:-1] = inside[1:] != inside[:-1]
    edge[offsets] = True
    at = np.flatnonzero(edge)
    runs = np.flatnonzero(inside[at[:-1]]) if len(data) else np.zeros(0, np.int64)
    starts = at[runs]
    lengths = at[runs + 1] - starts
    return padded, starts, lengths, np.searchsorted(starts, offsets)


def hash_words(padded: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word's bytes."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    eight = np.ndarray((len(padded) - 7,), "<u8", padded, 0, (1,))
    hashes = mixed((eight[starts] & _MASKS[np.minimum(lengths, 8)]) + _A)
    rest = np.flatnonzero((lengths > 8) & (lengths <= LONG_WORD))
    done = 8
    while len(rest):
        more = eight[starts[rest] + done] & _MASKS[np.minimum(lengths[rest] - done, 8)]
        hashes[rest] = mixed(hashes[rest] * _B + more)
        done += 8
        rest = rest[lengths[rest] > done]
    for i in np.flatnonzero(lengths > LONG_WORD):
        word = padded[starts[i] : starts[i] + lengths[i]]
        hashes[i] = int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")
    return hashes


def words_of(data: bytes, offsets: np.ndarray, classes: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and the index of each text's first word (one more at the end)."""
    padded, starts, lengths, first = word_bounds(data, offsets, classes)
    return hash_words(padded, starts, lengths), first
