"""Words, shingles and character n-grams of many texts at once, as NumPy arrays.

The functions work on one Arrow batch inside a task. A word is a longest run of
ASCII digits, ASCII letters (A-Z read as a-z) and non-ASCII characters, so the
same rule holds on UTF-8 bytes and on characters. A null text has no words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SHINGLE_WORDS = 5
BATCH_BYTES = 2 << 20

_ODD = np.uint64(0x9E3779B97F4A7C15)
_ODD_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def _fold_table(letters_only: bool) -> np.ndarray:
    table = np.zeros(256, np.uint8)
    kept = [*range(97, 123), *range(128, 256), *([] if letters_only else range(48, 58))]
    table[kept] = kept
    table[65:91] = np.arange(97, 123)
    return table


WORD_BYTES = _fold_table(letters_only=False)
LETTER_BYTES = _fold_table(letters_only=True)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly, so that sums and orders of them behave like random ones."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(size, _ODD), np.full(size, _ODD_INVERSE)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the rolling-hash base and of its inverse, for at least n positions."""
    return _powers(max(BATCH_BYTES * 2, 1 << int(n).bit_length()))


def slices(batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about `limit` bytes of text; a longer text comes alone."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // limit
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            yield batch.slice(start, end - start)


def joined_bytes(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """All texts in one array, a line feed before, between and after them, and where each text starts (one more at the end)."""
    data = np.frombuffer(b"\n" + b"\n".join(t or b"" for t in texts) + b"\n", np.uint8)
    starts = np.zeros(len(texts) + 1, np.int64)
    np.cumsum([len(t or b"") + 1 for t in texts], out=starts[1:])
    return data, starts + 1


def word_spans(folded: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and the first word of each text (one more at the end)."""
    inside = (folded != 0).view(np.int8)
    edges = np.diff(inside)
    first = np.flatnonzero(edges == 1) + 1
    last = np.flatnonzero(edges == -1) + 1
    return first, last, np.searchsorted(first, starts)


def span_hashes(folded: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each of the byte ranges from `first` to before `last`, none of which is empty."""
    up, down = powers(len(folded))
    sums = np.cumsum(_BYTE_CODES[folded] * up[: len(folded)])
    return mix((sums[last - 1] - sums[first - 1]) * down[first] + (last - first).astype(np.uint64))


def word_hashes(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of each word in order, and the first word of each text (one more at the end)."""
    data, starts = joined_bytes(texts)
    folded = WORD_BYTES[data]
    first, last, bounds = word_spans(folded, starts)
    return span_hashes(folded, first, last), bounds


def shingle_hashes(words: np.ndarray, bounds: np.ndarray, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of `size` words within a text, and the first of each text (one more at the end).

    A text of fewer words, but not none, has one shingle of all its words.
    """
    counts = np.diff(bounds)
    left = np.repeat(bounds[1:], counts) - np.arange(len(words))
    whole = left >= size
    whole[bounds[:-1][counts > 0]] = True
    at = np.flatnonzero(whole)
    total = np.zeros(len(at), np.uint64)
    padded = np.append(words, np.zeros(size, np.uint64))
    for k in range(size):
        total = total * _ODD + np.where(left[at] > k, padded[at + k], np.uint64(0))
    return mix(total), np.searchsorted(at, bounds)


def ngram_buckets(folded: np.ndarray, sizes: tuple[int, ...], bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram size: positions where one starts, and its bucket of 2**bits.

    An n-gram lies within a word or reaches one byte over its start or end.
    """
    codes = folded.astype(np.uint32)
    hashes, valid = codes.copy(), np.ones(len(codes), bool)
    for n in range(2, max(sizes) + 1):
        if len(codes) < n:
            return
        hashes = hashes[:-1] * np.uint32(0x01000193) + codes[n - 1 :]
        valid = valid[:-1] & (codes[n - 2 : -1] != 0) if n > 2 else valid[:-1]
        if n in sizes:
            at = np.flatnonzero(valid & ((hashes != 0) if n == 2 else True))
            yield at, ((hashes[at] * np.uint32(0x9E3779B1) + np.uint32(n)) >> np.uint32(32 - bits)).astype(np.int64)
