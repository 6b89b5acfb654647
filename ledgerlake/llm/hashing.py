"""Vectorised hashing of words and word windows over Arrow batches of texts.

Words are runs of bytes other than space, tab, line feed, vertical tab, form feed and carriage
return. All hashes are 64 bits wide and depend only on the bytes hashed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 19
WHITE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
# Kinds of bytes; a word is a run of one kind, and kind 0 separates.
SOLID = (~WHITE).astype(np.int8)
_LETTER = np.array([chr(b).isalpha() or b > 127 for b in range(256)])
LETTERS_AND_SIGNS = np.where(WHITE, 0, np.where(_LETTER, 1, 2)).astype(np.int8)
_RANDOM = np.random.default_rng(20240229)
BYTE_VALUES = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
LETTER_STEP, WORD_STEP = 0x9E3779B97F4A7C15, 0xD1342543DE82EF95


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def text_slices(
    batch: pa.RecordBatch, column: str, size: int = SLICE_BYTES
) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Consecutive rows of a batch with up to `size` bytes of text each, or one longer text.

    The texts come as binary; null texts are empty.
    """
    texts = batch.column(column).cast(pa.large_binary()).fill_null(b"")
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    at = 0
    while at < len(texts):
        stop = max(at + 1, int(np.searchsorted(ends, ends[at] + size, "right")) - 1)
        yield batch.slice(at, stop - at), texts.slice(at, stop - at)
        at = stop


@dataclass
class Words:
    """Words of several texts: their hashes, and where each text's words begin and end."""

    hashes: np.ndarray
    offsets: np.ndarray

    def windows(self, length: int) -> np.ndarray:
        """Hash of the `length` words from each word on (meaningless where too few follow)."""
        n = len(self.hashes)
        if n < length:
            return np.zeros(0, np.uint64)
        inverse = pow(WORD_STEP, -1, 2**64)
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(self.hashes * powers(WORD_STEP, n), out=sums[1:])
        return mix((sums[length:] - sums[:-length]) * powers(inverse, n - length + 1))


def words_of(texts: pa.Array, lower: bool = False, kinds: np.ndarray = SOLID) -> Words:
    """The words of binary texts; `lower` folds A to Z first, `kinds` says what a word is."""
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    n = int(ends[-1] - ends[0])
    if not n:
        return Words(np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64))
    data = np.frombuffer(texts.buffers()[2], np.uint8)[ends[0] : ends[-1]]
    ends = ends - ends[0]
    kind = kinds[data]
    solid = kind > 0
    first = solid.copy()
    first[1:] &= kind[1:] != kind[:-1]
    edges = ends[:-1][ends[:-1] < n]
    first[edges] = solid[edges]
    starts = np.flatnonzero(first)
    if not len(starts):
        return Words(np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64))
    # White space adds nothing to the sum of its word, so sums may run on to the next word.
    at = np.arange(n)
    at[starts[0] :] -= np.repeat(starts, np.diff(starts, append=n))
    values = BYTE_VALUES[LOWER[data] if lower else data] * solid
    values *= powers(LETTER_STEP, int(at.max()) + 1)[at]
    return Words(mix(np.add.reduceat(values, starts)), np.searchsorted(starts, ends))
