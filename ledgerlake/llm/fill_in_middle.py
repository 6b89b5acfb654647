"""Rewrites texts so that a model learns to fill in a missing middle.

A text is a row of units: a run of ASCII letters, or any other single character. Two cuts between
units, drawn from the document's id, part it into prefix, middle and suffix. The prefix may come
first (`psm`) or the suffix (`spm`); the middle always comes last, and marks say where each begins.

The cuts are found on a wavelet matrix over the classes of the text's bytes. The ranks of the two
classes that begin a unit add up to the number of units before a place, and bisection on that sum
finds the place of a cut; the rank of the continuation bytes turns bytes into characters.

A text stays as it is (`plain`) if it is empty or null, if it contains one of the marks, or by a
draw. Every row gives one row, repeated ones too; a null id draws like an empty one. Columns other
than the id and the text are ignored.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.hashing import text_slices

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
# Classes of bytes in UTF-8.
CONTINUES, OTHER, FIRST_LETTER, NEXT_LETTER = range(4)
BEGINS_UNIT = (OTHER, FIRST_LETTER)


class WaveletMatrix:
    """Small whole numbers in a row, which tells how often a number occurs before any place."""

    def __init__(self, numbers: np.ndarray, bits: int):
        self.levels = []
        for level in reversed(range(bits)):
            ones = (numbers >> level & 1).astype(bool)
            packed = np.zeros(len(numbers) // 64 + 1, np.uint64)
            octets = np.packbits(ones, bitorder="little")
            packed.view(np.uint8)[: len(octets)] = octets
            before = np.concatenate([[0], np.cumsum(np.bitwise_count(packed), dtype=np.int64)])
            self.levels.append((level, packed, before, len(numbers) - int(before[-1])))
            numbers = np.concatenate([numbers[~ones], numbers[ones]])

    def rank(self, number: int, places: np.ndarray) -> np.ndarray:
        """How many of the first `places` entries equal `number`, for each place."""
        low, high = np.zeros_like(places), places
        for level, packed, before, zeros in self.levels:
            ones_low, ones_high = self._ones(packed, before, low), self._ones(packed, before, high)
            if number >> level & 1:
                low, high = zeros + ones_low, zeros + ones_high
            else:
                low, high = low - ones_low, high - ones_high
        return high - low

    @staticmethod
    def _ones(packed: np.ndarray, before: np.ndarray, places: np.ndarray) -> np.ndarray:
        below = (np.uint64(1) << (places & 63).astype(np.uint64)) - np.uint64(1)
        return before[places >> 6] + np.bitwise_count(packed[places >> 6] & below)


def byte_classes(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The class of every byte; letters at `starts` begin a run."""
    letter = ((data | 32) >= 97) & ((data | 32) <= 122)
    joined = letter.copy()
    joined[1:] &= letter[:-1]
    joined[:1] = False
    joined[starts] = False
    classes = np.where(letter, np.where(joined, NEXT_LETTER, FIRST_LETTER), OTHER).astype(np.uint8)
    classes[(data & 0xC0) == 0x80] = CONTINUES
    return classes


class UnitIndex:
    """Units and characters of several texts that lie one after the other in `data`."""

    def __init__(self, data: np.ndarray, ends: np.ndarray):
        self.starts, self.stops = ends[:-1], ends[1:]
        self.matrix = WaveletMatrix(byte_classes(data, self.starts[self.starts < len(data)]), bits=2)
        self.first_unit = self.units_before(self.starts)
        self.n_units = self.units_before(self.stops) - self.first_unit

    def units_before(self, places: np.ndarray) -> np.ndarray:
        return sum(self.matrix.rank(c, places) for c in BEGINS_UNIT)

    def characters(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        return (stop - start) - (self.matrix.rank(CONTINUES, stop) - self.matrix.rank(CONTINUES, start))

    def after_units(self, counts: np.ndarray) -> np.ndarray:
        """Where the first `counts` units of each text end: the last place with no more units before it."""
        low, high = self.starts.copy(), self.stops.copy()
        while (low < high).any():
            middle = (low + high + 1) // 2
            enough = self.units_before(middle) - self.first_unit <= counts
            low, high = np.where(enough, middle, low), np.where(enough, high, middle - 1)
        return low


def _draws(seed: int, ids: list[int | None]) -> np.ndarray:
    """Four numbers of 32 bits for each id."""
    digests = (hashlib.sha256(f"{seed}:{'' if i is None else i}".encode()).digest() for i in ids)
    return np.array([struct.unpack(">4I", d[:16]) for d in digests], np.int64).reshape(-1, 4)


def _transform(seed: int, plain_percent: int, spm_percent: int):
    marks = [mark.encode() for mark in (PREFIX, SUFFIX, MIDDLE)]

    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in text_slices(batch, "text"):
                ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
                data = (texts.buffers()[2] or pa.py_buffer(b""))[int(ends[0]) : int(ends[-1])].to_pybytes()
                ends = ends - ends[0]
                index = UnitIndex(np.frombuffer(data, np.uint8), ends)
                draws = _draws(seed, rows.column("id").to_pylist())
                cuts = np.sort(draws[:, :2] % (index.n_units + 1)[:, None], axis=1)
                first, second = index.after_units(cuts[:, 0]), index.after_units(cuts[:, 1])
                plain = (index.n_units == 0) | (draws[:, 2] % 100 >= 100 - plain_percent)
                for mark in marks:
                    plain |= pc.match_substring(texts, mark).to_numpy(zero_copy_only=False)
                form = np.where(plain, "plain", np.where(draws[:, 3] % 100 < spm_percent, "spm", "psm"))
                out = []
                for kind, a, b, c, d in zip(form, ends[:-1].tolist(), first.tolist(), second.tolist(), ends[1:].tolist()):
                    prefix, suffix = marks[0] + data[a:b], marks[1] + data[c:d]
                    if kind == "plain":
                        out.append(data[a:d])
                    else:
                        head = (prefix, suffix) if kind == "psm" else (suffix, prefix)
                        out.append(b"".join((*head, marks[2], data[b:c])))
                yield pa.RecordBatch.from_arrays(
                    [
                        rows.column("id"),
                        pa.array(index.n_units, pa.int64()),
                        pa.array(form, pa.string()),
                        pa.array(index.characters(index.starts, first), pa.int64(), mask=plain),
                        pa.array(index.characters(first, second), pa.int64(), mask=plain),
                        pa.array(out, pa.binary()).cast(pa.string()),
                    ],
                    names=["id", "n_units", "form", "prefix_chars", "middle_chars", "text"],
                )

    return transform


def fill_in_middle(
    docs: DataFrame, id_column: str, text_column: str, seed: int = 1, plain_percent: int = 10, spm_percent: int = 20
) -> DataFrame:
    """(id, n_units, form, prefix_chars, middle_chars, text): every document in its new form.

    `plain_percent` of the texts stay as they are; of the others, `spm_percent` have the suffix first.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    schema = "id long, n_units long, form string, prefix_chars long, middle_chars long, text string"
    return texts.mapInArrow(_transform(seed, plain_percent, spm_percent), schema)


def original_text(text: Column, form: Column) -> Column:
    """The text that `fill_in_middle` was given, from its output and form alone."""
    parts = F.split(text, "|".join((PREFIX, SUFFIX, MIDDLE)))
    return (
        F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
        .when(form == "spm", F.concat(parts[2], parts[3], parts[1]))
        .otherwise(text)
    )
