"""Packs examples of unlike length into training sequences of one length.

A sequence has three limits: tokens, segments (pieces of examples) and tokens that bear loss. It is
filled by vector bin packing: of the examples that still fit, the next one is that whose sizes have
the greatest dot product with what is left of the limits, so an example that needs much of what the
sequence has most of goes first. An example too long for any sequence fills one and leaves the rest for
others. When no example fits, one is cut to fill the gap.

A sequence of the full length or of a power of two needs no padding. Where the limits or the end of
the input leave another length, the sequence is cut back to a power of two and the rest is packed on.

Each task packs its own partition in one pass and without a shuffle, with a bounded number of
examples waiting. Examples without tokens give no piece. Null texts count as empty, repeated rows are
packed each, and columns other than those named are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.hashing import text_slices
from ledgerlake.llm.shared_word_table import SharedWordTable

# Examples from which each sequence can choose, and how many more are taken in at a time.
CHOICE = 1024
# Text that shares a table of distinct words.
TABLE_BYTES = 16 << 20
PIECES = (
    "id long, start long, length long, loss_tokens long, example_tokens long, sequence_id long, "
    "offset long, ids binary"
)


@dataclass(frozen=True)
class Limits:
    """What one sequence may hold."""

    tokens: int = 4096
    segments: int = 512
    loss_tokens: int = 4096

    def __post_init__(self):
        if min(self.tokens, self.segments, self.loss_tokens) < 1:
            raise ValueError("a sequence must have room for one token")


@dataclass
class Example:
    """Token ids, and the number of loss-bearing ones before each place (None: all bear loss)."""

    id: int | None
    ids: np.ndarray
    loss_before: np.ndarray | None = None

    def loss(self, start: int, stop: int) -> int:
        return stop - start if self.loss_before is None else int(self.loss_before[stop] - self.loss_before[start])

    def fitting(self, start: int, tokens: int, loss_tokens: int) -> int:
        """How many tokens from `start` on stay within both numbers."""
        if self.loss_before is None:
            return min(len(self.ids) - start, tokens, loss_tokens)
        last = int(np.searchsorted(self.loss_before, self.loss_before[start] + loss_tokens, "right")) - 1
        return min(last - start, tokens)


class Packer:
    """Turns examples into sequences, each a list of (example, start, stop)."""

    def __init__(self, limits: Limits):
        self.limits = limits
        self.examples: list[Example] = []
        # For each waiting example: its first token that is not yet packed, and what is left of it.
        self.start = self.tokens = self.loss = np.zeros(0, np.int64)

    def add(self, examples: list[Example]) -> None:
        examples = [e for e in examples if len(e.ids)]
        sizes = np.array([len(e.ids) for e in examples], np.int64)
        losses = np.array([e.loss(0, len(e.ids)) for e in examples], np.int64)
        left = np.flatnonzero(self.tokens)
        self.examples = [self.examples[i] for i in left] + examples
        self.start = np.append(self.start[left], np.zeros_like(sizes))
        self.tokens = np.append(self.tokens[left], sizes)
        self.loss = np.append(self.loss[left], losses)

    def sequences(self, waiting: int = 0) -> Iterator[list[tuple[Example, int, int]]]:
        """Sequences until at most `waiting` examples are left."""
        while np.count_nonzero(self.tokens) > waiting:
            yield self._fill()

    def _fill(self) -> list[tuple[Example, int, int]]:
        limits, taken = self.limits, []
        tokens, loss = limits.tokens, limits.loss_tokens
        while tokens and len(taken) < limits.segments:
            # One segment counts alike for every example, so it does not change their order.
            product = self.tokens * (tokens / limits.tokens**2) + self.loss * (loss / limits.loss_tokens**2)
            fits = (self.tokens > 0) & (self.tokens <= tokens) & (self.loss <= loss)
            if taken and fits.any():
                i = int(np.argmax(np.where(fits, product, -1.0)))
                length = int(self.tokens[i])
            else:
                i = int(np.argmax(np.where(self.tokens > 0, product, -1.0)))
                length = self.examples[i].fitting(int(self.start[i]), tokens, loss) if self.tokens[i] else 0
                if not length:
                    break
            tokens, loss = tokens - length, loss - self._move(i, length)
            taken.append((i, length))
        return self._cut_back(taken, limits.tokens - tokens)

    def _move(self, i: int, length: int) -> int:
        """Take `length` tokens of example i, or give them back if negative; returns their loss."""
        start = int(self.start[i])
        loss = self.examples[i].loss(start, start + length)
        self.start[i] += length
        self.tokens[i] -= length
        self.loss[i] -= loss
        return loss

    def _cut_back(self, taken: list[tuple[int, int]], total: int) -> list[tuple[Example, int, int]]:
        surplus = 0 if total == self.limits.tokens else total - (1 << (total.bit_length() - 1))
        while surplus:
            i, length = taken.pop()
            back = min(length, surplus)
            self._move(i, -back)
            surplus -= back
            if back < length:
                taken.append((i, length - back))
        return [(self.examples[i], int(self.start[i]) - length, int(self.start[i])) for i, length in taken]


class _Rows:
    """Sequences of one task as rows of pieces."""

    def __init__(self, limits: Limits):
        self.packer = Packer(limits)
        # Sequence ids of different tasks never meet.
        self.next_id = TaskContext.get().partitionId() << 40

    def pack(self, examples: list[Example]) -> Iterator[pa.RecordBatch]:
        for k in range(0, len(examples), CHOICE):
            self.packer.add(examples[k : k + CHOICE])
            yield from self._batch(CHOICE)

    def finish(self) -> Iterator[pa.RecordBatch]:
        yield from self._batch(0)

    def _batch(self, waiting: int) -> Iterator[pa.RecordBatch]:
        rows = []
        for sequence in self.packer.sequences(waiting):
            offset = 0
            for example, start, stop in sequence:
                ids, loss = example.ids[start:stop].astype("<u4").tobytes(), example.loss(start, stop)
                rows.append((example.id, start, stop - start, loss, len(example.ids), self.next_id, offset, ids))
                offset += stop - start
            self.next_id += 1
        if rows:
            *numbers, ids = zip(*rows)
            names = [field.split()[0] for field in PIECES.split(", ")]
            columns = [pa.array(column, pa.int64()) for column in numbers]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(ids, pa.binary())], names=names)


def _pack_texts(vocabulary: str, end_id: int, limits: Limits):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, rows = SharedWordTable(vocabulary), _Rows(limits)
        for batch in batches:
            for part, texts in text_slices(batch, "text", TABLE_BYTES):
                ids, offsets = table.encode(texts)
                spans = zip(part.column("id").to_pylist(), offsets[:-1].tolist(), offsets[1:].tolist())
                yield from rows.pack([Example(i, np.append(ids[a:b], np.uint32(end_id))) for i, a, b in spans])
        yield from rows.finish()

    return pack


def _pack_examples(limits: Limits):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = _Rows(limits)
        for batch in batches:
            for at in range(0, len(batch), CHOICE):
                examples = []
                for row in batch.slice(at, CHOICE).to_pylist():
                    ids = np.array(row["ids"] or [], np.uint32)
                    mask = None if row["loss"] is None else np.array(row["loss"], bool)
                    if mask is not None and len(mask) != len(ids):
                        raise ValueError(f"example {row['id']} has {len(ids)} tokens but {len(mask)} loss marks")
                    before = None if mask is None else np.concatenate([[0], np.cumsum(mask)])
                    examples.append(Example(row["id"], ids, before))
                yield from rows.pack(examples)
        yield from rows.finish()

    return pack


def pack_documents(
    docs: DataFrame, id_column: str, text_column: str, vocabulary: str, end_id: int, limits: Limits = Limits()
) -> DataFrame:
    """The pieces of all documents, each encoded and closed by `end_id`; every token bears loss.

    A piece has its place in the document (`start`, `length`, of `example_tokens`) and in its sequence
    (`sequence_id`, `offset`), and its token ids as little-endian numbers of 32 bits.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    return texts.mapInArrow(_pack_texts(vocabulary, end_id, limits), PIECES)


def pack_examples(
    examples: DataFrame, id_column: str, ids_column: str, loss_column: str | None = None, limits: Limits = Limits()
) -> DataFrame:
    """The pieces of encoded examples, such as conversations with a loss mask; see `pack_documents`.

    `loss_column` holds a boolean per token; without it, or where it is null, every token bears loss.
    """
    loss = F.col(loss_column) if loss_column else F.lit(None)
    return examples.select(
        F.col(id_column).cast("long").alias("id"),
        F.col(ids_column).cast("array<int>").alias("ids"),
        loss.cast("array<boolean>").alias("loss"),
    ).mapInArrow(_pack_examples(limits), PIECES)
