"""Conversations as token ids with a loss mask, for fine-tuning on the assistant's texts.

A turn is laid out as `<|im_start|>role`, a line feed, its text, `<|im_end|>` and a line feed.
The segments are encoded one by one and the two control marks are spliced in as reserved ids, so
no text can produce a control id. The mask has 1 on the tokens of assistant texts, and comes from
prefix sums over the segment lengths.

Content that spells a control mark is escaped as well, so that the formatted text can be read
back: `<|` becomes `<\\|`, and `<\\|` one more backslash, and so on. Line feeds in roles are escaped.

Null roles and texts are empty. Turns are ordered by turn number, nulls first; turns that share a
number by their tokens. Repeated rows are repeated turns. Other columns are ignored.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
VOCABULARY = "byte_bpe_50k.tiktoken"
# How the vocabulary's texts are cut before byte pairs are merged.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
TURNS = "conv_id long, turn long, input_ids array<int>, loss_mask array<tinyint>"


def escape(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def escape_role(role: str) -> str:
    return escape(role.replace("%", "%25").replace("\n", "%0A"))


def unescape_role(role: str) -> str:
    return unescape(role).replace("%0A", "\n").replace("%25", "%")


class ChatTokenizer:
    """Byte-level BPE over the vocabulary given as rank file content, with two reserved ids."""

    def __init__(self, ranks: bytes):
        import tiktoken

        table = {base64.b64decode(word): int(rank) for word, rank in map(bytes.split, ranks.splitlines())}
        self.bpe = tiktoken.Encoding("chat", pat_str=SPLIT_PATTERN, mergeable_ranks=table, special_tokens={})
        self.start = max(table.values()) + 1
        self.end = self.start + 1
        self.line_feed = self.bpe.encode_ordinary("\n")

    def turn(self, role: str, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Ids and loss mask of one turn."""
        segments = [
            [self.start],
            self.bpe.encode_ordinary(escape_role(role)),
            self.line_feed,
            self.bpe.encode_ordinary(escape(text)),
            [self.end],
            self.line_feed,
        ]
        ends = np.cumsum([len(s) for s in segments])
        edges = np.zeros(ends[-1] + 1, np.int8)
        if role == "assistant":
            edges[ends[2]] += 1
            edges[ends[3]] -= 1
        return np.concatenate(segments).astype(np.int32), np.cumsum(edges[:-1], dtype=np.int8)

    def read(self, ids: np.ndarray, mask: np.ndarray) -> tuple[str, str, str, str]:
        """Role, text, text under the mask, and the whole formatted text of one turn's ids."""
        stop = int(np.flatnonzero(ids == self.end)[0])
        inner = self.bpe.decode(ids[1:stop].tolist())
        role, _, text = inner.partition("\n")
        learned = unescape(self.bpe.decode(ids[mask.astype(bool)].tolist()))
        formatted = START + inner + END + self.bpe.decode(ids[stop + 1 :].tolist())
        return unescape_role(role), unescape(text), learned, formatted


def read_vocabulary(folder: str | None = None) -> bytes:
    """The rank file in `folder`, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as file:
        return file.read()


def _encode(ranks: bytes):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = ChatTokenizer(ranks)
        for batch in batches:
            for at in range(0, len(batch), 1000):
                rows = batch.slice(at, 1000)
                texts = zip(rows.column("role").to_pylist(), rows.column("text").to_pylist())
                turns = [tokenizer.turn(role or "", text or "") for role, text in texts]
                offsets = pa.array(np.cumsum([0, *(len(ids) for ids, _ in turns)], dtype=np.int32))
                yield pa.RecordBatch.from_arrays(
                    [
                        rows.column("conv_id"),
                        rows.column("turn"),
                        pa.ListArray.from_arrays(offsets, pa.array(np.concatenate([ids for ids, _ in turns]))),
                        pa.ListArray.from_arrays(offsets, pa.array(np.concatenate([mask for _, mask in turns]))),
                    ],
                    names=["conv_id", "turn", "input_ids", "loss_mask"],
                )

    return encode


def format_conversations(turns: DataFrame, ranks: bytes) -> DataFrame:
    """One row per turn: its ids, loss mask, and `first_token`, its place in the conversation.

    `turns` has conv_id, turn, role and text. The result is partitioned by conversation and
    sorted, so a conversation of any length can be packed or read as a stream.
    """
    columns = [F.col("conv_id").cast("long"), F.col("turn").cast("long"), "role", "text"]
    encoded = turns.select(*columns).mapInArrow(_encode(ranks), TURNS)
    order = ["turn", "input_ids"]
    before = Window.partitionBy("conv_id").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        encoded.repartition("conv_id")
        .sortWithinPartitions("conv_id", *order)
        .withColumn("first_token", F.coalesce(F.sum(F.size("input_ids").cast("long")).over(before), F.lit(0)))
    )


DIGESTS = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
    "formatted_chars long, n_tokens long"
)


def _digest(ranks: bytes):
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = ChatTokenizer(ranks)
        names = [part.split()[0] for part in DIGESTS.split(", ")]
        kinds = [pa.string() if "sha256" in name else pa.int64() for name in names]

        def rows(done: list[tuple]) -> pa.RecordBatch:
            columns = zip(*done) if done else [[] for _ in names]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)

        current = None
        for batch in batches:
            done = []
            for conv, ids, mask in zip(*(batch.column(c) for c in ("conv_id", "input_ids", "loss_mask"))):
                if current is None or current[0] != conv.as_py():
                    if current:
                        done.append((*current[:2], current[2].hexdigest(), current[3], current[4].hexdigest(), *current[5:]))
                    current = [conv.as_py(), 0, hashlib.sha256(), 0, hashlib.sha256(), 0, 0]
                ids = ids.values.to_numpy()
                role, text, learned, formatted = tokenizer.read(ids, mask.values.to_numpy())
                current[1] += 1
                current[2].update(f"{role}\n{text}\n".encode())
                current[3] += len(learned)
                current[4].update(learned.encode())
                current[5] += len(formatted)
                current[6] += len(ids)
            yield rows(done)
        if current:
            yield rows([(*current[:2], current[2].hexdigest(), current[3], current[4].hexdigest(), *current[5:])])

    return digest


def conversation_digests(formatted: DataFrame, ranks: bytes) -> DataFrame:
    """One row per conversation, read back from the ids and masks of `format_conversations`.

    Digests cover role and text of all turns, and all text under the loss mask. Turns are read as
    a stream, so only one of them is held at a time.
    """
    return formatted.select("conv_id", "input_ids", "loss_mask").mapInArrow(_digest(ranks), DIGESTS)
