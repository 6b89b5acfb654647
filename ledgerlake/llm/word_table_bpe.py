"""Byte-pair encoding and decoding of whole texts through a table of distinct words.

The vocabulary drops white space and never merges across it, so a text's ids are those of its
words in turn. Each stretch of texts (about 4 MB) is split into words, every distinct word is encoded once, and
the ids are joined back by the words' positions. Decoding joins ids with the table of pieces.

The table belongs to a stretch and not to the corpus: a corpus has more distinct words than fit a
broadcast, and joining every position with a stored table would shuffle many times the text.

Null and empty texts have no ids and decode to an empty text. Columns other than the id and the
text are ignored; repeated rows are encoded each.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.hashing import text_slices

VOCABULARY = "word_bpe_49k.json"
# Text that shares a table of distinct words.
TABLE_BYTES = 4 << 20
# Words handed to the tokenizer at once; what it returns for a word takes far more memory than the ids.
WORDS_A_CALL = 4096


def read_vocabulary(folder: str | None = None) -> str:
    """The tokenizer file in `folder`, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as file:
        return file.read()


class WordTableTokenizer:
    """Encodes and decodes batches of texts with a tokenizer given as file content."""

    def __init__(self, vocabulary: str):
        # Spark runs a task on every core already; more threads would only hold more memory.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        size = max(self.tokenizer.get_vocab(with_added_tokens=True).values()) + 1
        self.pieces = pa.array([self.tokenizer.id_to_token(i) for i in range(size)], pa.string())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and the offsets of each text."""
        split = pc.ascii_split_whitespace(texts.cast(pa.large_string()))
        words = split.flatten().dictionary_encode()
        flat, sizes = self._encode_words(words.dictionary)
        at = words.indices.to_numpy()
        lengths = sizes[at] if len(at) else np.zeros(0, np.int64)
        ends = np.concatenate([[0], np.cumsum(lengths)])
        starts = (np.cumsum(sizes) - sizes)[at] if len(at) else lengths
        ids = flat[np.arange(ends[-1]) + np.repeat(starts - ends[:-1], lengths)]
        counts = pc.list_value_length(split).to_numpy(zero_copy_only=False)
        return ids, ends[np.concatenate([[0], np.cumsum(counts)]).astype(np.int64)]

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in a row, and the number of ids of each."""
        ids, sizes = [np.zeros(0, np.uint32)], [np.zeros(0, np.int64)]
        for start in range(0, len(words), WORDS_A_CALL):
            part = words.slice(start, WORDS_A_CALL).to_pylist()
            table = [e.ids for e in self.tokenizer.encode_batch_fast(part, add_special_tokens=False)]
            ids.append(np.array([i for found in table for i in found], np.uint32))
            sizes.append(np.array([len(found) for found in table], np.int64))
        return np.concatenate(ids), np.concatenate(sizes)

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """The decoded texts: the pieces of their ids, joined by spaces."""
        pieces = self.pieces.take(pa.array(ids))
        return pc.binary_join(pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pieces), " ")


def _encode(vocabulary: str):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = WordTableTokenizer(vocabulary)
        for batch in batches:
            for rows, texts in text_slices(batch, "text", TABLE_BYTES):
                ids, offsets = tokenizer.encode(texts)
                lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids.astype(np.int32)))
                yield pa.RecordBatch.from_arrays([rows.column("id"), lists], names=["id", "ids"])

    return encode


def _round_trip(vocabulary: str):
    def round_trip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = WordTableTokenizer(vocabulary)
        for batch in batches:
            for rows, texts in text_slices(batch, "text", TABLE_BYTES):
                ids, offsets = tokenizer.encode(texts)
                lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids.astype(np.int32)))
                decoded = tokenizer.decode(ids, offsets).cast(pa.large_binary())
                digests = pa.array([hashlib.sha256(text.as_buffer()).hexdigest() for text in decoded], pa.string())
                yield pa.RecordBatch.from_arrays(
                    [rows.column("id"), lists, digests], names=["id", "ids", "decoded_sha256"]
                )

    return round_trip


def _decode(vocabulary: str):
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = WordTableTokenizer(vocabulary)
        for batch in batches:
            for at in range(0, len(batch), 100):
                rows = batch.slice(at, 100)
                lists = rows.column("ids")
                counts = pc.list_value_length(lists).to_numpy(zero_copy_only=False)
                texts = tokenizer.decode(lists.flatten().to_numpy(), np.concatenate([[0], np.cumsum(counts)]))
                yield pa.RecordBatch.from_arrays([rows.column("id"), texts], names=["id", "text"])

    return decode


def encode_texts(docs: DataFrame, id_column: str, text_column: str, vocabulary: str) -> DataFrame:
    """(id, ids): the token ids of each whole text, without special tokens added."""
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    return texts.mapInArrow(_encode(vocabulary), "id long, ids array<int>")


def encode_and_decode(docs: DataFrame, id_column: str, text_column: str, vocabulary: str) -> DataFrame:
    """(id, ids, decoded_sha256): the token ids of each text and the SHA-256 of the text they decode to."""
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    return texts.mapInArrow(_round_trip(vocabulary), "id long, ids array<int>, decoded_sha256 string")


def decode_texts(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """(id, text) of rows (id, ids), special tokens included."""
    return encoded.select("id", "ids").mapInArrow(_decode(vocabulary), "id long, text string")


def _digest(vocabulary: str):
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = WordTableTokenizer(vocabulary)
        for batch in batches:
            for rows, texts in text_slices(batch, "text", TABLE_BYTES):
                ids, offsets = tokenizer.encode(texts)
                ids = ids.astype("<u4")
                decoded = tokenizer.decode(ids, offsets).cast(pa.large_binary())
                spans = zip(offsets[:-1].tolist(), offsets[1:].tolist())
                yield pa.RecordBatch.from_arrays(
                    [
                        rows.column("id"),
                        pa.array(np.diff(offsets), pa.int64()),
                        pa.array([hashlib.sha256(ids[a:b]).hexdigest() for a, b in spans]),
                        pa.array([hashlib.sha256(text.as_buffer()).hexdigest() for text in decoded]),
                    ],
                    names=["id", "n_tokens", "ids_sha256", "decoded_sha256"],
                )

    return digest


def round_trip_digests(docs: DataFrame, id_column: str, text_column: str, vocabulary: str) -> DataFrame:
    """Token count and SHA-256 of the ids (little-endian, 32 bits each) and of the decoded text."""
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    schema = "id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return texts.mapInArrow(_digest(vocabulary), schema)
