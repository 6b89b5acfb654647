"""Removal of passages that repeat across documents, found by level-wise doubling.

The rule: a window is `window` consecutive words; every word covered by a window that also
starts in a document with a smaller id is removed. Windows are judged on the input.

Windows grow by doubling, and only what repeats at one length is looked at in twice that length:

* Seeds are the shortest windows, at most 25 words long. Equal longer windows hold equal seeds, so
  it is enough to keep the smallest seed of each stretch (winnowing): about one in thirteen words.
* Where a seed occurs in two documents, all windows of twice its length around it are compared.
* From then on a window of the next length is compared only if the two windows at its ends both
  repeat. The search ends at the full length, or as soon as nothing repeats.

Whole copies of an earlier document share every window with it, so they are settled by comparing
digests of their words and never enter the search.

Null and empty texts have no words and keep none. Texts shorter than a window stay whole. Columns
other than the id and the text are ignored. Ids must be unique and not null.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.hashing import text_slices, words_of
from ledgerlake.llm.tables import Scratch, small

SEED_WORDS = 25


def levels(window: int) -> list[int]:
    """Window lengths from the seeds up to `window`, each at most twice the one before."""
    lengths = [window, window // 2]
    while lengths[-1] > SEED_WORDS:
        lengths.append(lengths[-1] // 2)
    return lengths[::-1]


def smallest_of_each_stretch(values: np.ndarray, stretch: int) -> np.ndarray:
    """Positions of the first smallest value of every `stretch` consecutive values."""
    if len(values) < stretch:
        return np.zeros(0, np.int64)
    views = np.lib.stride_tricks.sliding_window_view(values, stretch)
    return np.unique(views.argmin(axis=1) + np.arange(len(views)))


def _lists(values: list[np.ndarray], kind: pa.DataType) -> pa.Array:
    offsets = np.cumsum([0, *map(len, values)], dtype=np.int32)
    flat = np.concatenate(values) if values else np.zeros(0)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat, kind))


def _digest(words: list[bytes]) -> str:
    return hashlib.sha256(b" ".join(words)).hexdigest()


def _seeds(first: int, second: int):
    """Each text's word count, digest of its words, and winnowed seed hashes."""

    def seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in text_slices(batch, "text"):
                words = words_of(texts)
                hashes = words.windows(first).view(np.int64)
                counts = np.diff(words.offsets)
                kept = []
                for start, n in zip(words.offsets[:-1].tolist(), counts.tolist()):
                    own = hashes[start : max(start, start + n - first + 1)]
                    kept.append(np.unique(own[smallest_of_each_stretch(own, second - first + 1)]))
                yield pa.RecordBatch.from_arrays(
                    [
                        rows.column("id"),
                        pa.array(counts, pa.int64()),
                        pa.array([_digest(t.split()) for t in texts.to_pylist()]),
                        _lists(kept, pa.int64()),
                    ],
                    names=["id", "n_words", "digest", "seeds"],
                )

    return seeds


def _windows(length: int, shorter: int, seeded: bool):
    """Hashes and starts of the windows that may repeat, given what repeats at `shorter` words.

    `found` holds hashes of seeds if `seeded`, else starts of repeated shorter windows.
    """

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in text_slices(batch, "text"):
                words = words_of(texts)
                hashes = words.windows(length).view(np.int64)
                seeds = words.windows(shorter).view(np.int64) if seeded else None
                all_starts, all_hashes = [], []
                found = rows.column("found")
                for k, (at, end) in enumerate(zip(words.offsets[:-1].tolist(), words.offsets[1:].tolist())):
                    n = max(0, end - at - length + 1)
                    marks = found[k].values.to_numpy(zero_copy_only=False)
                    repeats = np.zeros(max(0, end - at - shorter + 1), np.int64)
                    if seeded:
                        repeats[np.isin(seeds[at : at + len(repeats)], marks)] = 1
                        sums = np.concatenate([[0], np.cumsum(repeats)])
                        span = length - shorter + 1
                        starts = np.flatnonzero(sums[span : span + n] > sums[:n])
                    else:
                        repeats[marks] = 1
                        starts = np.flatnonzero(repeats[:n] & repeats[length - shorter :][:n])
                    all_starts.append(starts)
                    all_hashes.append(hashes[at + starts])
                yield pa.RecordBatch.from_arrays(
                    [rows.column("id"), _lists(all_hashes, pa.int64()), _lists(all_starts, pa.int32())],
                    names=["id", "hashes", "starts"],
                )

    return windows


def _remove(length: int):
    """What is left of each text without the words that the windows at `found` cover."""

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in text_slices(batch, "text"):
                kept_texts, removed = [], []
                for text, found in zip(texts.to_pylist(), rows.column("found")):
                    words = text.split()
                    edges = np.zeros(len(words) + 1, np.int64)
                    starts = found.values.to_numpy(zero_copy_only=False)
                    np.add.at(edges, starts, 1)
                    np.add.at(edges, starts + length, -1)
                    covered = np.cumsum(edges[:-1]) > 0
                    kept_texts.append(b" ".join([w for w, c in zip(words, covered.tolist()) if not c]))
                    removed.append(int(covered.sum()))
                yield pa.RecordBatch.from_arrays(
                    [
                        rows.column("id"),
                        pa.array(removed, pa.int64()),
                        pa.array(kept_texts, pa.binary()).cast(pa.string()),
                    ],
                    names=["id", "n_removed", "kept_text"],
                )

    return remove


def _in_two_documents(keys: DataFrame, key: str) -> DataFrame:
    """Keys held by more than one document, with the smallest id that holds each."""
    ids = keys.groupBy(key).agg(F.min("id").alias("first"), F.max("id").alias("last"))
    return ids.where("first < last").select(key, "first")


class PassageRemoval:
    """Result of a removal run.

    `documents`: (id, n_words, n_removed, digest), the digest being the SHA-256 of the kept words
    joined by one space. `shortened`: (id, n_removed, kept_text) of documents that lost some but
    not all words to other texts. All words of a copy go; its kept text is empty.
    """

    def __init__(self, documents: DataFrame, shortened: DataFrame):
        self.documents, self.shortened = documents, shortened


def remove_repeated_passages(docs: DataFrame, id_column: str, text_column: str, window: int = 50) -> PassageRemoval:
    """Remove the words of `docs` covered by windows that also start in a smaller document."""
    if window < 2:
        raise ValueError("a window has at least two words")
    scratch = Scratch(docs.sparkSession, "repeated-passages")
    lengths = levels(window)
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    schema = "id long, n_words long, digest string, seeds array<long>"
    scanned = scratch.keep(texts.mapInArrow(_seeds(lengths[0], lengths[1]), schema), "seeds")

    long_enough = scanned.where(F.col("n_words") >= window)
    copies = _in_two_documents(long_enough, "digest")
    copies = scratch.keep(
        long_enough.join(copies, "digest").where("id > first").select("id"), "copies"
    )
    seeds = long_enough.join(copies, "id", "left_anti").select("id", F.explode("seeds").alias("seed"))
    found = seeds.join(_in_two_documents(seeds, "seed"), "seed").groupBy("id").agg(F.collect_list("seed").alias("found"))
    found = scratch.keep(found, "found-0")

    for level, length in enumerate(lengths[1:], 1):
        ids = small(found.select("id"))
        candidates = texts.join(ids, "id", "left_semi").join(found, "id")
        step = _windows(length, lengths[level - 1], seeded=level == 1)
        hashed = scratch.keep(
            candidates.mapInArrow(step, "id long, hashes array<long>, starts array<int>"), f"windows-{level}"
        )
        windows = hashed.select("id", F.inline(F.arrays_zip("hashes", "starts")))
        repeated = windows.join(_in_two_documents(windows, "hashes"), "hashes")
        if length == window:
            repeated = repeated.where("id > first")
        found = scratch.keep(
            repeated.groupBy("id").agg(F.collect_list("starts").alias("found")), f"found-{level}"
        )
        if found.isEmpty():
            break

    ids = small(found.select("id"))
    shortened = texts.join(ids, "id", "left_semi").join(found, "id")
    shortened = scratch.keep(
        shortened.mapInArrow(_remove(window), "id long, n_removed long, kept_text string"), "shortened"
    )
    outcome = shortened.select("id", "n_removed", F.sha2("kept_text", 256).alias("kept_digest")).unionByName(
        copies.select("id", F.lit(None).cast("long").alias("n_removed"), F.sha2(F.lit(""), 256).alias("kept_digest"))
    )
    documents = scanned.join(outcome, "id", "left").select(
        "id",
        "n_words",
        F.when(F.col("kept_digest").isNull(), 0).otherwise(F.coalesce("n_removed", "n_words")).alias("n_removed"),
        F.coalesce("kept_digest", "digest").alias("digest"),
    )
    return PassageRemoval(documents, shortened)
