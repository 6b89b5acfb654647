"""Near-duplicate documents by one-permutation MinHash.

A document's set holds its distinct five-word shingles. One hash per shingle fills all bins of a
signature: the range of the hash is cut into bins and each keeps its smallest hash; an empty bin
copies the first filled one of its own random order (optimal densification). Bands of bins form
bucket keys. Star-shaped candidate links join each bucket's members to a centre, in rounds, and are
confirmed on the full sets. Documents of wide buckets that stay unlike, such as letters from one
template, meet again by their rarest shingles, so that no pair of a bucket is left out.

Documents with equal sets (copies, also with other case or spacing) are one vertex throughout.
Documents without words have an empty set and are linked with nothing; a null text is empty.
Columns other than the id and the text are ignored. Ids must be unique and not null.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.components import group_by_stars, rarest
from ledgerlake.llm.hashing import Words, mix, text_slices, words_of
from ledgerlake.llm.tables import Scratch, small

SHINGLE_WORDS = 5
# Sets at similarity 0.85 meet in some band almost surely, 0.8 in all but 1 of 1,500, 0.5 in 1 of 7.
BANDS, ROWS = 40, 8
BINS = BANDS * ROWS
# Row j: the order in which bin j looks for a filled bin, starting with itself.
_RANDOM = np.random.default_rng(7)
PROBES = np.array([[j, *(k for k in _RANDOM.permutation(BINS) if k != j)] for j in range(BINS)])


def shingle_sets(words: Words, size: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; shorter texts are one shingle."""
    shingles = words.windows(size)
    for start, stop in zip(words.offsets[:-1].tolist(), words.offsets[1:].tolist()):
        n = stop - start
        if n >= size:
            yield np.unique(shingles[start : stop - size + 1])
        elif n:
            yield Words(words.hashes[start:stop], np.array([0, n])).windows(n)
        else:
            yield np.zeros(0, np.uint64)


def signature(shingles: np.ndarray) -> np.ndarray:
    """One minimum per bin of a sorted, non-empty set, empty bins filled by densification."""
    bins = ((shingles >> np.uint64(32)) * np.uint64(BINS) >> np.uint64(32)).astype(np.int64)
    filled, first = np.unique(bins, return_index=True)
    minima = np.zeros(BINS, np.uint64)
    minima[filled] = shingles[first]
    if len(filled) == BINS:
        return minima
    present = np.zeros(BINS, bool)
    present[filled] = True
    return minima[PROBES[np.arange(BINS), present[PROBES].argmax(axis=1)]]


def bucket_keys(minima: np.ndarray) -> np.ndarray:
    """One key per band; equal bins in one band of two signatures give an equal key."""
    keys = np.arange(1, BANDS + 1, dtype=np.uint64)
    for row in minima.reshape(BANDS, ROWS).T:
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + row)
    return keys.view(np.int64)


SKETCH = "id long, n_shingles long, set_hi long, set_lo long, buckets array<long>"


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, texts in text_slices(batch, "text"):
            sizes, keys, buckets = [], [], []
            for shingles in shingle_sets(words_of(texts, lower=True)):
                sizes.append(len(shingles))
                twice = mix(shingles ^ np.uint64(0x5851F42D4C957F2D))
                keys.append((int(shingles.sum().view(np.int64)), int(twice.sum().view(np.int64))))
                buckets.append(bucket_keys(signature(shingles)) if len(shingles) else np.zeros(0, np.int64))
            offsets = np.cumsum([0, *map(len, buckets)], dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    rows.column("id"),
                    pa.array(sizes, pa.int64()),
                    pa.array([k[0] for k in keys], pa.int64()),
                    pa.array([k[1] for k in keys], pa.int64()),
                    pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(buckets))),
                ],
                names=["id", "n_shingles", "set_hi", "set_lo", "buckets"],
            )


def _confirm(percent: int):
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, left in text_slices(batch, "text_a"):
                right = rows.column("text_b").cast(pa.large_binary()).fill_null(b"")
                pairs = zip(shingle_sets(words_of(left, lower=True)), shingle_sets(words_of(right, lower=True)))
                linked = []
                for a, b in pairs:
                    common = len(np.intersect1d(a, b, assume_unique=True))
                    linked.append(100 * common >= percent * (len(a) + len(b) - common))
                yield rows.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    return confirm


def _shingle_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, texts in text_slices(batch, "text"):
            for document, shingles in zip(rows.column("id").to_pylist(), shingle_sets(words_of(texts, lower=True))):
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.full(len(shingles), document, np.int64)),
                        pa.array(shingles.view(np.int64)),
                        pa.array(np.full(len(shingles), len(shingles), np.int64)),
                    ],
                    names=["id", "feature", "n"],
                )


def near_duplicates(docs: DataFrame, id_column: str, text_column: str, percent: int = 85) -> DataFrame:
    """(id, n_shingles, component): component is the smallest id reachable over links.

    Two documents are linked if they share at least `percent` of the shingles of both.
    """
    scratch = Scratch(docs.sparkSession, "near-duplicates")
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    sketches = scratch.keep(texts.mapInArrow(_sketch, SKETCH), "sketches")
    same_set = ["n_shingles", "set_hi", "set_lo"]
    classes = scratch.keep(
        sketches.where("n_shingles > 0").groupBy(*same_set).agg(F.min("id").alias("first")), "classes"
    )
    buckets = sketches.join(classes.select(F.col("first").alias("id")), "id", "left_semi").select(
        "id", F.col("n_shingles").alias("traits"), F.explode("buckets").alias("bucket")
    )
    shared = buckets.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("bucket")
    members = scratch.keep(buckets.join(shared, "bucket", "left_semi"), "members")
    member_ids = small(scratch.keep(members.select("id").distinct(), "member-ids"))
    member_texts = scratch.keep(texts.join(member_ids, "id", "left_semi"), "member-texts")

    def confirm(pairs: DataFrame) -> DataFrame:
        sides = pairs.join(member_texts.toDF("a", "text_a"), "a").join(member_texts.toDF("b", "text_b"), "b")
        return sides.mapInArrow(_confirm(percent), "a long, b long")

    def narrow(ids: DataFrame) -> DataFrame:
        # Of n shingles, at least `percent` are in any document that is linked.
        own = member_texts.join(ids, "id", "left_semi")
        shingles = scratch.keep(own.mapInArrow(_shingle_rows, "id long, feature long, n long"), "shingles")
        return rarest(shingles, F.floor(F.col("n") * (100 - percent) / 100) + 1, F.col("n"))

    def possible(a: Column, b: Column) -> Column:
        return 100 * F.least(a, b) >= percent * F.greatest(a, b)

    groups = group_by_stars(members, confirm, scratch, narrow, possible)
    of_class = classes.withColumn("component", F.col("first"))
    if groups is not None:
        of_class = classes.join(groups.withColumnRenamed("id", "first"), "first", "left").withColumn(
            "component", F.coalesce("component", "first")
        )
    return sketches.join(of_class.select(*same_set, "component"), same_set, "left").select(
        "id", "n_shingles", F.coalesce("component", "id").alias("component")
    )
