"""Text quality scores from random-indexing word vectors and a small neural network.

Random indexing gives every word a fixed random vector of -1, 0 and 1; a word's own vector is the
sum of the random vectors of all words within two places of it, itself included, over the whole
corpus. Words are runs of letters or runs of other signs, hashed into buckets. A document is the
mean of its words' vectors, rare words counting more. A two-layer network in numpy turns it into a
probability, whose temperature is set on labelled rows held back from the fit.

Null texts are empty, and empty texts have a zero vector and a score of their own. If labels of
one kind only are given, every score is that label's share. Columns other than those named are
ignored; repeated ids are scored each.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.hashing import LETTERS_AND_SIGNS, text_slices, words_of

BUCKETS, DIMENSIONS, REACH, HIDDEN = 1 << 14, 32, 2, 24
# Labelled rows taken for fitting, on average.
FIT_ROWS = 20_000
_RANDOM = np.random.default_rng(11)
INDEX = _RANDOM.choice(np.array([-1, 0, 0, 1], np.int32), (BUCKETS + 1, DIMENSIONS))
INDEX[BUCKETS] = 0
SUMS = [f"d{k}" for k in range(DIMENSIONS)]


def _buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = words_of(texts, kinds=LETTERS_AND_SIGNS)
    return (words.hashes & np.uint64(BUCKETS - 1)).astype(np.int64), words.offsets


def _contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of the partition: one row per bucket that occurs."""
    sums, counts = np.zeros((BUCKETS, DIMENSIONS), np.int64), np.zeros(BUCKETS, np.int64)
    for batch in batches:
        for _, texts in text_slices(batch, "text"):
            words, offsets = _buckets(texts)
            if not len(words):
                continue
            # Gaps between texts keep their words out of each other's reach.
            places = np.arange(len(words)) + REACH * (1 + np.repeat(np.arange(len(texts)), np.diff(offsets)))
            line = np.full(places[-1] + REACH + 1, BUCKETS)
            line[places] = words
            vectors = INDEX[line]
            near = sum(vectors[REACH + k : len(line) - REACH + k] for k in range(-REACH, REACH + 1))[places - REACH]
            order = np.argsort(words, kind="stable")
            present, first = np.unique(words[order], return_index=True)
            sums[present] += np.add.reduceat(near[order], first)
            counts += np.bincount(words, minlength=BUCKETS)
    used = np.flatnonzero(counts)
    columns = [used, counts[used], *sums[used].T]
    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["bucket", "n", *SUMS])


def word_vectors(docs: DataFrame, text_column: str) -> np.ndarray:
    """One vector per bucket, learned from all texts and scaled by rarity."""
    schema = ", ".join(f"{name} long" for name in ["bucket", "n", *SUMS])
    partial = docs.select(F.col(text_column).alias("text")).mapInArrow(_contexts, schema)
    # At most BUCKETS rows come back, whatever the corpus.
    table = partial.groupBy("bucket").agg(*[F.sum(c).alias(c) for c in ["n", *SUMS]]).toArrow()
    vectors = np.zeros((BUCKETS, DIMENSIONS), np.float32)
    if table.num_rows:
        sums = np.column_stack([table.column(c).to_numpy() for c in SUMS]).astype(np.float64)
        share = table.column("n").to_numpy() / table.column("n").to_numpy().sum()
        rarity = 0.001 / (0.001 + share)
        length = np.maximum(np.linalg.norm(sums, axis=1), 1e-9)
        vectors[table.column("bucket").to_numpy()] = sums * (rarity / length)[:, None]
    return vectors


def _pool(vectors: np.ndarray):
    def pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in text_slices(batch, "text"):
                words, offsets = _buckets(texts)
                counts = np.diff(offsets)
                means = np.zeros((len(texts), DIMENSIONS), np.float32)
                filled = counts > 0
                if filled.any():
                    sums = np.add.reduceat(vectors[words], offsets[:-1][filled])
                    means[filled] = sums / counts[filled, None]
                flat = pa.array(means.ravel())
                lists = pa.ListArray.from_arrays(
                    pa.array(np.arange(len(texts) + 1, dtype=np.int32) * DIMENSIONS), flat
                )
                yield pa.RecordBatch.from_arrays([rows.column("id"), lists], names=["id", "vector"])

    return pool


def document_vectors(docs: DataFrame, id_column: str, text_column: str, vectors: np.ndarray) -> DataFrame:
    """(id, vector): the mean word vector of each whole text."""
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    return texts.mapInArrow(_pool(vectors), "id long, vector array<float>")


@dataclass
class QualityModel:
    mean: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]
    temperature: float

    def logits(self, vectors: np.ndarray) -> np.ndarray:
        first, first_bias, second, second_bias = self.layers
        hidden = np.tanh((vectors - self.mean) / self.scale @ first + first_bias)
        return hidden @ second + second_bias

    def probabilities(self, vectors: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(vectors) / self.temperature, -30, 30)))


def _train(inputs: np.ndarray, labels: np.ndarray, steps: int = 1500, rate: float = 0.01) -> list[np.ndarray]:
    """Two layers fitted by Adam over all rows at a time."""
    random = np.random.default_rng(5)
    layers = [
        random.normal(0, inputs.shape[1] ** -0.5, (inputs.shape[1], HIDDEN)),
        np.zeros(HIDDEN),
        random.normal(0, HIDDEN**-0.5, HIDDEN),
        np.zeros(()),
    ]
    first_moment, second_moment = [np.zeros_like(p) for p in layers], [np.zeros_like(p) for p in layers]
    for step in range(1, steps + 1):
        hidden = np.tanh(inputs @ layers[0] + layers[1])
        error = (1 / (1 + np.exp(-np.clip(hidden @ layers[2] + layers[3], -30, 30))) - labels) / len(labels)
        back = np.outer(error, layers[2]) * (1 - hidden**2)
        slopes = [inputs.T @ back + 1e-4 * layers[0], back.sum(axis=0), hidden.T @ error + 1e-4 * layers[2], error.sum()]
        for k, slope in enumerate(slopes):
            first_moment[k] = 0.9 * first_moment[k] + 0.1 * slope
            second_moment[k] = 0.999 * second_moment[k] + 0.001 * slope**2
            move = first_moment[k] / (1 - 0.9**step) / (np.sqrt(second_moment[k] / (1 - 0.999**step)) + 1e-8)
            layers[k] = layers[k] - rate * move
    return layers


def fit(vectors: np.ndarray, labels: np.ndarray) -> QualityModel:
    """Fit the network on four fifths of the rows and its temperature on the others."""
    width = DIMENSIONS
    share = float(labels.mean()) if len(labels) else 0.5
    if len(np.unique(labels)) < 2 or len(labels) < 10:
        bias = np.log(max(share, 1e-6) / max(1 - share, 1e-6))
        flat = [np.zeros((width, HIDDEN)), np.zeros(HIDDEN), np.zeros(HIDDEN), np.array(bias)]
        return QualityModel(np.zeros(width), np.ones(width), flat, 1.0)
    mean, scale = vectors.mean(axis=0), vectors.std(axis=0) + 1e-6
    held = np.arange(len(labels)) % 5 == 0
    layers = _train(((vectors - mean) / scale)[~held], labels[~held])
    model = QualityModel(mean, scale, layers, 1.0)
    logits = model.logits(vectors[held])
    temperatures = np.geomspace(0.25, 8, 60)
    losses = [np.logaddexp(0, -(2 * labels[held] - 1) * logits / t).mean() for t in temperatures]
    model.temperature = float(temperatures[int(np.argmin(losses))])
    return model


def fit_labelled(vectors: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit on about FIT_ROWS rows of labels (id, label 0 or 1), chosen by a hash of the id."""
    known = labels.select(F.col("id").cast("long").alias("id"), "label").where("id IS NOT NULL AND label IN (0, 1)")
    chance = min(1.0, FIT_ROWS / max(1, known.count()))
    draw = F.pmod(F.xxhash64("id", F.lit("quality")), F.lit(1_000_000)) / 1_000_000
    rows = vectors.join(known.where(draw < chance), "id").select("id", "vector", "label").toArrow().sort_by("id")
    inputs = rows.column("vector").combine_chunks().flatten().to_numpy().reshape(-1, DIMENSIONS)
    return fit(inputs.astype(np.float64), rows.column("label").to_numpy().astype(np.float64))


def score(vectors: DataFrame, model: QualityModel) -> DataFrame:
    """(id, score): the probability of label 1 for each document vector."""

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            inputs = batch.column("vector").flatten().to_numpy().reshape(-1, DIMENSIONS)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(model.probabilities(inputs), pa.float64())], names=["id", "score"]
            )

    return vectors.mapInArrow(scores, "id long, score double")
