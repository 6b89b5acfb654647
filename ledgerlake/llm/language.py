"""Language identification by error-correcting output codes.

Each language has a codeword. One binary classifier per bit, a logistic regression over hashed
letter trigrams, predicts that bit for a text. Decoding weighs the bits by their loss: the
language whose codeword has the smallest logistic loss against all predicted margins wins, so a
few wrong or unsure bits are corrected by the rest. A text is flagged as ambiguous if the runner-up
is nearly as close.

Texts that are null or have no letter get `und` and score 0. Rows without a label or text are not
learned from. With a single language every text with letters gets it; without any label all texts
are `und`. Columns other than those named are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil, log2

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.hashing import LOWER, text_slices

UNDETERMINED = "und"
BUCKETS = 4096
# Labelled texts taken per language for fitting, on average; fewer if all languages exceed FIT_ROWS.
FIT_ROWS_PER_LANGUAGE = 500
FIT_ROWS = 128_000
# A text is ambiguous below this probability of the winning codeword.
SURE = 0.6
# Letters are kept in lower case; ASCII digits, signs and white space all become a space.
FOLDED = np.where([chr(b).isalpha() or b > 127 for b in range(256)], LOWER, 32).astype(np.uint32)


def codewords(languages: int) -> np.ndarray:
    """One row of -1 and 1 per language; rows differ in many places, no column is constant."""
    if languages < 2:
        return np.ones((languages, 1))
    if languages <= 7:
        # Every way to split the languages in two, with the first on the positive side.
        splits = np.arange(2 ** (languages - 1) - 1)
        bits = splits[None, :] >> np.arange(languages - 1)[:, None] & 1
        return np.vstack([np.ones(len(splits)), 2 * bits - 1])
    random = np.random.default_rng(languages)
    best, distance = None, -1
    for _ in range(200):
        code = random.choice([-1, 1], (languages, 10 * ceil(log2(languages))))
        apart = (code.shape[1] - code @ code.T) / 2 + np.eye(languages) * code.shape[1]
        if apart.min() > distance and (abs(code.sum(axis=0)) < languages).all():
            best, distance = code, apart.min()
    return best


def trigram_features(texts: pa.Array) -> np.ndarray:
    """One row per text: square roots of hashed trigram counts, scaled to length 1."""
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    rows = np.zeros((len(texts), BUCKETS), np.float32)
    if ends[-1] == ends[0]:
        return rows
    letters = FOLDED[np.frombuffer(texts.buffers()[2], np.uint8)[ends[0] : ends[-1]]]
    code = letters[:-2] * np.uint32(65536) + letters[1:-1] * np.uint32(256) + letters[2:]
    bucket = (code * np.uint32(2654435761) >> np.uint32(20)).astype(np.int64)
    for row, start, stop in zip(rows, (ends[:-1] - ends[0]).tolist(), (ends[1:] - ends[0]).tolist()):
        if stop - start > 2:
            row += np.bincount(bucket[start : stop - 2], minlength=BUCKETS)
    rows = np.sqrt(rows)
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


@dataclass
class LanguageModel:
    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Per text and language, from the logistic loss of its codeword."""
        margins = features @ self.weights + self.bias
        loss = np.logaddexp(0, -margins[:, None, :] * self.code[None]).mean(axis=2) * 8
        odds = np.exp(loss.min(axis=1, keepdims=True) - loss)
        return odds / odds.sum(axis=1, keepdims=True)


def _fit_bits(features: np.ndarray, bits: np.ndarray, steps: int = 300) -> tuple[np.ndarray, np.ndarray]:
    """Logistic regressions for all columns of `bits` at once, by gradient steps with momentum."""
    weights, bias = np.zeros((features.shape[1], bits.shape[1]), np.float32), np.zeros(bits.shape[1], np.float32)
    speed, bias_speed = np.zeros_like(weights), np.zeros_like(bias)
    for _ in range(steps):
        margins = features @ weights + bias
        slope = (-bits / (1 + np.exp(np.clip(bits * margins, -30, 30)))).astype(np.float32)
        speed = 0.9 * speed - 4.0 * (features.T @ slope / len(features) + 1e-5 * weights)
        bias_speed = 0.9 * bias_speed - 0.4 * slope.mean(axis=0)
        weights, bias = weights + speed, bias + bias_speed
    return weights, bias


def _featurise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, texts in text_slices(batch, "text"):
            packed = [row.tobytes() for row in trigram_features(texts).astype(np.float16)]
            yield pa.RecordBatch.from_arrays(
                [rows.column("label"), pa.array(packed, pa.binary())], names=["label", "features"]
            )


def fit(docs: DataFrame, id_column: str, text_column: str, label_column: str) -> LanguageModel:
    """Fit on about FIT_ROWS_PER_LANGUAGE labelled rows per language, chosen by a hash of the id.

    Every label that occurs is learned.
    """
    labelled = docs.select(
        F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.col(label_column).alias("label")
    ).where("text IS NOT NULL AND label IS NOT NULL")
    counts = labelled.groupBy("label").count().collect()
    languages = sorted(row["label"] for row in counts)
    code = codewords(len(languages))
    if len(languages) < 2:
        return LanguageModel(languages, code, np.zeros((BUCKETS, 1)), np.zeros(1))
    most = min(FIT_ROWS_PER_LANGUAGE, FIT_ROWS / len(languages))
    chance = F.create_map(*[F.lit(v) for row in counts for v in (row["label"], min(1.0, most / row["count"]))])
    draw = F.pmod(F.xxhash64("id", F.lit("language")), F.lit(1_000_000)) / 1_000_000
    sample = labelled.where(draw < chance[F.col("label")]).select("label", "text")
    table = sample.mapInArrow(_featurise, "label string, features binary").toArrow()
    features = np.frombuffer(b"".join(table.column("features").to_pylist()), np.float16)
    number = {language: k for k, language in enumerate(languages)}
    targets = code[[number[label] for label in table.column("label").to_pylist()]]
    weights, bias = _fit_bits(features.reshape(-1, BUCKETS).astype(np.float32), targets.astype(np.float32))
    return LanguageModel(languages, code, weights, bias)


def _predict(model: LanguageModel):
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array(model.languages, dtype=object)
        for batch in batches:
            for rows, texts in text_slices(batch, "text"):
                known = rows.column("has_letter").to_numpy(zero_copy_only=False).astype(bool)
                language, score = np.full(len(rows), UNDETERMINED, dtype=object), np.zeros(len(rows))
                if len(names) and known.any():
                    chances = model.probabilities(trigram_features(texts))
                    language[known] = names[chances.argmax(axis=1)][known]
                    score[known] = chances.max(axis=1)[known]
                yield pa.RecordBatch.from_arrays(
                    [
                        rows.column("id"),
                        pa.array(language, pa.string()),
                        pa.array(score, pa.float64()),
                        pa.array(score < SURE, pa.bool_()),
                    ],
                    names=["id", "language", "score", "ambiguous"],
                )

    return predict


def identify(docs: DataFrame, id_column: str, text_column: str, model: LanguageModel) -> DataFrame:
    """(id, language, score, ambiguous) of every whole text."""
    texts = docs.select(
        F.col(id_column).cast("long").alias("id"),
        F.col(text_column).alias("text"),
        F.coalesce(F.col(text_column).rlike(r"\p{L}"), F.lit(False)).alias("has_letter"),
    )
    return texts.mapInArrow(_predict(model), "id long, language string, score double, ambiguous boolean")
