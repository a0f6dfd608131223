"""Text quality as an ordered grade: cumulative-link regression on hashed words.

One weight per word bucket gives a text a score; ordered thresholds cut the
score into grades. P(grade >= k) = logistic(score - threshold k), so all grades
share the weights and the tail probabilities never cross.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adloom.llm.common import bounded_sample, small_batches
from adloom.llm.text_features import word_buckets

BITS = 18
SAMPLE_ROWS = 12_000
LEAST_SHARE, LEAST_TEXTS = 0.003, 20  # buckets in fewer of the sample's texts tell too little and get no weight
STEPS = 250
PENALTY = 1e-4


@dataclass
class GradeModel:
    """``weights`` by word bucket; ``thresholds`` ascending, one per grade above the lowest."""

    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, texts: list[bytes | None]) -> np.ndarray:
        """P(grade >= k) of each text, for k = 1, 2, ..."""
        text, bucket = word_buckets(texts, BITS)
        used = self.weights[bucket] != 0
        once = np.unique(text[used] << BITS | bucket[used])  # each bucket counts once a text
        scores = np.bincount(once >> BITS, weights=self.weights[once & ((1 << BITS) - 1)], minlength=len(texts))
        return 1 / (1 + np.exp(np.clip(self.thresholds - scores[:, None], -50, 50)))


def fit_grades(texts: list[bytes | None], grades: np.ndarray) -> GradeModel:
    """Maximum-likelihood weights and thresholds (with a small quadratic penalty), by Adam on all texts at once."""
    text, bucket = word_buckets(texts, BITS)
    once = np.unique(text << BITS | bucket)
    text, bucket = once >> BITS, once & ((1 << BITS) - 1)
    common = np.bincount(bucket, minlength=1 << BITS) >= max(LEAST_TEXTS, LEAST_SHARE * len(texts))
    text, bucket = text[common[bucket]], bucket[common[bucket]]
    columns, column = np.unique(bucket, return_inverse=True)
    top = max(int(grades.max(initial=0)), 1)
    above = grades[:, None] >= np.arange(1, top + 1)
    start = np.clip(above.mean(axis=0), 1e-3, 1 - 1e-3) if len(grades) else np.full(top, 0.5)
    # Thresholds are the first one plus positive gaps, so they stay in order.
    levels = -np.log(start / (1 - start))
    gaps = np.log(np.maximum(np.diff(levels), 0.05))
    values = np.concatenate([np.zeros(len(columns)), levels[:1], gaps])
    first, second = np.zeros_like(values), np.zeros_like(values)
    d = len(columns)

    def thresholds(v: np.ndarray) -> np.ndarray:
        return np.cumsum(np.concatenate([v[d:d + 1], np.exp(v[d + 1:])]))

    for step in range(1, STEPS + 1) if len(texts) else ():
        scores = np.bincount(text, weights=values[:d][column], minlength=len(texts))
        tails = 1 / (1 + np.exp(np.clip(thresholds(values) - scores[:, None], -50, 50)))
        tails = np.hstack([np.ones((len(texts), 1)), tails, np.zeros((len(texts), 1))])
        rows = np.arange(len(texts))
        chance = np.maximum(tails[rows, grades] - tails[rows, grades + 1], 1e-9)
        slope = tails * (1 - tails)
        lower, upper = slope[rows, grades] / chance, slope[rows, grades + 1] / chance
        of_score = -(lower - upper) / len(texts)
        of_threshold = np.array([lower[grades == k].sum() - upper[grades == k - 1].sum() for k in range(1, top + 1)]) / len(texts)
        onward = np.cumsum(of_threshold[::-1])[::-1]
        gradient = np.concatenate([np.bincount(column, weights=of_score[text], minlength=d) + PENALTY * values[:d],
                                   onward[:1], onward[1:] * np.exp(values[d + 1:])])
        first = 0.9 * first + 0.1 * gradient
        second = 0.99 * second + 0.01 * gradient**2
        values -= 0.05 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    weights = np.zeros(1 << BITS, dtype=np.float32)
    weights[columns] = values[:d]
    return GradeModel(weights, thresholds(values))


def train_grades(rated: DataFrame, text_column: str = "text", grade_column: str = "grade", sample_rows: int = SAMPLE_ROWS) -> GradeModel:
    """Fit on at most about ``sample_rows`` rows with text and a grade (0, 1, 2, ...)."""
    known = rated.select(F.col(text_column).cast("string").alias("text"), F.col(grade_column).cast("int").alias("grade")).where("text is not null and grade >= 0")
    rows = bounded_sample(known, F.col("text"), sample_rows).toArrow()
    return fit_grades([t.encode("utf-8", "replace") for t in rows["text"].to_pylist()], np.array(rows["grade"].to_pylist(), dtype=int))


def grade_texts(docs: DataFrame, model: GradeModel, id_column: str = "doc_id", text_column: str = "text",
                least_grade: int = 2, least_chance: float = 0.5) -> DataFrame:
    """(id, expected_grade, tails, kept) per row: ``tails`` lists P(grade >= k), ``kept`` asks P(grade >= ``least_grade``) >= ``least_chance``.

    A null or empty text is graded by the thresholds alone and never kept.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").cast("binary").alias("text"))

    def grade(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in small_batches(batches):
            texts = batch.column(1).to_pylist()
            tails = model.tails(texts)
            chance = tails[:, least_grade - 1] if tails.shape[1] >= least_grade else np.zeros(len(texts))
            kept = (chance >= least_chance) & np.array([bool(t and t.strip()) for t in texts], dtype=bool)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(tails.sum(axis=1)), pa.array(tails.tolist(), pa.list_(pa.float64())), pa.array(kept)],
                                             names=["id", "expected_grade", "tails", "kept"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(grade, f"id {kind}, expected_grade double, tails array<double>, kept boolean").withColumnRenamed("id", id_column)
