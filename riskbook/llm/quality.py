"""Quality of documents by ordinal regression on graded ratings.

A cumulative-link model: the log odds that a text's grade is at most k are a
threshold for k minus the text's merit. The thresholds are ordered and share
one merit, a weighted sum over hashed features of the text, so ratings between
the extremes inform the same weights. The expected grade ranks documents, and
the probability of the highest grade selects them.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rated documents that training gathers at most: those with the smallest hashes of their ids.
TRAIN_DOCS = 8_000
BUCKETS = 1 << 20
EPOCHS = 6
RATE = 0.5
REMEMBERED = 400_000
#: Words, and runs of other signs.
PARTS = re.compile(r"[^\W_]+|[^\w\s]+|_+")


class Features(dict):
    """Hash bucket of each part of a text; words in capitals share one with their kind."""

    def __missing__(self, part: str) -> int:
        self[part] = bucket = zlib.crc32((part.lower()[:6] if part[0].isalnum() else part).encode()) % BUCKETS
        return bucket

    def of(self, text: str | None) -> np.ndarray:
        """Buckets of the distinct parts of a text, and one each for its repetition, capitals and signs."""
        parts = PARTS.findall(text or "")
        distinct = set(parts)
        if len(self) > REMEMBERED:
            self.clear()
        n = max(len(parts), 1)
        kinds = [f"repeats {int(np.log2(n / max(len(distinct), 1)))}",
                 f"capitals {10 * sum(p.isupper() and len(p) > 1 for p in distinct) // n}",
                 f"signs {5 * sum(not p[0].isalnum() for p in parts) // n}"]
        found = [*map(self.__getitem__, distinct), *(zlib.crc32(k.encode()) % BUCKETS for k in kinds)]
        return np.unique(np.array(found, dtype=np.int64))


@dataclass
class Grader:
    """Weights by bucket and the ordered thresholds between grades 0, 1, 2, ..."""

    weights: np.ndarray
    thresholds: np.ndarray

    def at_least(self, text: str | None) -> np.ndarray:
        """Probability that the text's grade is at least 1, 2, ... up to the highest."""
        if "features" not in self.__dict__:
            self.features = Features()
        found = self.features.of(text)
        return _logistic(self.weights[found].sum() / len(found) ** 0.5 - self.thresholds)

    def __getstate__(self) -> dict:
        return {"weights": self.weights, "thresholds": self.thresholds}


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def train(texts: Iterable[str | None], grades: Iterable[int], top: int) -> Grader:
    """Fit grades 0 to ``top`` by maximum likelihood, one text at a time.

    The thresholds are learned as the lowest one and the logarithms of the gaps
    above it, so they stay in order and apart however rare a grade between is.
    """
    features, grades = Features(), np.array(list(grades), dtype=int)
    found = [features.of(t) for t in texts]
    share = [(np.sum(grades >= k) + 0.5) / (len(grades) + 1) for k in range(1, top + 1)]
    thresholds = np.log(1 / np.array(share, dtype=float) - 1)
    log_gaps = np.log(np.maximum(np.diff(thresholds), 1e-2))
    weights, squares = np.zeros(BUCKETS, dtype=np.float32), np.full(BUCKETS, 1e-2, dtype=np.float32)
    rng = np.random.default_rng(0)
    for epoch in range(EPOCHS):
        for i in rng.permutation(len(found)):
            own, grade = found[i], grades[i]
            size = len(own) ** -0.5
            edges = np.concatenate([[1.0], _logistic(weights[own].sum() * size - thresholds), [0.0]])
            likely = max(edges[grade] - edges[grade + 1], 1e-9)
            slopes = edges * (1 - edges)
            # Derivatives of the log likelihood of the grade by the merit and by the thresholds.
            merit = (slopes[grade] - slopes[grade + 1]) / likely
            step = merit * size
            squares[own] += step * step
            weights[own] += RATE * step / np.sqrt(squares[own])
            pull = np.zeros(top)
            if grade > 0:
                pull[grade - 1] = -slopes[grade] / likely
            if grade < top:
                pull[grade] = slopes[grade + 1] / likely
            # A threshold's pull moves the lowest one and every gap below it.
            moves = 0.02 / (1 + epoch) * np.cumsum(pull[::-1])[::-1]
            log_gaps += np.clip(moves[1:] * np.exp(log_gaps), -0.1, 0.1)
            thresholds = thresholds[0] + moves[0] + np.cumsum([0.0, *np.exp(log_gaps)])
    return Grader(weights, thresholds)


def train_on(docs: DataFrame, ratings: DataFrame, top: int, id_col: str = "doc_id", text_col: str = "text",
             grade_col: str = "grade") -> Grader:
    """Fit the model on at most ``TRAIN_DOCS`` rated documents, chosen by the hash of their ids.

    Ratings without a document, an id or a grade from 0 to ``top`` are ignored.
    """
    chosen = ratings.where(F.col(grade_col).between(0, top) & F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("rated"), F.col(grade_col).cast("int").alias("grade")).orderBy(
        F.xxhash64("rated"), "grade").limit(TRAIN_DOCS)
    rows = docs.select(F.col(id_col).alias("rated"), F.col(text_col).alias("text"))
    gathered = rows.join(F.broadcast(chosen), "rated").toArrow().to_pandas().sort_values(
        ["rated", "grade"], kind="stable")
    return train(gathered["text"], gathered["grade"], top)


def graded(model: Grader, text: Column, spark) -> Column:
    """Struct (expected_grade, top_probability) of a text column; null counts as empty."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("expected_grade double, top_probability double")
    def grade(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            chances = np.array([shared.value.at_least(t) for t in texts]).reshape(len(texts), -1)
            yield pd.DataFrame({"expected_grade": chances.sum(axis=1), "top_probability": chances[:, -1]})

    return grade(text)
