"""A quality classifier: ordinal regression of graded ratings on hashed text.

One weight for each hashed word gives a text a single score, and ordered
thresholds cut the score into grades (a cumulative-link model), so all grades
share what is learned about words. The model is fitted on a bounded sample of
rated texts and scores every document in one pass.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.llm import arrays

BUCKETS = 1 << 18
SAMPLE = 20_000  # rated texts to fit on, at most
STEPS = 150


def features(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """For each block of texts: range of rows, hashed features, and where each text's start.

    A text's features are its distinct words, and one for how much of it
    repeats: the share of distinct words, in tenths, by order of length.
    """
    data, starts = arrays.buffers(column)
    for at, to in arrays.blocks(starts, arrays.BLOCK_BYTES // 2):
        words, begin = arrays.word_hashes(data[starts[at] : starts[to]], starts[at : to + 1] - starts[at])
        own = []
        for a, b in zip(begin[:-1], begin[1:]):
            found = np.unique(words[a:b] % np.uint64(BUCKETS - 256)).astype(np.int32) + 256
            share = 10 * len(found) // max(1, b - a)
            own.append(np.append(found, np.int32(16 * int(b - a).bit_length() + share) % 256))
        yield at, to, np.concatenate(own), np.concatenate([[0], np.cumsum([len(x) for x in own])])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class OrdinalModel:
    """Word weights and ascending thresholds between grades 0, 1, 2, ..."""

    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, found: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Probability, per text, of grade k or better, for k = 1, 2, ..."""
        scores = np.add.reduceat(self.weights[found], starts[:-1])
        return _sigmoid(scores[:, None] - self.thresholds)

    @classmethod
    def fit(cls, found: np.ndarray, starts: np.ndarray, grades: np.ndarray, ridge: float = 2e-4) -> OrdinalModel:
        """Maximise the likelihood of the grades by gradient steps of adaptive size (Adam)."""
        lengths, n, top = np.diff(starts), len(grades), int(grades.max(initial=1))
        common = np.bincount(found, minlength=BUCKETS) >= 3
        shares = np.array([(grades < k).mean() if n else 0.5 for k in range(1, top + 1)]).clip(0.01, 0.99)
        start = np.log(shares / (1 - shares))
        # Thresholds are the first one and the logarithms of the steps between them, which keeps them in order.
        value = np.concatenate([np.zeros(BUCKETS), start[:1], np.log(np.maximum(np.diff(start), 1e-3))])
        mean, square = np.zeros_like(value), np.zeros_like(value)
        for step in range(1, STEPS + 1):
            cuts = value[BUCKETS] + np.concatenate([[0], np.cumsum(np.exp(value[BUCKETS + 1 :]))])
            scores = np.add.reduceat(value[found], starts[:-1])
            below = np.concatenate([np.zeros((n, 1)), _sigmoid(cuts - scores[:, None]), np.ones((n, 1))], axis=1)
            upper, lower = below[np.arange(n), grades + 1], below[np.arange(n), grades]
            slope = (upper + lower - 1) / n
            gradient = np.bincount(found, np.repeat(slope, lengths), BUCKETS) * common - ridge * value[:BUCKETS]
            chance = np.maximum(upper - lower, 1e-9) * n
            each = np.zeros(top + 2)
            np.add.at(each, grades + 1, upper * (1 - upper) / chance)
            np.add.at(each, grades, -lower * (1 - lower) / chance)
            cut = each[1 : top + 1]
            steps = np.cumsum(cut[::-1])[::-1]
            gradient = np.concatenate([gradient, steps[:1], steps[1:] * np.exp(value[BUCKETS + 1 :])])
            mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
            value += 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        cuts = value[BUCKETS] + np.concatenate([[0], np.cumsum(np.exp(value[BUCKETS + 1 :]))])
        return cls(value[:BUCKETS].astype(np.float32), cuts)


def fit_quality_model(
    docs: DataFrame, ratings: DataFrame, sample: int = SAMPLE, id_col: str = "doc_id", text_col: str = "text"
) -> OrdinalModel:
    """Fit on the texts of at most ``sample`` rated documents, chosen by a hash of their ids.

    ``ratings`` holds the id and ``grade``, a whole number from 0 (worst). Rows
    without an id or a grade are left out; a null text counts as empty. With no
    rated text at all the model gives every text the same chances.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, to, found, starts in features(batch.column(0)):
                packed = [found[a:b].astype("<i4").tobytes() for a, b in zip(starts[:-1], starts[1:])]
                yield pa.RecordBatch.from_arrays([pa.array(packed, pa.binary()), batch.column(1)[at:to]], ["found", "grade"])

    rated = ratings.select(F.col(id_col).alias("id"), F.col("grade").cast("long").alias("grade")).dropna()
    chosen = F.broadcast(rated.orderBy(F.xxhash64("id"), "id", "grade").limit(sample))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(chosen, "id").select("text", "grade")
    rows = texts.mapInArrow(extract, "found binary, grade long").collect()
    if not rows:
        return OrdinalModel(np.zeros(BUCKETS, np.float32), np.array([0.0]))
    own = [np.frombuffer(r["found"], "<i4") for r in rows]
    starts = np.concatenate([[0], np.cumsum([len(x) for x in own])])
    return OrdinalModel.fit(np.concatenate(own), starts, np.array([r["grade"] for r in rows]))


def grade_documents(docs: DataFrame, model: OrdinalModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Expected grade of every document and its chances of each grade or better.

    Returns the id, ``expected_grade``, ``p_at_least`` (array: chance of grade
    1 or better, 2 or better, ...) and ``kept``: the best grade is more likely
    than not. A null text counts as empty; other columns are ignored.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, to, found, starts in features(batch.column(1)):
                tails = model.tails(found, starts)
                columns = [batch.column(0)[at:to], pa.array(tails.sum(axis=1)), pa.array(list(tails)), pa.array(tails[:, -1] > 0.5)]
                yield pa.RecordBatch.from_arrays(columns, [id_col, "expected_grade", "p_at_least", "kept"])

    texts = docs.select(F.col(id_col).cast("long").alias(id_col), F.col(text_col).alias("text"))
    return texts.mapInArrow(score, f"`{id_col}` long, expected_grade double, p_at_least array<double>, kept boolean")
