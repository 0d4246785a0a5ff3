"""Severity of toxic language by cumulative-link ordinal regression on the words of a text.

The model has one weight per word and one threshold per grade step:
``P(grade > g) = sigmoid(w . x - threshold[g])``. All steps share the weights,
the thresholds rise, and the expected severity is the sum of these probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StructField, StructType

from ..session import ship_package
from .arrow import slices
from .words import word_hashes


@dataclass(frozen=True)
class SeverityModel:
    """Sorted word hashes with their weights, and the thresholds between grades."""

    words: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def expected(self, texts: list[str | None]) -> np.ndarray:
        """Expected grade of each text; a text without a known word has the lowest."""
        scores = np.zeros(len(texts))
        if len(self.words):
            for i, words in enumerate(word_hashes(texts, lower=True, letters_only=True)):
                at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
                scores[i] = self.weights[np.unique(at[self.words[at] == words])].sum()
        return _sigmoid(scores[:, None] - self.thresholds).sum(axis=1)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def fit_ordinal(rows: np.ndarray, columns: np.ndarray, n_columns: int, grades: np.ndarray, counts: np.ndarray,
                steps: int = 400, rate: float = 0.5, ridge: float = 0.3) -> tuple[np.ndarray, np.ndarray]:
    """Weights and thresholds for a 0/1 matrix given by its (row, column) cells, by gradient descent.

    Each threshold splits the rows into those above it and the rest; the loss
    is the log loss over all splits, where a row counts ``counts`` times. Thresholds are kept in
    rising order. The ridge holds back columns with few rows more than those with many.
    """
    top = int(grades.max(initial=0))
    above = (grades[:, None] > np.arange(top)).astype(float)
    share = np.clip(np.average(above, axis=0, weights=counts), 1e-4, 1 - 1e-4)
    thresholds, weights = -np.log(share / (1 - share)), np.zeros(n_columns)
    seen = np.bincount(columns, counts[rows], minlength=n_columns)
    first, second = np.zeros(n_columns), np.zeros(n_columns)
    for step in range(1, steps + 1):
        scores = np.bincount(rows, weights[columns], minlength=len(grades))
        error = (_sigmoid(scores[:, None] - thresholds) - above) * counts[:, None]
        gradient = (np.bincount(columns, error.sum(axis=1)[rows], minlength=n_columns) + ridge * weights) / seen
        first, second = 0.9 * first + 0.1 * gradient, 0.99 * second + 0.01 * gradient**2
        weights -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-3) / np.sqrt(step)
        thresholds = np.maximum.accumulate(thresholds + rate * error.sum(axis=0) / counts.sum())
    return weights, thresholds


def train(docs: DataFrame, labels: DataFrame, max_rows: int = 10_000, min_documents: int = 5, min_lift: float = 10.0,
          seed: int = 7) -> SeverityModel:
    """Fit the model to at most ``max_rows`` labelled documents, chosen by a seeded hash of their id.

    ``labels`` has ``doc_id`` and ``toxic`` (0/1); rows with a null in either are
    skipped, and texts with equal words count once. With a column ``grade`` (0, 1, 2, ...) in place of
    ``toxic`` the model learns those grades. Otherwise labels only say whether a text is toxic, so
    toxic texts get grade 1, 2 or 3 by how many different toxic words they hold:
    up to one, up to three, or more. A word counts as toxic, and becomes a
    feature, if ``min_documents`` sampled texts hold it, a larger part of the toxic texts than of
    the clean ones does so by more than ``min_lift`` times, and chance hardly explains that. None of
    this depends on the toxic share of the sample. Without toxic rows, clean rows or toxic words
    every text has severity 0.
    """
    ship_package(docs.sparkSession)
    schema = pa.schema([("toxic", pa.int32()), ("words", pa.binary())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = [np.unique(w).tobytes() for w in
                     word_hashes(batch.column("text").to_pylist(), lower=True, letters_only=True)]
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(words, pa.binary())], schema=schema)

    # The sample holds at most max_rows pairs of numbers, so it can go to every task.
    graded = "grade" in labels.columns
    sample = (labels.select("doc_id", F.col("grade" if graded else "toxic").cast("int").alias("toxic")).dropna()
              .orderBy(F.xxhash64("doc_id", F.lit(seed)), "doc_id", "toxic").limit(max_rows))
    texts = docs.select("doc_id", F.col("text").cast("string")).join(F.broadcast(sample), "doc_id")
    table = texts.select("text", "toxic").mapInArrow(read, "toxic int, words binary").toArrow()
    found = dict(sorted(zip(table["words"].to_pylist(), table["toxic"].to_pylist(), strict=True)))
    values = np.array(list(found.values()), int)
    return fit([np.frombuffer(w, np.uint64) for w in found], values > 0, min_documents, min_lift, values if graded else None)


def _surprise(part: np.ndarray, held: np.ndarray, share: float) -> np.ndarray:
    """One outcome's term of the exponent that bounds the chance of such a split: at most ``exp(-sum of both)``."""
    return part * np.log(np.maximum(part, 1) / (held * max(share, 1e-9)))


def fit(sets: list[np.ndarray], toxic: np.ndarray, min_documents: int, min_lift: float,
        grades: np.ndarray | None = None) -> SeverityModel:
    """The model for word sets and their labels, and their grades where those are known."""
    nothing = SeverityModel(np.empty(0, np.uint64), np.empty(0), np.empty(0))
    if not toxic.any():
        return nothing
    words, codes = np.unique(np.concatenate(sets), return_inverse=True)
    rows = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    held = np.bincount(codes, minlength=len(words))
    bad = np.bincount(codes[toxic[rows]], minlength=len(words))
    good, share = held - bad, toxic.mean()
    marked = ((held >= min_documents) & (bad * (~toxic).sum() > min_lift * good * toxic.sum())
              & (_surprise(bad, held, share) + _surprise(good, held, 1 - share) > 3))
    if not marked.any():
        return nothing
    cells = marked[codes]
    rows, columns = rows[cells], (np.cumsum(marked) - 1)[codes[cells]]
    counts = np.bincount(rows, minlength=len(sets))
    if grades is None:
        grades = np.where(toxic, np.digitize(counts, [2, 4]) + 1, 0)
    # Toxic texts count no more than clean ones in all, or a text without any known word would pass for toxic.
    weights, thresholds = fit_ordinal(rows, columns, int(marked.sum()), grades, np.where(toxic, min(1, 1 / share - 1), 1.0))
    return SeverityModel(words[marked], weights, thresholds)


def grade_severity(docs: DataFrame, model: SeverityModel, reject_from: float = 0.5) -> DataFrame:
    """All rows and columns of ``docs`` with ``severity`` (expected grade) and ``is_toxic`` (at least ``reject_from``).

    A null, empty or word-less text has the severity of a text without known
    words. Columns already named ``severity`` or ``is_toxic`` are replaced.
    Repeated rows stay repeated; an empty table stays empty.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    docs = docs.drop("severity", "is_toxic")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            severity = shared.value.expected(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(severity, pa.float64()), pa.array(severity >= reject_from)],
                names=[*batch.schema.names, "severity", "is_toxic"])

    added = [StructField("severity", DoubleType()), StructField("is_toxic", BooleanType())]
    return docs.mapInArrow(run, StructType([*docs.schema.fields, *added]))
