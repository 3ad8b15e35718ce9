"""Quality grades by an ordinal regression on hashed text.

One weight per word gives each document a score, and ordered thresholds cut the
scores into grades (a cumulative-link model): ``P(grade > j) = 1 / (1 +
exp(threshold_j - score))``.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlayout.llm.tables import slices
from starlayout.llm.words import FOLDED, distinct_per_row, word_hashes

#: Rated documents used for fitting; those with the least hash of doc_id.
MOST_RATED = 10_000
#: How far a word's grades must stray from the average, in standard deviations.
LEAST_EVIDENCE = 8.0
#: The same for words that have a grade at least twice as often as the average, such as rare insults.
#: Common words stray this far by small differences, which would blur the grades.
LEAST_EVIDENCE_IF_TWICE = 4.0
PASSES = 300
#: Text whose words are graded at a time; a dozen numbers per word are alive meanwhile.
GRADE_BYTES = 512 << 10
#: Selected documents get the top grade with this probability at least.
LEAST_PROBABILITY = 0.5


class GradeModel(NamedTuple):
    """Hashes of words in order, their weights, and the thresholds between grades."""

    words: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def above(self, words: np.ndarray, rows: np.ndarray, n_rows: int) -> np.ndarray:
        """The probability, for each row and threshold, of a grade above it."""
        scores = np.zeros(n_rows)
        if len(self.words) and len(words):
            at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
            known = self.words[at] == words
            scores = np.bincount(rows[known], self.weights[at[known]], n_rows)
        return _logistic(scores[:, None] - self.thresholds)


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct words and symbols of each text, and the share of words said twice in a row."""
    hashes, first = word_hashes(column, FOLDED)
    n_rows = len(first) - 1
    words, rows, _ = distinct_per_row(hashes, first)
    again = np.zeros(len(hashes) + 1)
    again[1:] = np.cumsum(np.concatenate([[False], hashes[1:] == hashes[:-1]])[: len(hashes)])
    begin = np.minimum(first[:-1] + 1, first[1:])
    share = (again[first[1:]] - again[begin]) / np.maximum(np.diff(first), 1)
    tenths = np.ceil(10 * share).astype(np.uint64)
    return np.concatenate([words, tenths]), np.concatenate([rows, np.arange(n_rows)])


def fit_grades(words: np.ndarray, rows: np.ndarray, grades: np.ndarray, n_grades: int) -> GradeModel:
    """Fit weights and thresholds to rated rows by gradient descent with momentum.

    Only words whose grades clearly stray from the average get a weight.
    Without rated rows, or with one grade among them, every text gets the top grade.
    """
    n = len(grades)
    if len(np.unique(grades)) < 2:
        return GradeModel(np.zeros(0, np.uint64), np.zeros(0), np.full(n_grades - 1, -40.0))
    known, column, seen = np.unique(words, return_inverse=True, return_counts=True)
    telling = np.zeros(len(known), bool)
    for grade in range(n_grades):
        share = np.clip((grades == grade).mean(), 1 / n, 1 - 1 / n)
        found = np.bincount(column, grades[rows] == grade)
        evidence = np.abs(found - seen * share) / np.sqrt(seen * share * (1 - share))
        telling |= evidence >= np.where(found >= 2 * seen * share, LEAST_EVIDENCE_IF_TWICE, LEAST_EVIDENCE)
    telling &= seen >= 2
    used = telling[column]
    column, rows, known = (np.cumsum(telling) - 1)[column[used]], rows[used], known[telling]

    # Thresholds are a first value and the logarithms of the gaps, which keeps them in order.
    theta = np.concatenate([np.zeros(len(known)), [-2.0], np.full(n_grades - 2, np.log(2.0))])
    mean, square = np.zeros(len(theta)), np.zeros(len(theta))
    each = np.arange(n)
    for step in range(1, PASSES + 1):
        weights, cuts = theta[: len(known)], theta[len(known) :]
        gaps = np.exp(cuts[1:])
        thresholds = cuts[0] + np.concatenate([[0], np.cumsum(gaps)])
        scores = np.bincount(rows, weights[column], n)
        below = np.ones((n, n_grades + 1))
        below[:, 0] = 0
        below[:, 1:-1] = _logistic(thresholds - scores[:, None])
        likely = np.maximum(below[each, grades + 1] - below[each, grades], 1e-12)
        slope = below * (1 - below)
        pull = np.zeros_like(below)
        pull[each, grades + 1] -= slope[each, grades + 1] / likely
        pull[each, grades] += slope[each, grades] / likely
        by_threshold = pull[:, 1:-1].mean(axis=0)
        later = np.cumsum(by_threshold[::-1])[::-1]
        gradient = np.concatenate([
            (np.bincount(column, -pull.sum(axis=1)[rows], len(known)) + 0.1 * weights) / n,
            later[:1], later[1:] * gaps,
        ])
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient**2
        theta = theta - 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    cuts = theta[len(known) :]
    thresholds = cuts[0] + np.concatenate([[0], np.cumsum(np.exp(cuts[1:]))])
    return GradeModel(known, theta[: len(known)], thresholds)


def train_grades(docs: DataFrame, ratings: DataFrame, n_grades: int = 3, most_rated: int = MOST_RATED) -> GradeModel:
    """Fit a model to documents rated 0 to ``n_grades`` - 1.

    ``ratings`` holds (doc_id, grade); rows with a null are left out. At most
    ``most_rated`` ratings are used, whatever the size of the corpus, and only
    the numbers of their texts' words travel to the driver.
    """
    chosen = (
        ratings.where(F.col("doc_id").isNotNull() & F.col("grade").isNotNull())
        .select("doc_id", "grade")
        .orderBy(F.xxhash64("doc_id"), "grade")
        .limit(most_rated)
    )

    def hashed(batches):
        for batch in slices(batches, "text", GRADE_BYTES):
            words, rows = features(batch.column("text"))
            order = np.argsort(rows, kind="stable")
            ends = np.concatenate([[0], np.cumsum(np.bincount(rows, minlength=len(batch)))])
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(words[order].view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column("grade"), lists], names=["grade", "words"])

    rated = (
        docs.select("doc_id", "text")
        .join(F.broadcast(chosen), "doc_id")
        .select(F.col("grade").cast("long"), "text")
        .mapInArrow(hashed, "grade long, words array<long>")
        .toArrow()
        .combine_chunks()
    )
    words = rated["words"].combine_chunks()
    counts = np.diff(words.offsets.to_numpy()) if len(words) else np.zeros(0, np.int64)
    flat = words.flatten().to_numpy(zero_copy_only=False).view(np.uint64) if len(words) else np.zeros(0, np.uint64)
    grades = rated["grade"].to_numpy().astype(np.int64)
    return fit_grades(flat, np.repeat(np.arange(len(grades)), counts), grades, n_grades)


def rate(model: GradeModel, text: str = "text") -> Column:
    """A column of structs: the expected grade, and the probability of the top grade.

    A null text is rated like an empty one.
    """

    @F.arrow_udf("expected_grade double, top_probability double")
    def rated(column: pa.Array) -> pa.Array:
        parts = []
        for part in slices([pa.RecordBatch.from_arrays([column], names=["text"])], "text", GRADE_BYTES):
            parts.append(model.above(*features(part.column(0)), len(part)))
        above = np.concatenate(parts) if parts else np.zeros((0, len(model.thresholds)))
        return pa.StructArray.from_arrays(
            [pa.array(above.sum(axis=1)), pa.array(above[:, -1])],
            names=["expected_grade", "top_probability"],
        )

    return rated(F.col(text))


def ratings_from_labels(labels: DataFrame) -> DataFrame:
    """Grades from reviewers' marks: 0 for toxic, 1 for poor, 2 for good text."""
    grade = F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).when(F.col("quality") == 1, 2)
    return labels.select("doc_id", grade.alias("grade"))
