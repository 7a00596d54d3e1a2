"""Document quality by ordinal cumulative-link regression on graded ratings.

One weight vector over hashed text features gives each text a score; ordered
thresholds turn it into probabilities of every grade.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from riskcohort.llm.text_batches import split_words, text_slices, texts_of

BUCKETS = 1 << 18
# The regression is fitted on at most about this many rated documents, chosen by hash.
MAX_RATED = 10_000
# A feature counts once this many rated documents have it.
MIN_DOCUMENTS = 4
ROUNDS, RATE, SHRINK = 150, 0.15, 1e-5
# Traits of words whose share of a text is a feature at several levels.
TRAITS = ("capitals", "repeated", "marked", "long")
LEVELS = (0.01, 0.05, 0.2, 0.5)


def text_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct feature buckets of each text in a row, and how many belong to each text.

    Features are words in lower case, the marks that end them, and how common some traits of words are.
    """
    words, n = split_words(texts), len(texts)
    distinct, owner = words.distinct, words.owner()
    bare = pc.ascii_trim(distinct, string.punctuation)
    ends = pc.binary_length(distinct).to_numpy(zero_copy_only=False) - pc.binary_length(pc.ascii_rtrim(distinct, string.punctuation)).to_numpy(zero_copy_only=False)
    text = pc.utf8_lower(bare).to_numpy(zero_copy_only=False)
    hashed = (pd.util.hash_array(text) % BUCKETS).astype(np.int64)
    size = pc.utf8_length(bare).to_numpy(zero_copy_only=False)
    again = np.concatenate([[False], (words.codes[1:] == words.codes[:-1]) & (owner[1:] == owner[:-1])]) if len(owner) else np.zeros(0, bool)
    filled = size > 0
    traits = [(pc.utf8_is_upper(bare).to_numpy(zero_copy_only=False) & (size > 1))[words.codes], again & filled[words.codes], (ends > 1)[words.codes], (size > 30)[words.codes]]
    keys = [owner[filled[words.codes]] * BUCKETS + hashed[words.codes[filled[words.codes]]]]
    total = np.maximum(np.bincount(owner, minlength=n), 1)
    names = pd.util.hash_array(np.array([f"{t} {level}" for t in TRAITS for level in LEVELS], object)) % BUCKETS
    for i, trait in enumerate(traits):
        share = np.bincount(owner, trait, n) / total
        for j, level in enumerate(LEVELS):
            keys.append(np.flatnonzero(share >= level) * BUCKETS + int(names[i * len(LEVELS) + j]))
    found = np.unique(np.concatenate(keys))
    return (found % BUCKETS).astype(np.int32), np.bincount(found // BUCKETS, minlength=n)


class Grader(NamedTuple):
    """Shared weights and ordered thresholds: P(grade <= k) = logistic(thresholds[k] - score)."""

    weights: np.ndarray
    thresholds: np.ndarray

    def scores(self, features: np.ndarray, counts: np.ndarray) -> np.ndarray:
        owner = np.repeat(np.arange(len(counts)), counts)
        return np.bincount(owner, self.weights[features], len(counts)) / np.sqrt(np.maximum(counts, 1))

    def at_least(self, scores: np.ndarray) -> np.ndarray:
        """P(grade >= k) for k = 1, 2, ... per score."""
        return 1 / (1 + np.exp(np.clip(self.thresholds[None, :] - scores[:, None], -60, 60)))


def fit_cumulative_link(features: np.ndarray, counts: np.ndarray, grades: np.ndarray, n_grades: int) -> Grader:
    """Maximum likelihood with a small L2 penalty, by Adam over all rows at once."""
    documents = np.bincount(features, minlength=BUCKETS)
    owner = np.repeat(np.arange(len(counts)), counts)
    common = documents[features] >= MIN_DOCUMENTS
    features, owner = features[common], owner[common]
    scale = 1 / np.sqrt(np.maximum(counts, 1))
    share = np.clip([(grades <= k).mean() for k in range(n_grades - 1)], 1e-3, 1 - 1e-3)
    cuts = np.log(share / (1 - share))
    # The first threshold, then logarithms of the gaps, so that the order holds.
    x = np.concatenate([np.zeros(BUCKETS), cuts[:1], np.log(np.maximum(np.diff(cuts), 1e-2))])
    m, v = np.zeros_like(x), np.zeros_like(x)

    def thresholds() -> np.ndarray:
        return np.cumsum(np.concatenate([x[BUCKETS : BUCKETS + 1], np.exp(x[BUCKETS + 1 :])]))

    for step in range(1, ROUNDS + 1):
        t = thresholds()
        score = np.bincount(owner, x[features], len(counts)) * scale
        below = 1 / (1 + np.exp(np.clip(score[:, None] - np.concatenate([[-60.0], t, [60.0]])[None, :], -60, 60)))
        below[:, 0], below[:, -1] = 0, 1
        rows = np.arange(len(grades))
        high, low = below[rows, grades + 1], below[rows, grades]
        p = np.maximum(high - low, 1e-9)
        d_high, d_low = high * (1 - high) / p, low * (1 - low) / p
        g = np.empty_like(x)
        g[:BUCKETS] = np.bincount(features, ((d_high - d_low) * scale)[owner], BUCKETS) / len(grades) + SHRINK * x[:BUCKETS]
        g_cut = np.array([d_low[grades == k + 1].sum() - d_high[grades == k].sum() for k in range(n_grades - 1)]) / len(grades)
        tail = np.cumsum(g_cut[::-1])[::-1]
        g[BUCKETS] = tail[0]
        g[BUCKETS + 1 :] = tail[1:] * np.exp(x[BUCKETS + 1 :])
        m, v = 0.9 * m + 0.1 * g, 0.99 * v + 0.01 * g * g
        x -= RATE * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return Grader(x[:BUCKETS].astype(np.float32), thresholds())


def _rated_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        features, counts = text_features(texts_of(batch))
        lists = pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32), pa.array(features))
        yield pa.RecordBatch.from_arrays([batch["grade"], lists], ["grade", "features"])


def fit_grader(documents: DataFrame, ratings: DataFrame, max_rated: int = MAX_RATED) -> Grader | None:
    """Fit on documents (doc_id, text) that `ratings` (doc_id, grade from 0 up) covers, about `max_rated` at most.

    Ratings without a grade are left out. None if fewer than two grades are found.
    """
    rated = ratings.select("doc_id", F.col("grade").cast("int").alias("grade")).where("grade is not null and doc_id is not null")
    share = min(1.0, max_rated / max(1, rated.count()))
    chosen = rated.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20)))
    # At most about max_rated small rows, whatever the size of the tables.
    rows = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "grade")
    found = rows.mapInArrow(_rated_features, "grade int, features array<int>").toArrow()
    grades = found["grade"].to_numpy()
    if len(np.unique(grades)) < 2:
        return None
    lists = found["features"].combine_chunks()
    return fit_cumulative_link(lists.flatten().to_numpy(), pc.list_value_length(lists).to_numpy(), grades, int(grades.max()) + 1)


def _grade(batches: Iterable[pa.RecordBatch], grader: Grader) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        tail = grader.at_least(grader.scores(*text_features(texts_of(batch))))
        columns = [*batch.columns, pa.array(tail.sum(1)), pa.array(tail[:, -1])]
        yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, "expected_grade", "top_probability"])


def grade_documents(documents: DataFrame, grader: Grader) -> DataFrame:
    """Add `expected_grade` and `top_probability`, the chance of the highest grade, to every document.

    Columns of these names are replaced. Null and empty texts are graded by the thresholds alone; repeated rows are
    graded each.
    """
    rows = documents.drop("expected_grade", "top_probability")
    schema = StructType([*rows.schema, StructField("expected_grade", DoubleType()), StructField("top_probability", DoubleType())])
    return rows.mapInArrow(partial(_grade, grader=grader), schema)
