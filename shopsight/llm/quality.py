"""Quality classifier over learned subword embeddings.

A document is the average of its units: every word (itself the average of the
vectors of the word and its character n-grams) and every pair of neighbouring
words. A pair that occurred earlier in the text counts as the unit "repeated".
All vectors live in one hashed table, learned together with a softmax output by
stochastic gradient descent. Because the output is linear in the average, the
fitted table folds into one number per bucket, and that small array is all that
scoring ships to the workers.

Null and empty texts have no units and get the score of the labels' shares.
Repeated rows score alike. Extra columns pass through untouched.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsight.llm.common import (MIX, WordHashes, bucket_of, fitted, fold_of, labelled_texts, prior_shift, read_table,
                                  word_grams)

BUCKETS = 1 << 18
REPEATED = 0  # bucket of a word pair seen before in the same text


def pair_buckets(keys: np.ndarray) -> np.ndarray:
    """Bucket of each pair of neighbouring words; repeats get ``REPEATED``."""
    pairs = keys[:-1] * MIX ^ keys[1:]
    buckets = bucket_of(pairs, BUCKETS)
    again = np.ones(len(pairs), bool)
    again[np.unique(pairs, return_index=True)[1]] = False
    buckets[again] = REPEATED
    return buckets


def units(text: str, hashes: WordHashes) -> tuple[np.ndarray, np.ndarray]:
    """Distinct buckets of a text and their shares of its average."""
    words = text.split()
    if not words:
        return np.empty(0, np.int64), np.empty(0)
    keys = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    kinds, first, times = np.unique(keys, return_index=True, return_counts=True)
    ids, owner = word_grams([words[i] for i in first], kinds, (3, 4), BUCKETS)
    pairs = pair_buckets(keys)
    ids = np.concatenate([ids, pairs])
    shares = np.append((times / np.bincount(owner))[owner], np.ones(len(pairs))) / (len(words) + len(pairs))
    ids, at = np.unique(ids, return_inverse=True)
    return ids.astype(np.int32), np.bincount(at, shares).astype(np.float32)


@dataclass
class QualityModel:
    """One weight per bucket and a bias; both give the log-odds of label 1."""

    weights: np.ndarray
    bias: float

    def scorer(self, spark: SparkSession):
        """A column function: text -> score between 0 and 1."""
        shared = spark.sparkContext.broadcast((self.weights, self.bias))  # BUCKETS numbers, 1 MB

        @F.pandas_udf("double")
        def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            scorer = Scorer(*shared.value)
            for texts in batches:
                yield pd.Series(scorer.score(texts), dtype="float64")

        return score


class Scorer:
    """Scores texts in one worker; remembers the mean weights of a bounded number of words."""

    def __init__(self, weights: np.ndarray, bias: float):
        self.weights, self.bias = weights, bias
        self.hashes, self.means = WordHashes(), {}

    def log_odds(self, text: str) -> float:
        words = text.split()
        if not words:
            return self.bias
        keys = np.fromiter(map(self.hashes.__getitem__, words), np.uint64, len(words))
        if len(self.means) > WordHashes.limit:
            self.means.clear()
        if new := list(set(words).difference(self.means)):
            ids, owner = word_grams(new, np.fromiter(map(self.hashes.__getitem__, new), np.uint64, len(new)), (3, 4), BUCKETS)
            means = np.bincount(owner, self.weights[ids]) / np.bincount(owner)
            self.means.update(zip(new, means.tolist(), strict=True))
        total = sum(map(self.means.__getitem__, words)) + float(self.weights[pair_buckets(keys)].sum())
        return self.bias + total / (2 * len(words) - 1)

    def score(self, texts) -> np.ndarray:
        odds = np.array([self.log_odds(t or "") for t in texts], float)
        return 1 / (1 + np.exp(-np.clip(odds, -50, 50)))


def train(texts: list[str], labels: np.ndarray, shift: float = 0.0, size: int = 8, passes: int = 5,
          rate: float = 0.3, seed: int = 7) -> QualityModel:
    """Fit the vectors and the output; ``shift`` corrects the sample's label shares.

    Without both labels in the sample every text scores the same: 0.5 for an empty
    sample, else nearly the one label seen."""
    if len(set(labels.tolist())) < 2:
        only = {0: -5.0, 1: 5.0}.get(int(labels[0]), 0.0) if len(labels) else 0.0
        return QualityModel(np.zeros(BUCKETS, np.float32), only)
    rng, hashes = np.random.default_rng(seed), WordHashes()
    rows = [units(t, hashes) for t in texts]
    vectors = rng.uniform(-1 / size, 1 / size, (BUCKETS, size)).astype(np.float32)
    output = np.zeros((size, 2), np.float32)
    bias = np.zeros(2, np.float32)
    steps, done = passes * len(rows), 0
    for _ in range(passes):
        for i in rng.permutation(len(rows)):
            ids, shares = rows[i]
            step = rate * (1 - done / steps)
            done += 1
            hidden = shares @ vectors[ids] if len(ids) else np.zeros(size, np.float32)
            odds = hidden @ output + bias
            error = np.exp(odds - odds.max())
            error /= error.sum()
            error[labels[i]] -= 1
            back = output @ error
            output -= step * np.outer(hidden, error).astype(np.float32)
            bias -= step * error.astype(np.float32)
            if len(ids):
                # scaled so that the text's average moves by one step, however many buckets share it
                vectors[ids] -= (step / (shares @ shares) * shares[:, None] * back).astype(np.float32)
    return QualityModel((vectors @ (output[:, 1] - output[:, 0])).astype(np.float32),
                        float(bias[1] - bias[0]) + shift)


def fit_quality(docs: DataFrame, labels: DataFrame, label_col: str = "quality", per_label: int = 3000,
                id_col: str = "doc_id", text_col: str = "text") -> QualityModel:
    """Learn from at most ``per_label`` whole texts of each label."""
    sample, sizes = labelled_texts(docs, labels, label_col, per_label, id_col, text_col)
    return fitted(sample, lambda texts, found: train(texts, found, prior_shift(found, sizes)))


def quality_model(spark: SparkSession, sf_dir: str) -> QualityModel:
    """The model of the stored labels, learned outside the held-out fifth."""
    labels = read_table(spark, sf_dir, "labels").where(fold_of("doc_id", 5) != 0)
    return fit_quality(read_table(spark, sf_dir, "documents"), labels)


def accepted(score: Column, least: float = 0.3) -> Column:
    return score >= F.lit(least)


def run_quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with its quality score and whether it was held out."""
    score = quality_model(spark, sf_dir).scorer(spark)
    scored = read_table(spark, sf_dir, "documents").select("doc_id", score("text").alias("score"))
    return scored.select("doc_id", F.coalesce(fold_of("doc_id", 5) == 0, F.lit(False)).alias("held_out"), "score",
                         accepted(F.col("score")).cast("int").alias("predicted"))
