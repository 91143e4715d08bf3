"""Toxicity classifier: logistic regression fitted by FTRL-proximal.

The features of a text are its distinct lower-cased words, pairs of neighbouring
words and pairs with one word between them, hashed into one table. Every
coordinate has its own learning rate, and the L1 term keeps all but the telling
coordinates at exactly zero, so that only the few others are broadcast.

Null and empty texts have no features and get the score of the bias. Repeated
rows score alike. Extra columns pass through untouched.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsight.llm.common import MIX, WordHashes, fitted, fold_of, labelled_texts, read_table

BITS = 20
WORDS = re.compile(r"\w+")
SHIFT = np.uint64(64 - BITS)


def features(text: str, hashes: WordHashes) -> np.ndarray:
    """Distinct hashed words, word pairs and pairs that skip a word."""
    words = WORDS.findall(text.lower())
    keys = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    near = (keys[:-1] * MIX ^ keys[1:]) * MIX
    skip = (keys[:-2] * MIX + keys[2:]) * MIX
    return np.unique(np.concatenate([keys >> SHIFT, near >> SHIFT, skip >> SHIFT]).astype(np.int32))


@dataclass
class ToxicityModel:
    """Coordinates that are not zero, their weights, and the bias."""

    ids: np.ndarray
    values: np.ndarray
    bias: float

    def scorer(self, spark: SparkSession):
        """A column function: text -> probability that it is toxic."""
        shared = spark.sparkContext.broadcast((self.ids, self.values, self.bias))  # fewer than 2 ** BITS pairs

        @F.pandas_udf("double")
        def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            ids, values, bias = shared.value
            weights, hashes = np.zeros(1 << BITS), WordHashes()
            weights[ids] = values
            for texts in batches:
                odds = np.array([weights[features(t or "", hashes)].sum() for t in texts], float) + bias
                yield pd.Series(1 / (1 + np.exp(-np.clip(odds, -50, 50))), dtype="float64")

        return score


def train(texts: list[str], labels: np.ndarray, passes: int = 6, alpha: float = 3.0,
          beta: float = 1.0, l1: float = 10.0, l2: float = 0.1, seed: int = 5) -> ToxicityModel:
    """Fit the weights in ``passes`` over the sample.

    Without both labels in the sample, every text scores 0.5 if the sample is empty
    and close to the one label seen otherwise."""
    if len(set(labels.tolist())) < 2:
        only = {0: -5.0, 1: 5.0}.get(int(labels[0]), 0.0) if len(labels) else 0.0
        return ToxicityModel(np.empty(0, np.int64), np.empty(0), only)
    hashes, rng = WordHashes(), np.random.default_rng(seed)
    rows = [np.append(features(t, hashes), 1 << BITS) for t in texts]  # the last coordinate is the bias
    z, n = np.zeros((1 << BITS) + 1), np.zeros((1 << BITS) + 1)
    cost = np.full(len(z), l1)
    cost[-1] = 0.0

    def weights(ids):
        zi = z[ids]
        shrunk = np.sign(zi) * np.maximum(np.abs(zi) - cost[ids], 0)
        return -shrunk / ((beta + np.sqrt(n[ids])) / alpha + l2)

    weight = len(labels) / (2 * np.bincount(labels))  # both labels count the same
    for _ in range(passes):
        for i in rng.permutation(len(rows)):
            ids = rows[i]
            w = weights(ids)
            gradient = weight[labels[i]] * (1 / (1 + np.exp(-np.clip(w.sum(), -50, 50))) - labels[i])
            grown = n[ids] + gradient * gradient
            z[ids] += gradient - (np.sqrt(grown) - np.sqrt(n[ids])) / alpha * w
            n[ids] = grown
    final = weights(np.arange(len(z)))
    ids = np.flatnonzero(final[:-1])
    return ToxicityModel(ids, final[ids], float(final[-1]))


def fit_toxicity(docs: DataFrame, labels: DataFrame, label_col: str = "toxic", per_label: int = 6000,
                 id_col: str = "doc_id", text_col: str = "text") -> ToxicityModel:
    """Learn from at most ``per_label`` whole texts of each label."""
    sample, _ = labelled_texts(docs, labels, label_col, per_label, id_col, text_col)
    return fitted(sample, train)


def toxicity_model(spark: SparkSession, sf_dir: str) -> ToxicityModel:
    """The model of the stored labels, learned outside the held-out fifth."""
    labels = read_table(spark, sf_dir, "labels").where(fold_of("doc_id", 5) != 0)
    return fit_toxicity(read_table(spark, sf_dir, "documents"), labels)


def rejected(score: Column, least: float = 0.5) -> Column:
    return score >= F.lit(least)


def run_toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with its toxicity score and whether it was held out."""
    score = toxicity_model(spark, sf_dir).scorer(spark)
    scored = read_table(spark, sf_dir, "documents").select("doc_id", score("text").alias("score"))
    return scored.select("doc_id", F.coalesce(fold_of("doc_id", 5) == 0, F.lit(False)).alias("held_out"), "score",
                         rejected(F.col("score")).cast("int").alias("predicted"))
