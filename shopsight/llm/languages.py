"""Predict languages of documents that may mix several.

Every language has the probabilities of hashed words and character n-grams,
learned from labelled texts. Given them, expectation-maximisation estimates which
share of a document's words each language wrote. A further language is accepted
only if it raises the log-likelihood by more than a penalty that grows with the
length of the document; the document's language is the largest of the set.

A null text, or one without a letter, is ``und`` with score 0, and so is every
text if nothing was learned. Languages and rows may repeat. Ties go to the
language that comes first by code point.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopsight.llm.common import WordHashes, fold_of, read_table, settled, word_grams

BUCKETS = 1 << 16
GRAMS = (1, 2, 3)
ROUNDS = 12
LETTERS = regex.compile(r"\p{L}+")


def words_of(text: str | None) -> tuple[list[str], np.ndarray]:
    """Distinct lower-cased words of letters, and how often each occurs."""
    words = LETTERS.findall((text or "").lower())
    found: dict[str, int] = dict.fromkeys(words, 0)
    for word in words:
        found[word] += 1
    return list(found), np.fromiter(found.values(), float, len(found))


def keys_of(words: list[str], hashes: WordHashes) -> np.ndarray:
    return np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))


def gram_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For ``mapInPandas``: occurrences of each n-gram bucket by language."""
    hashes, totals = WordHashes(), {}
    for batch in batches:
        for text, lang in zip(batch["text"], batch["lang"], strict=True):
            words, times = words_of(text)
            if words:
                ids, owner = word_grams(words, keys_of(words, hashes), GRAMS, BUCKETS)
                totals.setdefault(lang, np.zeros(BUCKETS))
                totals[lang] += np.bincount(ids, times[owner], BUCKETS)
    for lang, counts in totals.items():
        ids = np.flatnonzero(counts)
        yield pd.DataFrame({"lang": lang, "bucket": ids, "n": counts[ids]})


def shares(likelihoods: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, float]:
    """Each language's share of the words and the log-likelihood of the mixture, by
    expectation-maximisation. ``likelihoods``: log-likelihood by word and language."""
    top = likelihoods.max(axis=1)
    scaled = np.exp(likelihoods - top[:, None])
    part = np.full(likelihoods.shape[1], 1 / likelihoods.shape[1])
    for _ in range(ROUNDS):
        part = part * ((times / (scaled @ part)) @ scaled) / times.sum()
    return part, float(times @ (np.log(scaled @ part) + top))


@dataclass
class LanguageModel:
    """Languages in order, and the log-probability of each n-gram bucket in each."""

    languages: list[str]
    logs: np.ndarray

    def mixture(self, text: str | None, known: dict[str, np.ndarray], hashes: WordHashes,
                penalty: float = 6.0) -> dict[str, float]:
        """The languages of a text and their shares, largest first."""
        words, times = words_of(text)
        if not words or not self.languages:
            return {}
        if len(known) > WordHashes.limit:
            known.clear()
        if new := [w for w in words if w not in known]:
            ids, owner = word_grams(new, keys_of(new, hashes), GRAMS, BUCKETS)
            order = np.argsort(owner, kind="stable")
            starts = np.searchsorted(owner[order], np.arange(len(new)))
            known.update(zip(new, np.add.reduceat(self.logs[ids[order]], starts), strict=True))
        likelihoods = np.array([known[w] for w in words])
        alone = times @ likelihoods
        best, reached = [int(alone.argmax())], float(alone.max())
        part, whole = shares(likelihoods, times)
        cost, result = penalty * np.log(times.sum() + 1), np.ones(1)
        for more in np.argsort(-part, kind="stable"):
            if whole - reached <= cost:  # no larger set can gain enough
                break
            if more in best:
                continue
            new_part, value = shares(likelihoods[:, [*best, more]], times)
            if value - reached > cost:
                best, result, reached = [*best, int(more)], new_part, value
        order = sorted(range(len(best)), key=lambda k: (-result[k], best[k]))
        return {self.languages[best[k]]: float(result[k]) for k in order}

    def predictor(self, spark: SparkSession):
        """A column function: text -> language, score (its share) and all accepted languages."""
        shared = spark.sparkContext.broadcast(self)  # a quarter of a MB for each language

        @F.pandas_udf("lang_pred string, score double, languages array<string>")
        def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            model, known, hashes = shared.value, {}, WordHashes()
            for texts in batches:
                found = [model.mixture(t, known, hashes) for t in texts]
                yield pd.DataFrame({"lang_pred": [next(iter(m), "und") for m in found],
                                    "score": [min(1.0, next(iter(m.values()), 0.0)) for m in found],
                                    "languages": [list(m) for m in found]})

        return predict


def fit_languages(docs: DataFrame, per_language: int = 1500, id_col: str = "doc_id", text_col: str = "text",
                  lang_col: str = "lang") -> LanguageModel:
    """Learn from at most ``per_language`` whole texts of each language, chosen by a hash of the id."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    rows = rows.where("id is not null and text is not null and lang is not null")
    place = F.xxhash64("id")
    chosen = rows.select("id", "lang", F.pmod(place, F.lit(1000)).alias("part"))
    for group in (["lang", "part"], ["lang"]):  # first within parts, so that no task sorts a whole language
        turn = F.row_number().over(Window.partitionBy(*group).orderBy(place, "id"))
        chosen = chosen.withColumn("turn", turn).where(F.col("turn") <= per_language)
    chosen = settled(chosen.select("id", "lang").distinct())
    sample = rows.join(F.broadcast(chosen), ["id", "lang"])  # per_language short rows for each language
    counts = sample.select("lang", "text").mapInPandas(gram_counts, "lang string, bucket int, n double")
    found = counts.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(found["lang"].unique())
    table = np.full((BUCKETS, len(languages)), 0.1)
    table[found["bucket"], found["lang"].map({v: k for k, v in enumerate(languages)}).astype(int)] += found["n"]
    return LanguageModel(languages, np.log(table / table.sum(axis=0)).astype(np.float32))


def run_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The predicted language of every document, learned outside the held-out quarter."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = F.coalesce(fold_of("doc_id", 4) == 2, F.lit(False))
    predict = fit_languages(docs.where(~held_out)).predictor(spark)
    found = docs.select("doc_id", predict("text").alias("p"))
    return found.select("doc_id", held_out.alias("held_out"), "p.lang_pred", "p.score", "p.languages")
