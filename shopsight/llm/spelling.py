"""Group spelling variants: words of a corpus that differ by one letter.

1. Words are counted over all texts, partly before they are moved.
2. Each word's letter pairs (bigrams) are ordered, rarest first. One edit changes at most
   two of them, so two near words share one of each other's first three: the prefix.
3. Of the prefix, two bigrams that don't overlap are chosen by dynamic programming over
   their places, so that they are as rare as possible: the pivots. One edit spares one of
   them. So the word whose prefix ends first in the order has a pivot in the other's prefix.
4. Pivots meet equal bigrams of other words' prefixes only where one edit can bring them,
   by their places and the words' lengths; edit distance decides.

Then every word may take the form of a much more frequent near word, and forms are followed
to their root.

A null text has no words; repeated rows count each. An
empty table gives no words. Letters are A to Z in both cases and U+00C0 to U+00FF.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsight.llm.common import settled

LETTERS = r"[A-Za-zÀ-ÿ]+"
PREFIX = 3  # one edit changes at most two bigrams
# How one edit moves a bigram that it spares: (shift of its place, change of the word's length).
MOVES = [(0, 0), (0, 1), (1, 1), (0, -1), (-1, -1)]


def word_rows(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row (``doc_id``, ``word``) per run of letters of each text, with only A to Z lower-cased."""
    plain = F.translate(text_col, string.ascii_uppercase, string.ascii_lowercase)
    return docs.select(F.col(id_col).alias("doc_id"), F.explode(F.regexp_extract_all(plain, F.lit(LETTERS), F.lit(0))).alias("word"))


def count_words(words: DataFrame, shortest: int = 6, least: int = 5) -> DataFrame:
    """``word`` and its number ``n`` over the rows of ``words``: those of at least ``shortest`` letters
    that occur ``least`` times or more."""
    return (words.where(F.length("word") >= shortest).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") >= least))


def pivots(places: np.ndarray, weights: np.ndarray, wanted: int = 2) -> list[int]:
    """Which of the bigrams at ascending ``places`` to choose: ``wanted`` that don't overlap, of least weight."""
    best = [(0, [])] + [None] * wanted  # the best choice of each number of bigrams so far
    before = [list(best)]
    for k, (place, weight) in enumerate(zip(places.tolist(), weights.tolist(), strict=True)):
        apart = before[k] if not k or places[k - 1] < place - 1 else before[k - 1]  # choices that end before this place
        best = [best[0], *(min((c for c in (best[n], apart[n - 1] and (apart[n - 1][0] + weight, apart[n - 1][1] + [k])) if c),
                               default=None) for n in range(1, wanted + 1))]
        before.append(list(best))
    return best[wanted][1]


def signatures(counts: dict[str, int]):
    """A column function: word -> its prefix and pivots as bigrams with places, and the order of the prefix's last."""
    order = {gram: k for k, gram in enumerate(sorted(counts, key=lambda g: (counts[g], g)))}

    @F.pandas_udf("prefix array<struct<gram:int,place:int>>, pivots array<struct<gram:int,place:int>>, last int")
    def sign(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for words in batches:
            rows = []
            for word in words:
                grams = np.array([order[word[k:k + 2]] for k in range(len(word) - 1)])
                last = np.sort(grams)[PREFIX - 1]
                prefix = np.flatnonzero(grams <= last)  # with all that equal the last one
                chosen = prefix[pivots(prefix, grams[prefix])]
                rows.append(([{"gram": grams[k], "place": k} for k in prefix],
                             [{"gram": grams[k], "place": k} for k in chosen], last))
            yield pd.DataFrame(rows, columns=["prefix", "pivots", "last"])

    return sign


def near_words(words: DataFrame) -> DataFrame:
    """All pairs (``word``, ``near``) of distinct ``word`` values of at least four letters that differ by one
    inserted, deleted or replaced letter; each pair in both directions."""
    grams = F.transform(F.sequence(F.lit(1), F.length("word") - 1), lambda k: F.substring("word", k, F.lit(2)))
    # At most one row for each two of the 90 letters.
    counts = {r["gram"]: r["n"] for r in words.select(F.explode(grams).alias("gram")).groupBy("gram").agg(
        F.count(F.lit(1)).alias("n")).collect()}
    signed = settled(words.select("word", F.length("word").alias("size"), signatures(counts)("word").alias("s"))
                     .select("word", "size", "s.*"))
    moved = F.array(*(F.struct(F.lit(a).alias("shift"), F.lit(b).alias("longer")) for a, b in MOVES))
    left = (signed.select("word", "size", "last", F.explode("pivots").alias("p"))
            .select("*", F.explode(moved).alias("m"))
            .select("word", "last", F.col("p.gram").alias("gram"), (F.col("p.place") + F.col("m.shift")).alias("place"),
                    (F.col("size") + F.col("m.longer")).alias("size")))
    right = signed.select(F.col("word").alias("near"), F.col("last").alias("near_last"), "size", F.explode("prefix").alias("p"))
    right = right.select("near", "near_last", "size", "p.gram", "p.place")
    found = (left.join(right, ["gram", "place", "size"])
             .where((F.col("last") <= F.col("near_last")) & (F.levenshtein("word", "near", 1) == 1))
             .select(F.least("word", "near").alias("a"), F.greatest("word", "near").alias("b")).distinct())
    both = F.explode(F.array(F.struct(F.col("a").alias("word"), F.col("b").alias("near")),
                             F.struct(F.col("b").alias("word"), F.col("a").alias("near"))))
    return found.select(both.alias("x")).select("x.*")


def spelling_forms(counted: DataFrame, ratio: int = 5) -> DataFrame:
    """``word`` and ``n`` of ``counted`` with ``n_near`` (number of near words), ``form`` (the most frequent near word
    if it is ``ratio`` times as frequent; ties go to the first in code-point order), ``form_n``, and the ``root`` that
    forms lead to (the word itself without a form)."""
    counted = settled(counted.select("word", "n"))
    others = counted.select(F.col("word").alias("near"), F.col("n").alias("near_n"))
    best = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form")))
    near = settled(near_words(counted).join(others, "near").groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), best.alias("best")))
    frequent = -F.col("best.less") >= ratio * F.col("n")
    found = settled(counted.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(frequent, F.col("best.form")).alias("form"), F.when(frequent, -F.col("best.less")).alias("form_n")))
    steps = settled(found.where("form is not null").select("word", F.col("form").alias("root")))
    while True:  # each round doubles the steps taken; frequencies grow by ``ratio`` with each, so few are needed
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if steps.join(further, "root", "left_semi").isEmpty():
            break
        steps = settled(steps.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")))
    return found.join(steps, "word", "left").select("word", "n", "n_near", "form", "form_n", F.coalesce("root", "word").alias("root"))
