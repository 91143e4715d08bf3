"""Helpers that several operators of this subpackage share."""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsight.session import ensure_checkpoint_dir, scratch_path

# A table with at most this many short rows is small enough to broadcast.
BROADCAST_ROWS = 200_000
MIX = np.uint64(0x9E3779B97F4A7C15)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def settled(df: DataFrame) -> DataFrame:
    """``df`` computed once and stored in the shared checkpoint folder, so that
    later steps neither recompute it nor depend on the executors that made it."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def written(df: DataFrame, label: str) -> DataFrame:
    """Like ``settled``, but as compressed Parquet: for rows that hold much data each."""
    path = scratch_path(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_side(df: DataFrame) -> DataFrame:
    """Mark a stored table of short rows for broadcast if its counted size
    allows; a larger one stays an ordinary join side."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def fold_of(id_col: str | Column, folds: int) -> Column:
    """Stable fold of a row: crc32 of its id as text, modulo ``folds``."""
    col = F.col(id_col) if isinstance(id_col, str) else id_col
    return F.crc32(col.cast("string")) % folds


class WordHashes(dict):
    """word -> 64-bit hash. Remembers a bounded number of words, so that frequent
    words are hashed once per worker."""

    limit = 100_000

    def __missing__(self, word: str) -> int:
        if len(self) >= self.limit:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value


def bucket_of(hashed: np.ndarray, buckets: int) -> np.ndarray:
    """Buckets 1 to ``buckets - 1``; 0 stays free for a special use."""
    return (1 + (hashed >> np.uint64(17)) % np.uint64(buckets - 1)).astype(np.int64)


def word_grams(words: list[str], keys: np.ndarray, sizes: tuple[int, ...], buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of each word (``keys`` are the words' hashes) and of its character
    n-grams with edge marks, and the position of the word that each belongs to."""
    codes = np.frombuffer("".join(f"<{w}>" for w in words).encode("utf-32-le"), np.uint32).astype(np.uint64)
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 2
    owner = np.repeat(np.arange(len(words)), lengths)
    left = np.repeat(np.cumsum(lengths), lengths) - np.arange(len(codes))  # characters up to the word's end
    hashed, owners = [keys], [np.arange(len(words))]
    for size in sizes:
        starts = np.flatnonzero(left >= size)
        gram = codes[starts]
        for k in range(1, size):
            gram = gram * np.uint64(1_000_003) + codes[starts + k]
        hashed.append(gram * MIX)
        owners.append(owner[starts])
    return bucket_of(np.concatenate(hashed), buckets), np.concatenate(owners)


def labelled_texts(docs: DataFrame, labels: DataFrame, label_col: str, per_label: int,
                   id_col: str = "doc_id", text_col: str = "text") -> tuple[DataFrame, dict[int, int]]:
    """A training sample (``id``, ``text``, ``label``) and the number of rows that each label has in all.

    Takes at most ``per_label`` rows of each of the labels 0 and 1, chosen by a
    hash of the id, and reads the whole texts of those rows alone. A row without
    an id, a label or a document is left out; a null text counts as empty.
    """
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).where(
        F.col("id").isNotNull() & F.col("label").isin(0, 1))
    sizes = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    parts = [known.where(F.col("label") == v).orderBy(F.xxhash64("id"), "id").limit(per_label) for v in (0, 1)]
    chosen = F.broadcast(parts[0].unionByName(parts[1]))  # at most 2 * per_label pairs of numbers
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return texts.join(chosen, "id").select("id", "text", "label"), sizes


def fitted(sample: DataFrame, train: Callable[[list[str], np.ndarray], object]):
    """What ``train`` makes of the texts and labels of a bounded sample, in one task of the cluster."""

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat(list(batches) or [pd.DataFrame({"id": [], "text": [], "label": []})])
        rows = rows.sort_values(["id", "label", "text"])
        yield pd.DataFrame({"model": [pickle.dumps(train(rows["text"].tolist(), rows["label"].to_numpy(int)))]})

    model = sample.repartition(1).mapInPandas(fit, "model binary").first()
    return pickle.loads(model[0]) if model else train([], np.empty(0, int))


def prior_shift(labels: np.ndarray, sizes: dict[int, int]) -> float:
    """What to add to a log-odds learnt on the sample to fit the labels' true shares."""
    have = np.bincount(labels, minlength=2)
    if min(sizes.get(0, 0), sizes.get(1, 0), *have) == 0:
        return 0.0
    return math.log(sizes[1] / sizes[0]) - math.log(have[1] / have[0])
