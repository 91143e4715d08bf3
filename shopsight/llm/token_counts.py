"""Count the tokens of texts without encoding them.

A tokenizer splits a text into pre-tokens and encodes each by itself. So each
text becomes a table of its pre-tokens and their frequencies, every distinct
pre-token is encoded once, and a text's count is the sum of frequency times
number of pieces.

The pre-tokens that occur in most texts get their counts first, and these go to
all workers; this only saves moving them, the result is the same without.
All other frequencies are dealt out by pre-token, so that each distinct one is
encoded in one task and joined to its frequencies there.

A null text counts as empty and has no tokens. Identical rows count alike, and
each stays a row.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator

import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shopsight.llm.common import read_table, settled

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SHORT = 40


class Splitter:
    """Splits texts into pre-tokens as a byte-level tokenizer does; a special token's string stays one."""

    def __init__(self, special: list[str], pattern: str = PATTERN):
        self.find = regex.compile(pattern).findall
        longest_first = sorted(map(regex.escape, special), key=len, reverse=True)
        self.special = regex.compile(f"({'|'.join(longest_first)})") if special else None

    def split(self, text: str) -> list[str]:
        if self.special is None or not self.special.search(text):
            return self.find(text)
        parts = self.special.split(text)
        return [p for k, part in enumerate(parts) for p in ([part] if k % 2 else self.find(part))]


class Pieces:
    """Counts the pieces of pre-tokens."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks use the cores already
        self.tokenizer = Tokenizer.from_str(definition)

    def special(self) -> list[str]:
        return [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]

    def count(self, pieces: list[str]) -> list[int]:
        encode = self.tokenizer.encode_batch_fast
        return [len(e) for k in range(0, len(pieces), 2000) for e in encode(pieces[k:k + 2000], add_special_tokens=False)]


def common_pieces(texts: DataFrame, special: list[str], most: int) -> list[str]:
    """The pre-tokens that occur in most texts: up to ``most``, none longer than ``SHORT`` characters.

    Every text is split. Each task sums up what it sees more than once, so that rare
    pre-tokens stay where they are. The cut is found from a histogram of frequencies."""

    def seen(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        split, counts = Splitter(special).split, Counter()

        def repeated() -> pd.DataFrame:
            found = [(p, n) for p, n in counts.items() if n > 1 and len(p) <= SHORT]
            counts.clear()
            return pd.DataFrame(found, columns=["piece", "n"])
        for batch in batches:
            for text in batch["text"]:
                counts.update(set(split(text)))
                if len(counts) > 500_000:
                    yield repeated()
        yield repeated()

    totals = texts.select("text").mapInPandas(seen, "piece string, n long").groupBy("piece").agg(F.sum("n").alias("n"))
    found = settled(totals.select("piece", F.floor(8 * F.log2("n")).alias("level")))
    room, least = most, None
    for row in found.groupBy("level").count().orderBy(F.col("level").desc()).collect():  # a few hundred levels at most
        room -= row["count"]
        if room < 0:
            break
        least = row["level"]
    return [] if least is None else found.where(F.col("level") >= least).toPandas()["piece"].tolist()


def count_tokens(docs: DataFrame, definition: str, id_col: str = "doc_id", text_col: str = "text",
                 most_common: int = 300_000) -> DataFrame:
    """One row per document: ``doc_id``, ``n_bytes`` and ``n_tokens`` under the tokenizer
    whose JSON ``definition`` is given."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    texts = docs.select(F.col(id_col).alias("doc_id"), text.alias("text"))
    spark = docs.sparkSession
    pieces = Pieces(definition)
    special = pieces.special()
    common = common_pieces(texts, special, most_common)
    common_ones = spark.sparkContext.broadcast(dict(zip(common, pieces.count(common), strict=True)))  # short entries
    tokenizer = spark.sparkContext.broadcast(definition)

    @F.pandas_udf("known long, pieces array<string>, times array<int>")
    def frequencies(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        common, split = common_ones.value, Splitter(special).split
        for texts in batches:
            for start in range(0, len(texts), 500):
                found = [Counter(split(t)) for t in texts[start:start + 500]]
                pieces = [[p for p in f if p not in common] for f in found]
                yield pd.DataFrame({
                    "known": [sum(n * common.get(p, 0) for p, n in f.items()) for f in found], "pieces": pieces,
                    "times": [[f[p] for p in rest] for f, rest in zip(found, pieces, strict=True)]})

    @F.pandas_udf("long")
    def pieces_in(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoded, counts = Pieces(tokenizer.value), {None: 1}  # without a pre-token, it is a sum already
        for pieces in batches:
            if len(counts) > 200_000:
                counts = {None: 1}
            new = list(set(pieces).difference(counts))
            counts.update(zip(new, encoded.count(new), strict=True))
            yield pd.Series([counts[p] for p in pieces], dtype="int64")

    # A document's first row holds the sum of its common pre-tokens; each other row holds one more pre-token.
    split = texts.select("doc_id", F.xxhash64("text").alias("check"), F.octet_length("text").cast("long").alias("n_bytes"),
                         frequencies("text").alias("f"))
    first = F.struct(F.lit(None).cast("string").alias("piece"), F.col("f.known").alias("times"),
                     F.col("n_bytes").alias("n_bytes"), F.lit(1).alias("documents"))
    others = F.transform(F.arrays_zip("f.pieces", "f.times"), lambda x: F.struct(
        x["pieces"].alias("piece"), x["times"].cast("long").alias("times"), F.lit(0).cast("long").alias("n_bytes"),
        F.lit(0).alias("documents")))
    rows = split.select("doc_id", "check", F.explode(F.concat(F.array(first), others)).alias("x")).select(
        "doc_id", "check", "x.*")
    dealt = rows.repartition(F.coalesce(F.hash("piece", F.lit(0)) + F.when(F.col("piece").isNotNull(), 0),
                                        F.hash("doc_id", "check")))
    sums = dealt.withColumn("tokens", F.col("times") * pieces_in("piece")).groupBy("doc_id", "check").agg(
        F.sum("tokens").alias("n_tokens"), F.sum("n_bytes").alias("n_bytes"), F.sum("documents").alias("documents"))
    # Identical rows were summed together; each gets its part again.
    return sums.select("doc_id", (F.col("n_bytes") / F.col("documents")).cast("long").alias("n_bytes"),
                       (F.col("n_tokens") / F.col("documents")).cast("long").alias("n_tokens"),
                       F.explode(F.sequence(F.lit(1).cast("long"), "documents")).alias("copy")).drop("copy")


def tokenizer_json(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer's definition, read from ``folder`` (default: TOKENIZER_DIR)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def run_token_counts(spark: SparkSession, sf_dir: str, limit: int = 512) -> DataFrame:
    """Bytes and tokens of every document, and whether the tokens exceed ``limit``."""
    counts = count_tokens(read_table(spark, sf_dir, "documents"), tokenizer_json())
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
