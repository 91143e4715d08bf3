"""Join documents whose sets of word n-grams have a Jaccard similarity of 0.8 or more.

1. Each text becomes a MinHash signature. Texts with the same words are one node.
2. Nodes that share a band of their signatures are candidates. Their signatures
   are compared a few values at a time, and a pair is dropped once the posterior
   probability that its similarity reaches the threshold falls below a tolerance.
3. The surviving pairs form groups; within each group, the n-gram sets of the
   texts are compared exactly, and every link and every linked group is counted.

Buckets and groups of any size are compared in tiles of bounded size, and only
counts and one link per node leave a task, never all pairs of a group.

Words are lower-cased and split at white space; a text shorter than an n-gram is
one n-gram. Null and empty texts have no n-grams and link with nothing. Rows without
an id link like others; a group of such rows alone has no class id. Rows that repeat
an id count as copies of each other if their texts agree.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopsight.llm.common import MIX, WordHashes, read_table, settled, small_side
from shopsight.llm.groups import by_tile, components, in_tiles, local_roots, tile_pairs, whole_tiles

BANDS, BAND_ROWS = 20, 4  # finds a pair of similarity 0.8 with probability 0.99997
VALUES = BANDS * BAND_ROWS
STEP = 8  # signature values compared before each look at the posterior
TILE = 512


def shingles(words: list[str], size: int, hashes: WordHashes) -> np.ndarray:
    """Sorted distinct hashes of all n-grams of ``size`` words."""
    keys = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    size = min(size, len(words))
    grams = keys[:len(keys) - size + 1].copy()
    for k in range(1, size):
        grams = (grams ^ grams >> np.uint64(29)) * MIX + keys[k:len(keys) - size + 1 + k]
    return np.unique((grams ^ grams >> np.uint64(32)) * MIX)


def node_of(words: list[str]) -> int:
    return xxhash.xxh3_64_intdigest(" ".join(words)) - (1 << 63)


def sketches(words_in_gram: int):
    """A column function: text -> node and signature (both null without words)."""

    @F.pandas_udf("node long, signature binary")
    def sketch(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        random = np.random.default_rng(11)
        factor = random.integers(0, 1 << 31, (VALUES, 1), np.uint32) * np.uint32(2) + np.uint32(1)
        offset = random.integers(0, 1 << 32, (VALUES, 1), np.uint32)
        for texts in batches:
            nodes, signatures = [], []
            for text in texts:
                words = (text or "").lower().split()
                if not words:
                    nodes.append(None), signatures.append(None)
                    continue
                grams = (shingles(words, words_in_gram, hashes) >> np.uint64(32)).astype(np.uint32)
                least = [(grams[i:i + 4096] * factor + offset).min(axis=1) for i in range(0, len(grams), 4096)]
                nodes.append(node_of(words)), signatures.append(np.min(least, axis=0).tobytes())
            yield pd.DataFrame({"node": pd.array(nodes, "Int64"), "signature": pd.Series(signatures, dtype=object)})

    return sketch


def least_matches(threshold: float, tolerance: float) -> np.ndarray:
    """For each number of compared values, the fewest matches at which the similarity
    still reaches the threshold with a posterior probability of ``tolerance``.

    Under a uniform prior, m matches in n values give a Beta(m + 1, n - m + 1)
    posterior, whose tail above t is the chance of at most m hits in n + 1 trials at t.
    """
    def tail(m: int, n: int) -> float:
        return sum(math.comb(n + 1, k) * threshold**k * (1 - threshold) ** (n + 1 - k) for k in range(m + 1))
    return np.array([next(m for m in range(n + 2) if m > n or tail(m, n) >= tolerance) for n in range(VALUES + 1)])


def candidate_links(threshold: float, tolerance: float):
    """For ``mapInPandas``: prune the pairs of each tile; one link for each node that keeps a pair."""
    fewest = least_matches(threshold, tolerance)

    def prune(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in whole_tiles(batches):
            values = np.frombuffer(b"".join(batch["signature"]), np.uint32).reshape(-1, VALUES)
            kept = [(np.empty(0, np.int64),) * 2]
            for left, right in tile_pairs(batch):
                matches = np.zeros(len(left), np.int64)
                for seen in range(0, VALUES, STEP):
                    now = slice(seen, seen + STEP)
                    matches += (values[left, now] == values[right, now]).sum(axis=1)
                    alive = matches >= fewest[seen + STEP]
                    left, right, matches = left[alive], right[alive], matches[alive]
                kept.append((left, right))
            roots = local_roots(len(batch), *(np.concatenate(side) for side in zip(*kept, strict=True)))
            nodes = batch["node"].to_numpy()
            linked = nodes != nodes[roots]
            yield pd.DataFrame({"a": nodes[linked], "b": nodes[roots][linked]}).drop_duplicates()

    return prune


def common_counts(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of all pairwise intersections, by products of incidence matrices."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    grams, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times[column] > 1  # an n-gram of one text alone adds nothing
    owner, column = owner[shared], column[shared]
    column = (np.cumsum(times > 1) - 1)[column]
    out, width = np.zeros((len(sets), len(sets)), np.float64), 4096
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        part = slice(*np.searchsorted(column, [start, start + width]))
        matrix = np.zeros((len(sets), width), np.float32)
        matrix[owner[part], column[part] - start] = 1
        out += matrix @ matrix.T
    return out


def exact_links(threshold: float, words_in_gram: int):
    """For ``mapInPandas``: compare the n-gram sets of each tile exactly. Gives, for each node,
    the number of documents it links with there and one linked node."""

    def verify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for batch in whole_tiles(batches):
            for _, tile in batch.groupby("tile", sort=False):
                sets = [shingles(t.lower().split(), words_in_gram, hashes) for t in tile["text"]]
                sizes = np.fromiter(map(len, sets), np.int64, len(sets))
                common = common_counts(sets)
                half, nodes = tile["half"].to_numpy(), tile["node"].to_numpy()
                linked = common >= threshold * (sizes[:, None] + sizes - common) - 1e-9
                linked &= nodes[:, None] != nodes
                if tile["across"].iloc[0]:
                    linked &= half[:, None] != half
                roots = local_roots(len(tile), *np.nonzero(np.triu(linked)))
                yield pd.DataFrame({"a": nodes, "b": nodes[roots], "links": linked @ tile["copies"].to_numpy(np.int64)})

    return verify


def classified(docs: DataFrame, id_col: str, text_col: str, words_in_gram: int, threshold: float,
               tolerance: float) -> DataFrame:
    """What ``join_similar`` returns, with the hash of the text (``version``) and a name of the group (``root``)."""
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    sketched = settled(texts.select("doc_id", F.xxhash64("text").alias("version"), sketches(words_in_gram)("text").alias("s"))
                       .select("doc_id", "version", "s.*"))
    nodes = settled(sketched.where("node is not null").groupBy("node").agg(
        F.count(F.lit(1)).alias("copies"), F.min("doc_id").alias("first_id"),
        F.min(F.struct("doc_id", "version")).alias("source"), F.first("signature").alias("signature")))

    bands = F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda b: F.xxhash64(
        b, F.substring("signature", b * (4 * BAND_ROWS) + 1, F.lit(4 * BAND_ROWS))))
    buckets = nodes.select("node", F.explode(bands).alias("bucket"))
    crowded = settled(buckets.groupBy("bucket").agg(F.count(F.lit(1)).alias("members")).where("members > 1"))
    meeting = in_tiles(buckets.join(crowded, "bucket"), "bucket", "node", "members", TILE)
    rows = meeting.select("node", "tile", "half", "across").join(nodes.select("node", "signature"), "node")
    groups = components(by_tile(rows).mapInPandas(candidate_links(threshold, tolerance), "a long, b long"))

    sizes = settled(groups.groupBy("root").agg(F.count(F.lit(1)).alias("members")))
    members = settled(groups.join(sizes, "root").join(nodes.select("node", "copies", "source"), "node"))
    # Each node's text is read from one of its rows; of equal rows, one is enough.
    compared = texts.where("text is not null").join(small_side(members), (F.xxhash64("text") == F.col("source.version"))
                                                    & F.col("doc_id").eqNullSafe(F.col("source.doc_id"))).dropDuplicates(["node"])
    tiles = in_tiles(compared.select("node", "root", "members", "copies", "text"), "root", "node", "members", TILE)
    found = settled(by_tile(tiles.select("node", "copies", "text", "tile", "half", "across"))
                    .mapInPandas(exact_links(threshold, words_in_gram), "a long, b long, links long"))
    links = found.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    classes = nodes.select("node", "copies", "first_id").join(components(found), "node", "left").join(links, "node", "left")
    classes = settled(classes.select("node", "first_id", F.coalesce("root", "node").alias("root"),
                                     (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")))
    firsts = classes.groupBy("root").agg(F.min("first_id").alias("class_id"))
    classes = settled(classes.join(firsts, "root").select("node", "root", "class_id", "n_links"))
    return sketched.select("doc_id", "version", "node").join(classes, "node", "left").select(
        "doc_id", F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), "version", "root")


def join_similar(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words_in_gram: int = 5,
                 threshold: float = 0.8, tolerance: float = 1e-5) -> DataFrame:
    """One row per document: ``doc_id``, ``class_id`` (least id of its linked group,
    itself included) and ``n_links`` (other documents it links with directly)."""
    return classified(docs, id_col, text_col, words_in_gram, threshold, tolerance).select("doc_id", "class_id", "n_links")


def without_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words_in_gram: int = 5,
                   threshold: float = 0.8, tolerance: float = 1e-5) -> DataFrame:
    """``docs`` with one row left of each linked group: that of the least id.

    Rows are told apart by id and text, so an id that repeats with an unlike text keeps both.
    Of rows that share the least id, one stays; a row without an id stays if its group has no id."""
    linked = settled(classified(docs, id_col, text_col, words_in_gram, threshold, tolerance).where("n_links > 0"))
    is_first = F.col("doc_id").eqNullSafe(F.col("class_id"))
    firsts = settled(linked.where(is_first).groupBy("root", "doc_id", "version").agg(F.count(F.lit(1)).alias("rows"))
                     .withColumn("turn", F.row_number().over(Window.partitionBy("root").orderBy("version"))))
    repeated = firsts.where("turn = 1 and rows > 1")
    copies = linked.where(~is_first).unionByName(firsts.where("turn > 1"), allowMissingColumns=True)

    key = max(docs.columns, key=len) + "_key"  # a name that no column has

    def matching(rows: DataFrame, how: str) -> DataFrame:
        keys = small_side(settled(rows.select(F.struct("doc_id", "version").alias(key)).distinct()))
        return docs.join(keys, F.col(id_col).eqNullSafe(F.col(f"{key}.doc_id"))
                         & (F.xxhash64(text_col) == F.col(f"{key}.version")), how)
    if repeated.isEmpty():
        return matching(copies, "left_anti")
    once = matching(repeated, "left_semi").dropDuplicates([id_col, text_col])
    return matching(copies.unionByName(repeated, allowMissingColumns=True), "left_anti").unionByName(once)


def run_similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The linked group and the number of links of every document."""
    return join_similar(read_table(spark, sf_dir, "documents"))
