"""Align the tokens of two tokenizers over a corpus.

Two tokens of a text are linked if their byte ranges overlap. The operator counts how
often each pair of ids is linked in the whole corpus, and tells for every document how
its own links fare by these counts.

1. Each text is encoded by both tokenizers, and every task sums up the pairs it sees.
2. The distinct pairs get a minimal perfect hash: a table of bits per level, in which a
   pair keeps the place that it has for itself, or else tries the next level. The number
   of set bits before a pair's own is its index.
3. Each task's sums become dense vectors under this index, which are added up in a tree.
   The distinct pairs are kept beside the sums, so a lookup verifies its key.
4. The documents are aligned once more, from their stored ids, and look up their pairs.

Pairs are dealt to shards by the second id, so that one shard knows all partners of an id.
The tables go to all workers if their measured size allows; larger ones are joined to the
documents' pairs instead, with the same result.

A text that is null, empty, or not kept byte for byte by both tokenizers has no tokens and
no links: its numbers are 0 and its groups ''. Identical rows count each; an empty table
gives no rows.
"""

from __future__ import annotations

import itertools
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsight.llm.common import MIX, read_table, settled, written
from shopsight.llm.token_counts import tokenizer_json
from shopsight.llm.token_ids import ByteLevelIds, PieceIds, blocks

SHARDS = 64
BRANCH = 16  # tasks whose vectors meet in the first round of the sum
HALF = np.uint64(32)


class PairHash:
    """A minimal perfect hash of distinct 64-bit keys, in as many levels as it takes."""

    def __init__(self, keys: np.ndarray):
        self.levels, given = [], 0
        while len(keys):
            words = len(keys) // 32 + 1  # twice as many bits as keys
            place = self.places(keys, len(self.levels), 64 * words)
            alone = np.bincount(place, minlength=64 * words) == 1
            bits = np.packbits(alone, bitorder="little").view(np.uint64)
            set_bits = np.bitwise_count(bits).astype(np.int64)
            self.levels.append((bits, given + np.cumsum(set_bits) - set_bits))
            given += int(set_bits.sum())
            keys = keys[~alone[place]]

    @staticmethod
    def places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        mixed = (keys + np.uint64(level + 1)) * MIX
        mixed = (mixed ^ mixed >> HALF) * MIX
        return ((mixed >> HALF) * np.uint64(size) >> HALF).astype(np.int64)

    def index(self, keys: np.ndarray) -> np.ndarray:
        """The index of each key; that of a key outside the hashed ones is arbitrary."""
        out, open_ones = np.zeros(len(keys), np.int64), np.arange(len(keys))
        for level, (bits, before) in enumerate(self.levels):
            place = self.places(keys, level, 64 * len(bits))
            word, shift = bits[place >> 6], (place & 63).astype(np.uint64)
            found = (word >> shift & np.uint64(1)).astype(bool)
            lower = word & ((np.uint64(1) << shift) - np.uint64(1))
            index = before[place >> 6] + np.bitwise_count(lower)
            out[open_ones[found]] = index[found]
            keys, open_ones = keys[~found], open_ones[~found]
            if not len(keys):
                break
        return out


class PairTable:
    """Totals of pairs, found by their perfect hash and verified by key."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        self.hash = PairHash(keys)
        index = self.hash.index(keys)
        self.keys, self.values = np.empty_like(keys), np.empty_like(values)
        self.keys[index], self.values[index] = keys, values

    def get(self, keys: np.ndarray) -> np.ndarray:
        if not len(self.keys):
            return np.zeros(len(keys), np.int64)
        index = self.hash.index(keys)
        return np.where(self.keys[index] == keys, self.values[index], 0)


def pair_key(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return a.astype(np.uint64) << HALF | b


class Alignment:
    """The tokens of a batch of texts, laid end to end: texts end where both sides have a token's end,
    so neither groups nor links cross from one text to the next."""

    def __init__(self, batch: pd.DataFrame, sizes_a: np.ndarray, sizes_b: np.ndarray):
        self.a, self.b = (np.frombuffer(b"".join(batch[c]), "<u4") for c in ("a", "b"))
        self.counts_a, self.counts_b = (batch[c].map(len).to_numpy(np.int64) // 4 for c in ("a", "b"))
        ends_a, ends_b = np.cumsum(sizes_a[self.a]), np.cumsum(sizes_b[self.b])
        closes = np.zeros((2, int(ends_a[-1]) + 1 if len(ends_a) else 1), bool)  # per byte: does a token end there?
        closes[0, ends_a] = closes[1, ends_b] = True
        self.closes_a, self.closes_b = closes[1, ends_a], closes[0, ends_b]  # tokens that end with one of the other side
        self.in_a, self.in_b = closes[:, closes.any(axis=0)]

    def pairs(self) -> np.ndarray:
        """One key per link: between two neighbouring ends lies the overlap of one pair of tokens."""
        return pair_key(self.a[np.cumsum(self.in_a) - self.in_a], self.b[np.cumsum(self.in_b) - self.in_b])

    def per_text(self, counts: np.ndarray, *values: np.ndarray) -> list[np.ndarray]:
        """Sums of values that belong to tokens or links, of which each text has ``counts``."""
        upto = np.cumsum(counts)
        sums = [np.concatenate([[0], np.cumsum(v, dtype=np.int64)]) for v in values]
        return [s[upto] - s[upto - counts] for s in sums]

    def links_per_text(self) -> np.ndarray:
        upto = np.concatenate([[0], np.flatnonzero(self.in_a) + 1])  # links up to each token's end
        return np.diff(upto[np.cumsum(self.counts_a)], prepend=0)

    def groups(self, names: np.ndarray) -> tuple[np.ndarray, list[str]]:
        """Number of groups of each text, and all of them written out. ``names`` holds each id followed
        by a comma, a bar and a semicolon in turn."""
        closes_a, closes_b = self.closes_a, self.closes_b
        group_a, group_b = np.cumsum(closes_a) - closes_a, np.cumsum(closes_b) - closes_b
        upto_a, upto_b = np.flatnonzero(closes_a) + 1, np.concatenate([[0], np.flatnonzero(closes_b) + 1])
        out = np.empty(len(self.a) + len(self.b), object)
        out[np.arange(len(self.a)) + upto_b[group_a]] = names[self.a * np.uint32(3) + closes_a]
        out[np.arange(len(self.b)) + upto_a[group_b]] = names[self.b * np.uint32(3) + np.uint32(2) * closes_b]
        upto = np.cumsum(self.counts_a + self.counts_b)
        return self.per_text(self.counts_a, closes_a)[0], [
            "".join(out[i:k])[:-1] for i, k in zip([0, *upto.tolist()], upto.tolist(), strict=False)]


def parts_of(batch: pd.DataFrame, most: int = 1 << 22) -> Iterator[pd.DataFrame]:
    """Cut a batch into runs of about ``most`` bytes of ids."""
    at = np.cumsum(batch["a"].map(len).to_numpy(np.int64)) // most
    for _, part in batch.groupby(at, sort=False):
        yield part


@lru_cache(maxsize=1)
def tokenizers(first: str, second: bytes) -> tuple[ByteLevelIds, PieceIds]:
    """Both tokenizers, kept with the words they remember for the next task of the same worker."""
    return ByteLevelIds(first, special=False), PieceIds(second)


def encoded(docs: DataFrame, first: str, second: bytes, id_col: str, text_col: str) -> DataFrame:
    """``row`` (a number of its own for each document), ``doc_id``, and the ids of both tokenizers."""
    shared = docs.sparkSession.sparkContext.broadcast((first, second))

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        left, right = tokenizers(*shared.value)
        lengths = np.fromiter(map(len, left.tokens), np.int64)
        next_row = TaskContext.get().partitionId() << 36
        for batch in batches:
            texts = [t or "" for t in batch["text"]]
            for block in blocks(texts):
                ids = {"a": [], "b": []}
                both = left.encode([" " + t for t in texts[block]]), right.encode(texts[block])
                for text, a, b in zip(texts[block], *both, strict=True):
                    whole = b" " + text.encode()
                    # The first tokenizer keeps every byte, or its lengths tell.
                    same = text and lengths[a].sum() == len(whole) and b"".join(map(right.tokens.__getitem__, b.tolist())) == whole
                    ids["a"].append(a.tobytes() if same else b"")
                    ids["b"].append(b.tobytes() if same else b"")
                rows = np.arange(next_row, next_row + len(ids["a"]))
                next_row += len(rows)
                yield pd.DataFrame({"row": rows, "doc_id": batch["doc_id"].iloc[block].array} | ids)

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    return written(rows.mapInPandas(encode, f"row long, doc_id {id_type}, a binary, b binary"), "two-tokenizations")


def by_key(batches: Iterator[pd.DataFrame], *keys: str) -> Iterator[tuple[tuple, Iterator[dict]]]:
    """Rows that are sorted by ``keys``, one group after another."""
    rows = (row for batch in batches for row in batch.to_dict("records"))
    return itertools.groupby(rows, key=lambda row: tuple(row[k] for k in keys))


def summed(parts: list[tuple[np.ndarray, np.ndarray]]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Unite several lists of distinct keys with totals."""
    keys, at = np.unique(np.concatenate([k for k, _ in parts]), return_inverse=True)
    totals = np.zeros(len(keys), np.int64)
    np.add.at(totals, at, np.concatenate([n for _, n in parts]))
    return [(keys, totals)]


def pairs_by_task(coded: DataFrame, sizes: Broadcast) -> DataFrame:
    """The distinct pairs that each task sees and their numbers, one row per task and shard."""

    def seen(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = [(np.empty(0, np.uint64), np.empty(0, np.int64))]
        for part in (p for b in batches for p in parts_of(b)):
            found.append(np.unique(Alignment(part, *sizes.value).pairs(), return_counts=True))
            if len(found) == 16:
                found = summed(found)
        keys, totals = summed(found)[0]
        shards = [(k, keys % np.uint64(SHARDS) == k) for k in range(SHARDS)]
        rows = [(k, keys[own].tobytes(), totals[own].tobytes()) for k, own in shards if own.any()]
        yield pd.DataFrame(rows, columns=["shard", "keys", "totals"]).assign(part=TaskContext.get().partitionId())

    return written(coded.mapInPandas(seen, "shard long, keys binary, totals binary, part long"), "pairs-by-task")


def distinct_keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For ``mapInPandas``: the union of each shard's keys."""
    for (shard,), rows in by_key(batches, "shard"):
        held, size = [np.empty(0, np.uint64)], 0
        for row in rows:
            held.append(np.frombuffer(row["keys"], np.uint64))
            size += len(held[-1])
            if size > 1 << 22:
                held, size = [np.unique(np.concatenate(held))], 0
        yield pd.DataFrame({"shard": [shard], "distinct": [np.unique(np.concatenate(held)).tobytes()]})


def dense_vectors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For ``mapInPandas``: each task's numbers as a vector under the perfect hash of the shard's keys."""
    hashes = {}
    for row in (r for b in batches for r in b.itertuples()):
        if row.shard not in hashes:
            hashes[row.shard] = PairHash(np.frombuffer(row.distinct, np.uint64))
        vector = np.zeros(len(row.distinct) // 8, np.int64)
        vector[hashes[row.shard].index(np.frombuffer(row.keys, np.uint64))] = np.frombuffer(row.totals, np.int64)
        yield pd.DataFrame({"shard": [row.shard], "branch": [row.part // BRANCH], "vector": [vector.tobytes()]})


def added(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For ``mapInPandas``: the sum of each branch's vectors, for the next branch down the tree."""
    for (shard, branch), rows in by_key(batches, "shard", "branch"):
        total = sum(np.frombuffer(r["vector"], np.int64) for r in rows)
        yield pd.DataFrame({"shard": [shard], "branch": [branch // BRANCH], "vector": [total.tobytes()]})


def with_best(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For ``mapInPandas``: each shard's keys, and as value twice their total, plus 1 if none of
    the second id's pairs has a greater one."""
    for row in (r for b in batches for r in b.itertuples()):
        distinct, vector = np.frombuffer(row.distinct, np.uint64), np.frombuffer(row.vector, np.int64)
        totals = vector[PairHash(distinct).index(distinct)]
        second = (distinct & np.uint64(0xFFFFFFFF)).astype(np.int64)
        most = np.zeros(second.max(initial=0) + 1, np.int64)
        np.maximum.at(most, second, totals)
        yield pd.DataFrame({"keys": [row.distinct], "totals": [(2 * totals + (totals == most[second])).tobytes()]})


def pair_totals(coded: DataFrame, sizes: Broadcast) -> DataFrame:
    """The corpus-wide totals of all pairs: one row per shard, as ``with_best`` gives them."""
    partial = pairs_by_task(coded, sizes)
    distinct = settled(partial.select("shard", "keys").repartition("shard").sortWithinPartitions("shard")
                       .mapInPandas(distinct_keys, "shard long, distinct binary"))
    schema = "shard long, branch long, vector binary"
    vectors = partial.join(distinct, "shard").mapInPandas(dense_vectors, schema)
    last = partial.agg(F.max("part")).first()[0] or 0
    while True:
        vectors = (vectors.repartition("shard", "branch").sortWithinPartitions("shard", "branch")
                   .mapInPandas(added, schema))
        last //= BRANCH
        if not last:
            break
    return settled(vectors.join(distinct, "shard").mapInPandas(with_best, "keys binary, totals binary"))


def align(docs: DataFrame, first: str, second: bytes, id_col: str = "doc_id", text_col: str = "text",
          most_pairs: int = 4_000_000) -> DataFrame:
    """One row per document: ``doc_id``, its tokens under both tokenizers (``n_a``, ``n_b``), its smallest groups of
    tokens that span the same bytes (``n_groups``; ``groups`` lists their ids), its links (``n_links``), those
    whose pair is the commonest of its second id (``n_best``), and the sum of their pairs' totals (``count_sum``).

    ``first`` is the JSON definition of a byte-level tokenizer, ``second`` a sentencepiece model. Up to
    ``most_pairs`` distinct pairs, 16 bytes each, go to every worker; more are joined to the documents' pairs.
    """
    context = docs.sparkSession.sparkContext
    tokens = ByteLevelIds(first).tokens, PieceIds(second).tokens
    sizes = context.broadcast(tuple(np.fromiter(map(len, t), np.int64) for t in tokens))
    coded = encoded(docs, first, second, id_col, text_col)
    totals = pair_totals(coded, sizes)
    pairs = totals.agg(F.sum(F.octet_length("keys"))).first()[0] or 0
    fits = pairs <= 8 * most_pairs
    held = totals.collect() if fits else []
    table = context.broadcast(PairTable(*(np.frombuffer(b"".join(bytes(r[c]) for r in held), t)
                                          for c, t in (("keys", np.uint64), ("totals", np.int64)))))

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = np.array([f"{k}{sign}" for k in range(max(map(len, sizes.value))) for sign in ",|;"], object)
        for part in (p for b in batches for p in parts_of(b)):
            texts = Alignment(part, *sizes.value)
            values, links = table.value.get(texts.pairs()), texts.links_per_text()
            n_best, count_sum = texts.per_text(links, values & 1, values >> 1)
            n_groups, groups = texts.groups(names)
            yield pd.DataFrame({"row": part["row"], "doc_id": part["doc_id"], "n_a": texts.counts_a, "n_b": texts.counts_b,
                                "n_groups": n_groups, "n_links": links, "n_best": n_best, "count_sum": count_sum,
                                "groups": groups})

    numbers = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
    schema = f"row long, doc_id {coded.schema['doc_id'].dataType.simpleString()}, {' long, '.join(numbers)} long, groups string"
    found = coded.mapInPandas(describe, schema)
    if not fits:
        found = found.drop("n_best", "count_sum").join(looked_up(coded, totals, sizes), "row", "left").fillna(
            0, ["n_best", "count_sum"])
    return found.select("doc_id", *numbers, "groups")


def looked_up(coded: DataFrame, totals: DataFrame, sizes: Broadcast) -> DataFrame:
    """``n_best`` and ``count_sum`` by ``row``, by a join of the documents' pairs with a table of any size."""

    def links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in (p for b in batches for p in parts_of(b)):
            texts = Alignment(part, *sizes.value)
            keys = texts.pairs()
            rows = np.repeat(part["row"].to_numpy(), texts.links_per_text())
            yield pd.DataFrame({"row": rows, "pair": keys.astype(np.int64)}).value_counts().rename("times").reset_index()

    def entries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for row in (r for b in batches for r in b.itertuples()):
            yield pd.DataFrame({"pair": np.frombuffer(row.keys, np.int64), "value": np.frombuffer(row.totals, np.int64)})

    joined = coded.mapInPandas(links, "row long, pair long, times long").join(
        totals.mapInPandas(entries, "pair long, value long"), "pair")
    return joined.groupBy("row").agg(F.sum(F.col("times") * (F.col("value") % 2)).alias("n_best"),
                                     F.sum(F.col("times") * F.shiftright("value", 1)).alias("count_sum"))


def run_token_alignment(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers match in every document, its groups as a checksum."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    found = align(read_table(spark, sf_dir, "documents"), tokenizer_json(folder), model)
    return found.withColumn("groups_sha256", F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))).drop("groups")
