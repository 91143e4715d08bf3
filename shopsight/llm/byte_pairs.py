"""Byte-level byte-pair encoding and decoding in padded numpy matrices.

The distinct pieces of a batch are sorted into buckets by length and padded to
matrices of byte tokens. In each round every row merges its leftmost pair of
least rank, found in a hashed table of all mergeable pairs; the row closes up
behind the merge, and rows without a mergeable pair leave the matrix.

Null and empty texts encode to no ids and decode to no bytes. Text of any length
is encoded whole; a piece of more than ``LONG`` bytes, for which closing up would
take quadratic time, keeps its mergeable pairs in a heap.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsight.llm.common import read_table

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
NONE = np.int32(2**31 - 1)
LONG = 256
KNOWN_PIECES = 100_000


class PairTable:
    """Open-addressing hash table: pair of token ids -> id of the merged token."""

    def __init__(self, tokens: dict[bytes, int]):
        left, right, merged = [], [], []
        for token, rank in tokens.items():
            for cut in range(1, len(token)):
                a, b = tokens.get(token[:cut]), tokens.get(token[cut:])
                if a is not None and b is not None:
                    left.append(a), right.append(b), merged.append(rank)
        keys = self.key(np.array(left, np.int64), np.array(right, np.int64))
        ids = np.array(merged, np.int32)
        self.bits = max(4, int(len(keys) * 4).bit_length())
        self.keys = np.full(1 << self.bits, -1, np.int64)
        self.ids = np.full(1 << self.bits, NONE, np.int32)
        slots, self.probes = self.slot(keys), 0
        while len(keys):  # those that lose their slot to another try the next one
            self.probes += 1
            free = self.keys[slots] == -1
            self.keys[slots[free]] = keys[free]
            won = self.keys[slots] == keys
            self.ids[slots[won]] = ids[won]
            keys, ids, slots = keys[~won], ids[~won], (slots[~won] + 1) & ((1 << self.bits) - 1)

    @staticmethod
    def key(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left.astype(np.int64) << 32 | right

    def slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Id of each merged pair, or ``NONE``."""
        keys = self.key(left, right)
        slots = self.slot(keys)
        out = np.where(self.keys[slots] == keys, self.ids[slots], NONE)
        open_ = np.flatnonzero((self.keys[slots] != keys) & (self.keys[slots] != -1))
        for _ in range(self.probes):
            if not len(open_):
                break
            slots[open_] = (slots[open_] + 1) & ((1 << self.bits) - 1)
            there = self.keys[slots[open_]]
            hit = there == keys[open_]
            out[open_[hit]] = self.ids[slots[open_[hit]]]
            open_ = open_[~hit & (there != -1)]
        return out


class BytePairs:
    """Encoder and decoder for one file of ranks."""

    def __init__(self, ranks: bytes, pattern: str = PATTERN):
        self.tokens = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
        self.bytes_of = {i: t for t, i in self.tokens.items()}
        self.byte_ids = np.array([self.tokens[bytes([b])] for b in range(256)], np.int32)
        self.pairs = PairTable(self.tokens)
        self.split = regex.compile(pattern).findall
        self.known: dict[str, list[int]] = {}

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text."""
        split = [self.split(t) for t in texts]
        if len(self.known) > KNOWN_PIECES:
            self.known.clear()
        new = list(set().union(*split).difference(self.known))
        self.known.update(zip(new, self.encode_pieces([p.encode() for p in new]), strict=True))
        return [np.fromiter(chain.from_iterable(map(self.known.__getitem__, pieces)), np.int32) for pieces in split]

    def encode_pieces(self, pieces: list[bytes]) -> list[list[int]]:
        """Token ids of each piece; a piece that is a token itself is never split."""
        out: list[list[int]] = [[] if i is None else [i] for i in map(self.tokens.get, pieces)]
        todo = [k for k, (piece, ids) in enumerate(zip(pieces, out, strict=True)) if piece and not ids]
        todo.sort(key=lambda k: len(pieces[k]))
        start = 0
        while start < len(todo):
            # A bucket spans lengths up to a quarter above its shortest, and a bounded matrix.
            shortest = len(pieces[todo[start]])
            stop = start + 1
            while (stop < len(todo) and len(pieces[todo[stop]]) <= shortest * 5 // 4 + 1
                   and (stop - start) * len(pieces[todo[stop]]) < 1 << 18):
                stop += 1
            bucket = todo[start:stop]
            for k, ids in zip(bucket, self.merge([pieces[k] for k in bucket]), strict=True):
                out[k] = ids
            start = stop
        return out

    def merge(self, pieces: list[bytes]) -> list[list[int]]:
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        width = int(lengths.max())
        if width > LONG:
            return [self.merge_long(p) for p in pieces]
        raw = np.frombuffer(b"".join(p.ljust(width, b"\0") for p in pieces), np.uint8).reshape(-1, width)
        ids = self.byte_ids[raw]
        at = np.arange(width)
        inside = at < lengths[:, None]
        ids[~inside] = -1
        ranks = np.full((len(pieces), width), NONE, np.int32)
        both = inside[:, 1:]
        ranks[:, :-1][both] = self.pairs.merged(ids[:, :-1][both], ids[:, 1:][both])
        out: list[list[int]] = [[]] * len(pieces)
        rows = np.arange(len(pieces))
        while len(rows):
            first = ranks.argmin(axis=1)  # the leftmost of the least
            least = ranks[np.arange(len(rows)), first]
            done = least == NONE
            if done.any():
                for k, row, n in zip(rows[done], ids[done], lengths[done], strict=True):
                    out[k] = row[:n].tolist()
                go = ~done
                rows, ids, ranks, lengths, first, least = (x[go] for x in (rows, ids, ranks, lengths, first, least))
                if not len(rows):
                    break
            # Close up: everything right of the merged pair moves one place to the left.
            moved = np.minimum(at + (at > first[:, None]), width - 1)
            line = np.arange(len(rows))
            ids, ranks = np.take_along_axis(ids, moved, 1), np.take_along_axis(ranks, moved, 1)
            lengths = lengths - 1
            ids[line, first] = least
            for side in (-1, 0):  # only the pairs that touch the new token have a new rank
                where = first + side
                real = (where >= 0) & (where + 1 < lengths)
                ranks[line[where >= 0], where[where >= 0]] = NONE
                ranks[line[real], where[real]] = self.pairs.merged(ids[line[real], where[real]],
                                                                   ids[line[real], where[real] + 1])
        return out

    def merge_long(self, piece: bytes) -> list[int]:
        """Token ids of a long piece. The mergeable pairs wait in a heap by rank and place, and each token knows its
        neighbours, so a merge doesn't touch the rest of the piece."""
        rank_of, size = self.tokens.get, len(piece)
        parts: list[bytes | None] = [piece[k:k + 1] for k in range(size)]
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        ranks = [rank_of(piece[k:k + 2]) for k in range(size - 1)] + [None]  # of each token with the next one
        waiting = [rank * size + k for k, rank in enumerate(ranks) if rank is not None]
        heapify(waiting)
        while waiting:
            rank, k = divmod(heappop(waiting), size)
            if ranks[k] != rank:  # one of the two has merged since
                continue
            gone = after[k]
            parts[k] += parts[gone]
            parts[gone] = ranks[gone] = None
            after[k] = after[gone]
            if after[k] < size:
                before[after[k]] = k
            for left in (before[k], k):
                if left >= 0:
                    right = after[left]
                    ranks[left] = rank_of(parts[left] + parts[right]) if right < size else None
                    if ranks[left] is not None:
                        heappush(waiting, ranks[left] * size + left)
        return [self.tokens[part] for part in parts if part is not None]

    def decode(self, ids) -> bytes:
        return b"".join(map(self.bytes_of.__getitem__, ids))


def ranks_file(folder: str | None = None, name: str = "byte_bpe_multi_50k.tiktoken") -> bytes:
    """A rank file's content, read from ``folder`` (default: TOKENIZER_DIR)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def encoder(spark: SparkSession, ranks: bytes):
    """A column function: text -> its token ids and the bytes that these decode to."""
    shared = spark.sparkContext.broadcast(ranks)  # the vocabulary, about 1 MB

    @F.pandas_udf("ids array<int>, decoded binary")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        pairs = BytePairs(shared.value)
        for texts in batches:
            for start in range(0, len(texts), 256):  # few texts at a time, since ids take more room than text
                ids = pairs.encode([t or "" for t in texts[start:start + 256]])
                yield pd.DataFrame({"ids": ids, "decoded": [pairs.decode(i.tolist()) for i in ids]})

    return encode


def decoder(spark: SparkSession, ranks: bytes):
    """A column function: stored token ids -> bytes (null: none)."""
    shared = spark.sparkContext.broadcast(ranks)

    @F.pandas_udf("binary")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        pairs = BytePairs(shared.value)
        for ids in batches:
            yield pd.Series([b"" if i is None else pairs.decode(i.tolist()) for i in ids], dtype=object)

    return decode


def encoded_digests(docs: DataFrame, ranks: bytes) -> DataFrame:
    """Number of tokens of each text, and digests of its ids and of the bytes they decode to."""
    both = docs.select("doc_id", encoder(docs.sparkSession, ranks)("text").alias("e"))
    return both.select("doc_id", F.size("e.ids").cast("long").alias("n_tokens"),
                       F.sha2(F.array_join(F.col("e.ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                       F.sha2("e.decoded", 256).alias("decoded_sha256"))


def run_byte_pair_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document encoded and decoded again."""
    return encoded_digests(read_table(spark, sf_dir, "documents"), ranks_file())
