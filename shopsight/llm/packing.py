"""Pack documents into sequences of a fixed number of tokens with almost no padding.

Every document is encoded and ended by one token. Whole sequences are cut off its
front; what remains is shorter than a sequence. Only the number of remainders of
each length is needed to plan the rest, so the plan's size depends on the length
of a sequence and not on the number of documents:

1. The longest remainder opens a window. A bitset of reachable sums, grown length by
   length, shows which multiset of the other lengths fills it best; walking back
   through the bitsets gives how many of each length it takes.
2. If the best multiset leaves slack, one more remainder is cut to fill it, and its
   rest joins the remainders of its new length.
3. The window is repeated as often as its lengths last.

A sequence needs no padding when it is full or its length is a power of two, so the
last window is split into sequences of such lengths.

Remainders are numbered within each length, so every task finds its documents'
places from the plan alone. A null text counts as empty and is its end token alone;
identical rows are packed one by one; an empty table gives no pieces.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopsight.llm.common import read_table, settled, small_side, written
from shopsight.llm.token_counts import tokenizer_json
from shopsight.llm.token_ids import ByteLevelIds, blocks

WHOLE = 1 << 62  # sequence ids of whole sequences start here, those of planned windows at 0
PART_BITS = 36  # such sequences that one task may number


def best_fill(counts: np.ndarray, capacity: int) -> dict[int, int]:
    """The multiset of lengths whose sum comes closest to ``capacity`` without exceeding it:
    length -> how many. It holds the longest length that fits, of which there are ``counts``."""
    lengths = [int(k) for k in np.flatnonzero(counts[:capacity + 1])[::-1]]
    if not lengths:
        return {}
    filled = {lengths[0]: 1}
    room = capacity - lengths[0]
    reach, all_sums, steps = 1, (1 << room + 1) - 1, []
    for length in lengths:
        if reach >> room:
            break
        left = min(int(counts[length]) - filled.get(length, 0), room // length)
        times = 1
        while left > 0:  # 1, 2, 4, ... of them and the rest make every number up to ``left``
            times = min(times, left)
            steps.append((length, times, reach))
            reach |= (reach << length * times) & all_sums
            left -= times
            times *= 2
    total = reach.bit_length() - 1
    for length, times, before in reversed(steps):
        if not before >> total & 1:  # the sum wasn't reachable without them
            filled[length] = filled.get(length, 0) + times
            total -= length * times
    return filled


class Plan:
    """Where every remainder goes, by its length and its number among those of that length.

    Row k of ``rules`` holds for the numbers from ``first[k]`` on: they fill slots of ``times``
    windows in turn. Where ``cut`` is set, only so many tokens go there, and the rest is a
    remainder again, of length ``rest`` and numbered from ``renumbered`` on.
    """

    def __init__(self, counts: np.ndarray, capacity: int):
        left, given = counts.astype(np.int64).copy(), counts.astype(np.int64).copy()  # unused, and numbers in use
        rules, sequences = [], 0
        while total := int((left * np.arange(len(left))).sum()):
            size = capacity if total >= capacity else 1 << total.bit_length() - 1
            fill = best_fill(left, size)
            slack = size - sum(length * n for length, n in fill.items())
            need = np.zeros_like(left)
            need[list(fill)] = list(fill.values())
            cut = int(np.flatnonzero(left > need)[-1]) if slack else 0
            need[cut] += slack > 0
            used = need > 0
            times = int((left[used] // need[used]).min()) if size == capacity else 1
            offset = 0
            for length, n in fill.items():
                rules.append((length, given[length] - left[length], times, sequences, offset, 0, 0, 0))
                left[length] -= n * times
                offset += n * length
            if slack:
                rest = cut - slack
                rules.append((cut, given[cut] - left[cut], times, sequences, offset, slack, rest, given[rest]))
                left[cut] -= times
                left[rest] += times
                given[rest] += times
            sequences += times
        self.base = np.concatenate([[0], np.cumsum(given)[:-1]])  # all numbers of all lengths in one row
        table = np.array(rules, np.int64).reshape(-1, 8)
        first = self.base[table[:, 0]] + table[:, 1]
        order = np.argsort(first)
        self.first, self.rules = first[order], table[order]

    def pieces(self, lengths: np.ndarray, numbers: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """For each remainder: its position in the arrays, and each piece's start, length, sequence and offset there."""
        row, start = np.arange(len(lengths)), np.zeros(len(lengths), np.int64)
        while len(row):
            at = np.searchsorted(self.first, self.base[lengths] + numbers, side="right") - 1
            length, first, times, sequence, offset, cut, rest, renumbered = self.rules[at].T
            turn = numbers - first
            size = np.where(cut > 0, cut, length)
            yield row, start, size, sequence + turn % times, offset + turn // times * length
            again = cut > 0
            row, start = row[again], (start + size)[again]
            lengths, numbers = rest[again], (renumbered + turn)[again]


def stored_as(tokens: int) -> str:
    """Type in which the ids of so many tokens are stored until they are packed."""
    return "<u2" if tokens <= 1 << 16 else "<u4"


def encoded(docs: DataFrame, definition: str, end: int, capacity: int, id_col: str, text_col: str) -> DataFrame:
    """Documents as ids, with the length of the remainder and the numbers that this task gives:
    to the remainder among those of its length, and to the first of the whole sequences."""
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer, part = ByteLevelIds(shared.value), TaskContext.get().partitionId()
        width = stored_as(len(tokenizer.tokens))
        last = np.array([end], width).tobytes()
        seen, wholes = np.zeros(capacity, np.int64), 0
        for batch in batches:
            texts = [t or "" for t in batch["text"]]
            for block in blocks(texts):
                ids = tokenizer.encode(texts[block])
                tokens = np.fromiter(map(len, ids), np.int64, len(ids)) + 1
                rest = pd.Series(tokens % capacity)
                number = rest.groupby(rest).cumcount().to_numpy() + seen[rest]
                seen += np.bincount(rest, minlength=capacity)
                whole = np.cumsum(tokens // capacity)
                yield pd.DataFrame({"doc_id": batch["doc_id"].iloc[block].array, "ids": [i.astype(width).tobytes() + last for i in ids],
                                    "part": part, "rest": rest, "number": number,
                                    "whole": wholes + whole - tokens // capacity})
                wholes += int(whole[-1])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    schema = T.StructType([rows.schema["doc_id"], T.StructField("ids", T.BinaryType()),
                           *(T.StructField(c, T.LongType()) for c in ("part", "rest", "number", "whole"))])
    return written(rows.mapInPandas(encode, schema), "encoded-documents")


def pack(docs: DataFrame, definition: str, end: int = 0, capacity: int = 1024, id_col: str = "doc_id",
         text_col: str = "text") -> DataFrame:
    """One row per piece: ``doc_id``, its ``start`` among the document's ids, its ``ids`` (little-endian unsigned
    32-bit numbers) and their number ``length``, the document's ``doc_tokens``, and the ``sequence_id`` that holds
    the piece from ``offset`` on. Sequence ids are unique, not dense."""
    coded = encoded(docs, definition, end, capacity, id_col, text_col)
    given = coded.groupBy("rest", "part").agg(F.count(F.lit(1)).alias("given"))
    before = Window.partitionBy("rest").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = given.select("rest", "part", F.coalesce(F.sum("given").over(before), F.lit(0)).alias("earlier"))
    counts = np.zeros(capacity, np.int64)
    for row in given.where("rest > 0").groupBy("rest").agg(F.sum("given").alias("n")).collect():  # a row per length
        counts[row["rest"]] = row["n"]
    plan = docs.sparkSession.sparkContext.broadcast(Plan(counts, capacity))
    width = stored_as(len(ByteLevelIds(definition).tokens))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in (b.iloc[k:k + 1000] for b in batches for k in range(0, len(b), 1000)):
            ids = [np.frombuffer(i, width).astype("<u4").tobytes() for i in batch["ids"]]
            tokens = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
            rest, wholes = batch["rest"].to_numpy(), tokens // capacity
            row = np.repeat(np.arange(len(batch)), wholes)
            turn = np.arange(len(row)) - np.repeat(np.cumsum(wholes) - wholes, wholes)
            first = WHOLE + (batch["part"].to_numpy() << PART_BITS) + batch["whole"].to_numpy()
            found = [(row, turn * capacity, np.full(len(row), capacity), first[row] + turn, np.zeros_like(row))]
            some = np.flatnonzero(rest)
            for at, start, *place in plan.value.pieces(rest[some], (batch["number"] + batch["earlier"]).to_numpy()[some]):
                found.append((some[at], start + (wholes * capacity)[some[at]], *place))
            row, start, length, sequence, offset = map(np.concatenate, zip(*found, strict=True))
            yield pd.DataFrame({
                "doc_id": batch["doc_id"].array[row], "start": start, "length": length,
                "ids": [ids[r][4 * a:4 * b] for r, a, b in zip(row.tolist(), start.tolist(), (start + length).tolist(), strict=True)],
                "doc_tokens": tokens[row], "sequence_id": sequence, "offset": offset})

    schema = T.StructType([coded.schema["doc_id"], *(T.StructField(c, T.BinaryType() if c == "ids" else T.LongType()) for c in (
        "start", "length", "ids", "doc_tokens", "sequence_id", "offset"))])
    return coded.join(small_side(settled(starts)), ["rest", "part"]).mapInPandas(cut, schema)


def run_packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every piece of every document, with a checksum of its ids and its place in a sequence of at most 1024 tokens."""
    pieces = pack(read_table(spark, sf_dir, "documents"), tokenizer_json())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
