"""Fingerprints of texts that keep edit distance.

A pointer walks over each text. At every step it stays or moves on by one
character, as a random table shared by all texts says for this step and the
character under the pointer. Two texts walk alike where they agree, and soon
after an edit their pointers fall into step again, so that few edits change few
steps. The fingerprint samples this embedding: each of its bytes shows the
characters under the pointer at one of the steps that the text reaches. Its
likeness to another is the share of equal bytes.

Near texts are found by bands: texts that agree in all bytes of a band are
candidates, and their likeness is verified.

The walk starts anew every ``STRETCH`` characters, so that long texts are walked
in parallel. Each step of each stretch has its own random priority and byte, so that
all parts of a text, however long, compete alike for each byte.

Null texts count as empty; an empty text has a fingerprint of zeros, equal to itself
and unlike all others. Equal texts have equal fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopsight.llm.common import read_table, settled
from shopsight.llm.groups import by_tile, components, in_tiles, local_roots, tile_pairs, whole_tiles

BYTES = 128
STRETCH = 2048
STEPS = 3 * STRETCH
BAND = 4  # bytes in a band
TILE = 1024


class EditSketch:
    """The shared random choices, and the fingerprints they give."""

    def __init__(self, seed: int = 13):
        random = np.random.default_rng(seed)
        # For each step: does the pointer move, by the low bits of the character? Never past the end (column 64).
        self.moves = np.append(random.integers(0, 2, (STEPS, 64)), np.zeros((STEPS, 1), int), axis=1).astype(np.int32)
        self.random = random
        self.stretches = 0  # so many have their choices
        self.looks = [[] for _ in range(STEPS)]  # for each step: the stretches that look at it, with priority and byte

    def choose(self, stretches: int) -> None:
        """Choose the steps to look at in so many stretches. The choices are made in the order of
        the stretches, so that they are the same whichever texts come first."""
        for stretch in range(self.stretches, stretches):
            order = self.random.random(STEPS)
            # A text that reaches a step has about 2 * STRETCH steps in each stretch before, so late steps need to be
            # looked at more rarely.
            reached = 2 * STRETCH * stretch + np.arange(1, STEPS + 1)
            looked = np.flatnonzero(order * reached < 6 * BYTES)
            for step, place in zip(looked, self.random.integers(0, BYTES, len(looked)), strict=True):
                self.looks[step].append((stretch, order[step], place))
        self.stretches = max(self.stretches, stretches)

    def fingerprints(self, texts: list[str]) -> np.ndarray:
        """One row of ``BYTES`` bytes for each text; 0 where no step was sampled."""
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        out = np.zeros((len(texts), BYTES), np.uint8)
        stretches = -(-lengths // STRETCH)
        owner = np.repeat(np.arange(len(texts)), stretches)
        if not len(owner):
            return out
        number = np.arange(len(owner)) - np.repeat(np.cumsum(stretches) - stretches, stretches)
        codes = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
        begin = np.repeat(np.cumsum(lengths) - lengths, stretches) + number * STRETCH
        size = np.minimum(lengths[owner] - number * STRETCH, STRETCH)
        # What is seen at a character: a hash of it and the next three of the same text.
        ends = np.cumsum(lengths)
        hashed = codes + np.uint32(1)
        for k in (1, 2, 3):
            ahead = np.zeros_like(codes)
            ahead[:-k] = codes[k:] + np.uint32(1)
            for back in range(1, k + 1):  # nothing is ahead of a text's last characters
                ahead[np.maximum(ends - back, 0)[lengths >= back]] = 0
            hashed = hashed * np.uint32(1_000_003) + ahead
        seen = (1 + (hashed * np.uint32(0x9E3779B1) >> np.uint32(16)) % np.uint32(255)).astype(np.uint8)
        rows = np.argsort(number, kind="stable")
        self.walk((codes & np.uint32(63)).astype(np.uint8), seen, begin[rows], size[rows], number[rows], owner[rows], out)
        return out

    def walk(self, codes: np.ndarray, seen: np.ndarray, begin: np.ndarray, size: np.ndarray, number: np.ndarray,
             owner: np.ndarray, out: np.ndarray) -> None:
        """Walk over all stretches, which come by their number in the text, and write to each byte of
        their owners what the step of highest priority shows."""
        stretches = int(number[-1]) + 1
        self.choose(stretches)
        best = np.full((BYTES, len(out)), np.inf)
        pointer, end = begin.copy(), begin + size
        codes, seen = np.append(codes, np.uint8(64)), np.append(seen, np.uint8(0))
        for step in range(STEPS):
            if step % 64 == 0:
                on = pointer < end
                number, owner, pointer, end = number[on], owner[on], pointer[on], end[on]
                if not len(owner):
                    break
                cuts = np.searchsorted(number, np.arange(stretches + 1))
            here = np.where(pointer < end, pointer, len(codes) - 1)
            for stretch, order, place in self.looks[step]:
                if stretch >= stretches:
                    break
                part = slice(cuts[stretch], cuts[stretch + 1])
                texts, marks = owner[part], seen[here[part]]
                wins = (marks > 0) & (order < best[place, texts])
                best[place, texts[wins]] = order
                out[texts[wins], place] = marks[wins]
            pointer += self.moves[step][codes[here]]


def fingerprint_udf():
    """A column function: text -> fingerprint."""

    @F.pandas_udf("binary")
    def fingerprint(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        sketch = EditSketch()
        for texts in batches:
            texts = [t or "" for t in texts]
            block = np.cumsum([len(t) for t in texts]) // 3_000_000  # walk about so many characters at a time
            starts = [*np.flatnonzero(np.diff(block, prepend=-1)), len(texts)]
            yield pd.Series([row.tobytes() for a, b in pairwise(starts) for row in sketch.fingerprints(texts[a:b])],
                            dtype=object)

    return fingerprint


def same_share(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Share of equal bytes among those that either fingerprint of a pair has."""
    either = ((left != 0) | (right != 0)).sum(axis=1)
    same = ((left == right) & (left != 0)).sum(axis=1)
    return np.where(either > 0, same / np.maximum(either, 1), 1.0)


def likeness_udf():
    """A column function: two fingerprints -> their likeness, 0 to 1."""

    @F.pandas_udf("double")
    def likeness(left: pd.Series, right: pd.Series) -> pd.Series:
        a, b = (np.frombuffer(b"".join(x), np.uint8).reshape(-1, BYTES) for x in (left, right))
        return pd.Series(same_share(a, b))

    return likeness


def bands(fingerprint: str) -> Column:
    """Hashes of the bands of a fingerprint, but for those that no step has filled."""
    def part(k):
        return F.substring(fingerprint, k * BAND + 1, F.lit(BAND))
    filled = F.filter(F.sequence(F.lit(0), F.lit(BYTES // BAND - 1)), lambda k: part(k) != F.lit(bytes(BAND)))
    return F.transform(filled, lambda k: F.xxhash64(k, part(k)))


def near_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: float = 0.7) -> DataFrame:
    """One row per document: ``doc_id`` and ``group_id``, the least id that is linked to it
    by texts of a likeness of ``least`` or more, its own included. Empty texts link with nothing."""

    def verify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in whole_tiles(batches):
            prints = np.frombuffer(b"".join(batch["fingerprint"]), np.uint8).reshape(-1, BYTES)
            kept = [(np.empty(0, np.int64),) * 2]
            for left, right in tile_pairs(batch, 1 << 17):
                near = same_share(prints[left], prints[right]) >= least
                kept.append((left[near], right[near]))
            roots = local_roots(len(batch), *(np.concatenate(side) for side in zip(*kept, strict=True)))
            nodes = batch["node"].to_numpy()
            yield pd.DataFrame({"a": nodes, "b": nodes[roots]})[nodes != nodes[roots]].drop_duplicates()

    rows = settled(docs.select(F.col(id_col).alias("doc_id"), fingerprint_udf()(text_col).alias("fingerprint"))
                   .withColumn("node", F.xxhash64("fingerprint")))
    nodes = settled(rows.where(F.col("fingerprint") != F.lit(bytes(BYTES))).groupBy("node").agg(
        F.min("doc_id").alias("first_id"), F.first("fingerprint").alias("fingerprint")))
    buckets = nodes.select("node", F.explode(bands("fingerprint")).alias("bucket"))
    crowded = settled(buckets.groupBy("bucket").agg(F.count(F.lit(1)).alias("members")).where("members > 1"))
    tiles = in_tiles(buckets.join(crowded, "bucket"), "bucket", "node", "members", TILE)
    dealt = by_tile(tiles.select("node", "tile", "half", "across").join(nodes.select("node", "fingerprint"), "node"))
    linked = nodes.select("node", "first_id").join(components(dealt.mapInPandas(verify, "a long, b long")), "node", "left")
    linked = settled(linked.select("node", "first_id", F.coalesce("root", "node").alias("root")))
    firsts = linked.groupBy("root").agg(F.min("first_id").alias("group_id"))
    return rows.join(linked.join(firsts, "root").select("node", "group_id"), "node", "left").select(
        "doc_id", F.coalesce("group_id", "doc_id").alias("group_id"))


def with_next(docs: DataFrame, rows_in_range: int = 4000, most_ranges: int = 10_000) -> DataFrame:
    """``doc_id``, ``text`` and ``next_text``, that of the next document by descending id
    (after the last: the first).

    The documents are dealt to ranges of ids. Each range also gets the first document of
    the range after it as a guest, so that the next text is always at hand. Null ids come
    last, equal ids in the order of a hash of their texts. The columns ``range``, ``guest``
    and ``tie`` give that order."""
    parts = int(min(most_ranges, max(1, docs.count() // rows_in_range)))
    cuts = docs.select(F.percentile_approx("doc_id", [k / parts for k in range(1, parts)], 100_000)).first()[0] \
        if parts > 1 else None
    bounds = F.array(*[F.lit(c).cast("long") for c in sorted(set(cuts or []))]).cast("array<long>")
    part = F.when(F.col("doc_id").isNull(), 0).otherwise(F.size(F.filter(bounds, lambda c: c < F.col("doc_id"))))
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), part.alias("own"))
    # One row for each range, at most most_ranges.
    heads = rows.where("doc_id is not null").groupBy("own").agg(F.max("doc_id").alias("head")).orderBy("own").collect()
    hosts = [(head["head"], heads[(k + 1) % len(heads)]["own"])
             for k, head in enumerate(heads)]
    guests = docs.sparkSession.createDataFrame(hosts, "head long, host int")
    ranges = F.array(F.struct(F.col("own").alias("range"), F.lit(0).alias("guest")),
                     F.struct(F.col("host").alias("range"), F.lit(1).alias("guest")))
    dealt = (rows.join(F.broadcast(guests), F.col("doc_id") == F.col("head"), "left")
             .select("doc_id", "text", F.xxhash64("text").alias("tie"), F.explode(ranges).alias("to"))
             .select("doc_id", "text", "tie", "to.*").where("range is not null"))
    return dealt.withColumn("next_text", F.coalesce(F.lead("text").over(descending()), F.lit("")))


def descending():
    return Window.partitionBy("range").orderBy("guest", F.col("doc_id").desc_nulls_last(), "tie")


def edited_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprints of each text and of an edited copy, whose last third is replaced by the
    beginning of the next document, and their likeness to each other and to the next document's.

    ``band_edited`` and ``band_next`` tell whether the pair agrees in a whole band, as
    candidates for near texts do."""
    size, third = F.length("text"), F.floor(F.length("text") / 3).cast("int")
    texts = with_next(docs).withColumn("edited", F.concat(
        F.substring("text", F.lit(1), size - third), F.substring("next_text", F.lit(1), third)))
    fingerprint, likeness = fingerprint_udf(), likeness_udf()
    prints = texts.select("doc_id", "range", "guest", "tie", size.cast("long").alias("n_chars"),
                          F.sha2(F.encode("edited", "utf-8"), 256).alias("edited_sha256"),
                          fingerprint("text").alias("own"), fingerprint("edited").alias("changed"))
    both = prints.withColumn("next", F.coalesce(F.lead("own").over(descending()), F.lit(bytes(BYTES)))).where("guest = 0")
    return both.select("doc_id", "n_chars", "edited_sha256", F.lower(F.hex("own")).alias("fingerprint"),
                       F.lower(F.hex("changed")).alias("edited_fingerprint"),
                       likeness("own", "changed").alias("near_edited"), likeness("own", "next").alias("near_next"),
                       F.arrays_overlap(bands("own"), bands("changed")).alias("band_edited"),
                       F.arrays_overlap(bands("own"), bands("next")).alias("band_next"))


def run_text_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprints of all documents and of their edited copies."""
    return edited_fingerprints(read_table(spark, sf_dir, "documents"))
