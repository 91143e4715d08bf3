"""Linked groups: connected components as DataFrame joins, and helpers for tasks
that compare the members of a group in tiles of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopsight.llm.common import settled

FEW = 500_000  # links that one task holds with ease: 8 MB


def components(links: DataFrame) -> DataFrame:
    """Connected components of ``links`` (long columns ``a`` and ``b``).

    Returns ``node`` and ``root`` for every node that has a link to another. Each
    round, every node moves to its least neighbour and the links move with it, which
    leaves fewer links between different nodes. "Least" follows a new hash order in
    each round, so that long chains shrink as fast as others. Once at most ``FEW``
    links are left, one task resolves them.
    """
    edges = settled(links.where("a <> b").select("a", "b").distinct())
    moves = []
    while edges.count() > FEW:
        def rank(node: str) -> Column:
            return F.struct(F.xxhash64(F.lit(len(moves)), node).alias("rank"), F.col(node).alias("id"))
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        best = both.groupBy("a").agg(F.min(rank("b")).alias("best"))
        move = settled(best.select(F.col("a").alias("node"), F.least("best", rank("a"))["id"].alias("root")))
        to_a = move.select(F.col("node").alias("a"), F.col("root").alias("new_a"))
        to_b = move.select(F.col("node").alias("b"), F.col("root").alias("new_b"))
        edges = settled(edges.join(to_a, "a").join(to_b, "b").where("new_a <> new_b")
                        .select(F.col("new_a").alias("a"), F.col("new_b").alias("b")).distinct())
        moves.append(move)
    found = edges.repartition(1).mapInPandas(resolved, "node long, root long")
    for move in reversed(moves):
        later = found.select(F.col("node").alias("root"), F.col("root").alias("moved"))
        found = move.join(later, "root", "left").select("node", F.coalesce("moved", "root").alias("root"))
    return settled(found)


def resolved(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For ``mapInPandas``: the least node linked to each node, of at most ``FEW`` links."""
    links = pd.concat([pd.DataFrame({"a": [], "b": []}, dtype="int64"), *batches])
    nodes, at = np.unique(links[["a", "b"]].to_numpy(np.int64), return_inverse=True)
    left, right = at.reshape(-1, 2).T
    yield pd.DataFrame({"node": nodes, "root": nodes[local_roots(len(nodes), left, right)]})


def in_tiles(members: DataFrame, group: str, node: str, size: str, most: int) -> DataFrame:
    """Deal the members of each group to tiles of about ``2 * most`` members at most.

    A group is cut into chunks by a hash of the node, and each pair of chunks meets
    in one tile. Adds ``tile``, ``half`` (0 or 1) and ``across``: whether the tile
    compares only members of different halves.
    """
    chunks = F.ceil(F.col(size) / most).cast("int")
    own = F.pmod(F.xxhash64(F.lit("chunk"), node), chunks).cast("int")
    other = F.col("_other")
    return (members.withColumn("_own", own)
            .withColumn("_other", F.explode(F.sequence(F.lit(0), chunks - 1)))
            .withColumn("tile", F.xxhash64(group, F.least("_own", other), F.greatest("_own", other)))
            .withColumn("half", (F.col("_own") > other).cast("int"))
            .withColumn("across", F.col("_own") != other)
            .drop("_own", "_other"))


def by_tile(rows: DataFrame) -> DataFrame:
    """Bring the rows of each tile together, one tile after another."""
    return rows.repartition("tile").sortWithinPartitions("tile")


def whole_tiles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Batches that end where a tile ends."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        if batch.empty:
            continue
        last = batch["tile"].to_numpy()
        cut = int(np.searchsorted(last, last[-1]))  # first row of the tile that may go on
        if cut or (held and held[-1]["tile"].iloc[-1] != last[0]):
            ready = pd.concat([*held, batch.iloc[:cut]], ignore_index=True)
            held = []
            yield ready
        held.append(batch.iloc[cut:])
    if held:
        yield pd.concat(held, ignore_index=True)


def tile_pairs(batch: pd.DataFrame, most: int = 1 << 20) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of all pairs that the tiles of a batch compare, in blocks of about ``most``."""
    tiles, half, across = (batch[c].to_numpy() for c in ("tile", "half", "across"))
    ends = np.searchsorted(tiles, tiles, side="right")
    partners = ends - np.arange(len(tiles)) - 1
    upto = np.cumsum(partners)
    start = 0
    while start < len(tiles):
        stop = max(start + 1, int(np.searchsorted(upto, (upto[start - 1] if start else 0) + most)))
        left = np.repeat(np.arange(start, stop), partners[start:stop])
        if len(left):
            first = np.repeat(np.cumsum(partners[start:stop]) - partners[start:stop], partners[start:stop])
            right = left + 1 + np.arange(len(left)) - first
            wanted = ~across[left] | (half[left] != half[right])
            yield left[wanted], right[wanted]
        start = stop


def local_roots(count: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Least connected position of each of ``count`` positions."""
    roots = np.arange(count)
    while len(left):
        least = np.minimum(roots[left], roots[right])
        new = roots.copy()
        np.minimum.at(new, left, least)
        np.minimum.at(new, right, least)
        new = new[new]
        if (new == roots).all():
            break
        roots = new
    return roots
