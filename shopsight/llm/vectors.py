"""Near-duplicate vectors by counting collisions of one-dimensional projections.

All vectors are projected on the same random lines. Within a tile, the
projections on each line are sorted, and every vector opens a window around its
own. The pairs are counted that meet in windows, and those that meet often
enough are verified by their cosine in double precision. The width of the window
and the count are set so that a pair at the threshold is missed with a
probability of ``missed`` only; closer pairs are missed even less.

Only vectors with equal labels are compared. Equal vectors are compared once.
A label of any size is dealt to tiles of bounded size, whose number grows with
the square of the distinct vectors of a label: the method looks at each pair.
A null label, or a vector that is null, all zero or holds a null or non-finite
component, links with nothing. Vectors of different length never link. Rows that
repeat an id are copies of each other if label and vector agree.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsight.llm.common import read_table, settled
from shopsight.llm.groups import by_tile, components, in_tiles, local_roots, whole_tiles

LINES = 64
TILE = 1024


def calibrated(threshold: float, lines: int, missed: float) -> tuple[float, int]:
    """Half width of a window, and the least number of collisions of a candidate.

    Unit vectors at the threshold lie ``apart``; on a random line their distance is
    normal with that deviation. The window holds half of such pairs, so that their
    collisions are binomial."""
    apart = math.sqrt(max(2 - 2 * threshold, 1e-12))
    chance, least = 0.0, 0
    while chance + math.comb(lines, least) / 2**lines <= missed:
        chance += math.comb(lines, least) / 2**lines
        least += 1
    return 0.6745 * apart, least


def collisions(left: np.ndarray, right: np.ndarray, reach: float) -> np.ndarray:
    """How many lines have the projections of each pair within ``reach`` of each other."""
    counts = np.zeros((len(left), len(right)), np.uint8)
    for mine, theirs in zip(left.T, right.T, strict=True):
        order = np.argsort(theirs)
        begin, end = np.searchsorted(theirs[order], [mine - reach, mine + reach])
        for row, a, b in zip(counts, begin, end, strict=True):
            row[order[a:b]] += 1
    return counts


def tile_links(threshold: float, missed: float, seed: int):
    """For ``mapInPandas``: the links of each tile, as in a count and one linked node for each node."""
    reach, least = calibrated(threshold, LINES, missed)

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in whole_tiles(batches):
            for _, tile in batch.groupby(["tile", "length"], sort=False):
                if len(tile) < 2:
                    continue
                unit = np.array(tile["vector"].tolist(), np.float64)
                unit /= np.abs(unit).max(axis=1, keepdims=True)  # so that squares neither vanish nor overflow
                unit /= np.linalg.norm(unit, axis=1, keepdims=True)
                lines = np.random.default_rng(seed).standard_normal((unit.shape[1], LINES))
                places = unit @ lines
                half, nodes = tile["half"].to_numpy(), tile["node"].to_numpy()
                across = bool(tile["across"].iloc[0])
                a = np.flatnonzero(half == 0) if across else np.arange(len(tile))
                b = np.flatnonzero(half == 1) if across else a
                x, y = np.nonzero(collisions(places[a], places[b], reach) >= least)
                x, y = a[x], b[y]
                x, y = x[x != y], y[x != y]
                near = np.concatenate([np.empty(0, bool), *((unit[x[i:i + 65536]] * unit[y[i:i + 65536]]).sum(axis=1)
                                                            >= threshold for i in range(0, len(x), 65536))])
                x, y = x[near], y[near]
                copies = tile["copies"].to_numpy()
                links = np.bincount(x, copies[y], len(tile))
                if across:
                    links += np.bincount(y, copies[x], len(tile))
                roots = local_roots(len(tile), x, y)
                yield pd.DataFrame({"a": nodes, "b": nodes[roots], "links": links.astype(np.int64)})[links > 0]

    return link


def link_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                 threshold: float = 0.93, missed: float = 1e-7, seed: int = 3) -> DataFrame:
    """One row per vector: ``vec_id``, ``n_links``, ``component_id`` (least linked id,
    itself included) and ``kept`` (whether that is its own)."""
    vector = F.col("vector")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col("label").isNotNull() & finite & F.exists(vector, lambda x: x != 0)
    rows = vectors.select(F.col(id_col).alias("vec_id"), F.col(label_col).alias("label"),
                          F.col(vector_col).cast("array<double>").alias("vector"))
    # Adding 0 turns -0.0 into 0.0, which is equal but hashes differently.
    key = F.xxhash64("label", F.transform(vector, lambda x: x + F.lit(0.0)))
    rows = settled(rows.withColumn("node", F.when(F.coalesce(usable, F.lit(False)), key)))
    nodes = settled(rows.where("node is not null").groupBy("node").agg(
        F.count(F.lit(1)).alias("copies"), F.min("vec_id").alias("first_id"), F.first("label").alias("label"),
        F.first("vector").alias("vector")))
    labels = settled(nodes.groupBy("label").agg(F.count(F.lit(1)).alias("members")))
    tiles = in_tiles(nodes.join(labels, "label"), "label", "node", "members", TILE)
    found = settled(by_tile(tiles.select("node", "copies", "vector", F.size("vector").alias("length"),
                                         "tile", "half", "across"))
                    .mapInPandas(tile_links(threshold, missed, seed), "a long, b long, links long"))
    links = found.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    classes = settled(nodes.select("node", "copies", "first_id").join(components(found), "node", "left")
                      .join(links, "node", "left")
                      .select("node", "first_id", F.coalesce("root", "node").alias("root"),
                              (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")))
    firsts = classes.groupBy("root").agg(F.min("first_id").alias("component_id"))
    classes = settled(classes.join(firsts, "root").select("node", "n_links", "component_id"))
    component = F.coalesce("component_id", "vec_id")
    return rows.select("vec_id", "node").join(classes, "node", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"))


def run_near_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Links and components of the stored embeddings."""
    return link_vectors(read_table(spark, sf_dir, "embeddings"))
