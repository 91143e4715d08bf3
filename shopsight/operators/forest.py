"""A random forest for two classes that grows on the executors.

Each value becomes the number of its bin, so that a training row takes one byte per input. One pass over
the rows grows all trees by one level: every task counts the classes per node, input and bin, a shuffle by
tree adds the counts up, and the best cut of each node follows from the sums. Only the trees reach the
driver; their size is bounded by their number and depth.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BINS = 32
POINTS = 1024  # quantiles that each partition reports for the cuts between the bins
# How often a row is drawn into a tree's bag: Poisson with mean 1, looked up by a random 16-bit number.
DRAWS = np.searchsorted(np.cumsum(np.exp(-1) / np.array([1, 1, 2, 6, 24, 120, 720, 5040])),
                        (np.arange(1 << 16) + 0.5) / (1 << 16)).astype(np.uint8)


@dataclass
class Tree:
    """Nodes by number, the root first. A row goes on to ``left``, or to the node after it if its bin of
    ``feature`` is above ``cut``. A leaf leads to itself."""
    feature: np.ndarray
    cut: np.ndarray
    left: np.ndarray
    counts: np.ndarray  # drawn rows of each class
    gain: np.ndarray  # what the node's cut takes from the impurity, times its rows

    @staticmethod
    def leaves(counts: np.ndarray, first: int = 0) -> Tree:
        n = len(counts)
        return Tree(np.zeros(n, np.int64), np.full(n, 255, np.uint8), np.arange(first, first + n), counts, np.zeros(n))

    def extended(self, other: Tree) -> Tree:
        return Tree(*[np.concatenate(pair) for pair in zip(vars(self).values(), vars(other).values())])

    def places(self, bins: np.ndarray, rows: np.ndarray, levels: int) -> np.ndarray:
        """The node of each of ``rows`` after ``levels`` steps."""
        flat, start = bins.reshape(-1), rows * bins.shape[1]
        node = np.zeros(len(rows), np.int64)
        for _ in range(levels):
            node = self.left.take(node) + (flat.take(start + self.feature.take(node)) > self.cut.take(node))
        return node


@dataclass
class Forest:
    """The grown trees, with the names of their inputs in order and the cuts between each input's bins."""
    inputs: list[str]
    cuts: list[np.ndarray]
    trees: list[Tree]
    depth: int

    def probability(self, spark: SparkSession) -> Column:
        """Mean share of class 1 in the leaves that a row reaches."""
        sent = spark.sparkContext.broadcast(self)

        @F.pandas_udf("double")
        def score(values: pd.DataFrame) -> pd.Series:
            forest = sent.value
            bins, rows = binned(values, forest.cuts), np.arange(len(values))
            total = np.zeros(len(values))
            for tree in forest.trees:
                share = tree.counts[:, 1] / np.maximum(tree.counts.sum(axis=1), 1)
                total += share[tree.places(bins, rows, forest.depth)]
            return pd.Series(total / len(forest.trees))
        return score(F.struct(*[F.col(c).cast("double").alias(c) for c in self.inputs]))

    def importances(self) -> list[float]:
        """Each input's part of what all cuts take from the impurity; all trees weigh the same."""
        total = np.zeros(len(self.inputs))
        for tree in self.trees:
            total += np.bincount(tree.feature, tree.gain, len(total)) / (tree.gain.sum() or 1)
        return (total / (total.sum() or 1)).tolist()

    def save(self, spark: SparkSession, path: str) -> None:
        """One row per tree, each with the inputs and cuts."""
        columns = {name: [getattr(t, name).reshape(-1) for t in self.trees] for name in vars(self.trees[0])}
        table = pa.table({"tree": range(len(self.trees)), "depth": [self.depth] * len(self.trees),
                          "inputs": [self.inputs] * len(self.trees),
                          "cuts": pa.array([[c.tolist() for c in self.cuts]] * len(self.trees), pa.list_(pa.list_(pa.float64()))),
                          **columns, "cut": [c.astype(np.int16) for c in columns["cut"]]})
        spark.createDataFrame(table).coalesce(1).write.mode("overwrite").parquet(path)

    @staticmethod
    def load(spark: SparkSession, path: str) -> Forest:
        table = spark.read.parquet(path).toArrow().sort_by("tree")
        parts = [[row.values.to_numpy() for row in table[name]] for name in ("feature", "cut", "left", "counts", "gain")]
        trees = [Tree(feature, cut.astype(np.uint8), left, counts.reshape(-1, 2), gain)
                 for feature, cut, left, counts, gain in zip(*parts)]
        return Forest(table["inputs"][0].as_py(), [np.array(c, float) for c in table["cuts"][0].as_py()], trees,
                      table["depth"][0].as_py())


def binned(values: pd.DataFrame, cuts: list[np.ndarray]) -> np.ndarray:
    """The bin of each value, one row of bytes per row; a missing value is in the last bin."""
    return np.stack([np.searchsorted(c, values.iloc[:, i].to_numpy(float)) for i, c in enumerate(cuts)], 1).astype(np.uint8)


def find_cuts(rows: DataFrame, inputs: list[str]) -> list[np.ndarray]:
    """Cuts that deal the rows evenly to the bins, as far as equal values allow."""
    def points(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = [b.to_numpy(float) for b in batches]
        for i, column in enumerate(np.concatenate(held).T if held else []):
            column = np.sort(column[~np.isnan(column)])
            at = np.unique(np.linspace(0, len(column) - 1, min(POINTS, len(column))).astype(int))
            yield pd.DataFrame({"input": i, "value": column[at], "weight": len(column) / max(len(at), 1)})
    found = (rows.select(*inputs).mapInPandas(points, "input int, value double, weight double")
             .groupBy("input", "value").agg(F.sum("weight").alias("weight")).toPandas())
    cuts = []
    for i in range(len(inputs)):
        seen = found[found["input"] == i].sort_values("value")
        value, reached = seen["value"].to_numpy(), seen["weight"].cumsum().to_numpy()
        if len(value) > BINS:
            ends = np.unique(np.searchsorted(reached, reached[-1] * np.arange(1, BINS) / BINS))
        else:
            ends = np.arange(len(value))
        ends = ends[ends < len(value) - 1]
        cuts.append(np.unique((value[ends] + value[ends + 1]) / 2))
    return cuts


def best_cuts(counts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Of ``counts`` by node, tried input, bin and class: each node's best input and bin to cut after, the gain
    of that cut, and the classes left and right of it."""
    below = counts.cumsum(axis=2)
    total, left = below[:, :, -1:], below[:, :, :-1]
    right = total - left

    def impurity(c: np.ndarray) -> np.ndarray:  # Gini, times the rows
        return 2.0 * c[..., 0] * c[..., 1] / np.maximum(c.sum(axis=-1), 1)
    gain = (impurity(total) - impurity(left) - impurity(right)).reshape(len(counts), -1)
    best, node = gain.argmax(axis=1), np.arange(len(counts))
    tried, cut = np.divmod(best, left.shape[2])
    return tried, cut, gain[node, best], left[node, tried, cut], right[node, tried, cut]


def grow_forest(rows: DataFrame, inputs: list[str], label: str, trees: int, seed: int, max_depth: int) -> Forest:
    """A forest that tells rows with ``label`` 1 from those with 0. Each tree learns from rows drawn with
    repeats, and each of its nodes tries as many random inputs as the root of their number. The same
    partitions give the same forest."""
    spark, width = rows.sparkSession, int(np.ceil(np.sqrt(len(inputs))))
    cuts = find_cuts(rows, inputs)

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield pd.DataFrame({"part": [TaskContext.get().partitionId()], "bins": [binned(b[inputs], cuts).tobytes()],
                                "labels": [b[label].to_numpy(np.uint8).tobytes()]})
    packed = rows.select(*inputs, label).mapInPandas(pack, "part int, bins binary, labels binary").persist()
    grown: list[Tree] = [Tree.leaves(np.zeros((1, 2), np.int64)) for _ in range(trees)]
    open_nodes = [np.zeros(1, np.int64) for _ in range(trees)]
    for level in range(max_depth):
        tried = [np.random.default_rng([seed, t, level]).random((len(nodes), len(inputs))).argsort(axis=1)[:, :width]
                 for t, nodes in enumerate(open_nodes)]
        sent = spark.sparkContext.broadcast((grown, open_nodes, tried))
        sums = packed.mapInPandas(_counter(sent, seed, level, len(inputs)), "tree int, counts binary")
        found = sums.groupBy("tree").applyInPandas(_chooser(width), "tree int, tried array<int>, cut array<int>, "
                                                   "gain array<double>, below array<bigint>, above array<bigint>").collect()
        sent.unpersist()
        for r in found:
            t, nodes = r.tree, open_nodes[r.tree]
            below, above = (np.array(c, np.int64).reshape(-1, 2) for c in (r.below, r.above))
            tree, gain = grown[t], np.array(r.gain)
            if level == 0:
                tree.counts[0] = below[0] + above[0]
            split = gain > 1e-9
            at, first = nodes[split], len(tree.left)
            tree.feature[at] = tried[t][np.arange(len(nodes)), np.array(r.tried, int)][split]
            tree.cut[at], tree.gain[at] = np.array(r.cut, np.uint8)[split], gain[split]
            tree.left[at] = first + 2 * np.arange(len(at))
            children = np.stack([below[split], above[split]], axis=1).reshape(-1, 2)
            grown[t] = tree.extended(Tree.leaves(children, first))
            open_nodes[t] = first + np.flatnonzero(children.min(axis=1) > 0)
        if not any(map(len, open_nodes)):
            break
    packed.unpersist()
    return Forest(list(inputs), cuts, grown, max_depth)


def _counter(sent, seed: int, level: int, n_inputs: int):
    """Counts the drawn rows of a partition for every tree: by open node, tried input, bin and class."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = pd.concat(list(batches) or [pd.DataFrame({"part": [], "bins": [], "labels": []})])
        if held.empty:
            return
        bins = np.frombuffer(b"".join(held["bins"]), np.uint8).reshape(-1, n_inputs)
        labels = np.frombuffer(b"".join(held["labels"]), np.uint8)
        flat = bins.reshape(-1)
        for t, (tree, nodes, tried) in enumerate(zip(*sent.value)):
            if not len(nodes):
                continue
            random = np.random.default_rng([seed, t, int(held["part"].iloc[0]), 1])
            drawn = DRAWS[random.integers(0, 1 << 16, len(labels), np.uint16)]
            rows = np.flatnonzero(drawn)
            slots = np.full(len(tree.left), -1)
            slots[nodes] = np.arange(len(nodes))
            slot = slots.take(tree.places(bins, rows, level))
            rows, slot = rows[slot >= 0], slot[slot >= 0]
            weight, label, start = drawn[rows].astype(float), labels[rows], rows * n_inputs
            counts = [np.bincount((slot * BINS + flat.take(start + column.take(slot))) * 2 + label, weight, len(nodes) * BINS * 2)
                      for column in tried.T.copy()]
            yield pd.DataFrame({"tree": [t], "counts": [np.stack(counts).astype(np.int32).tobytes()]})
    return count


def _chooser(width: int):
    """Adds the counts of a tree's partitions up and finds the best cuts."""
    def choose(parts: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(c, np.int32).astype(np.int64) for c in parts["counts"])
        tried, cut, gain, below, above = best_cuts(total.reshape(width, -1, BINS, 2).swapaxes(0, 1))
        return pd.DataFrame({"tree": [parts["tree"].iloc[0]], "tried": [tried], "cut": [cut], "gain": [gain],
                             "below": [below.reshape(-1)], "above": [above.reshape(-1)]})
    return choose
