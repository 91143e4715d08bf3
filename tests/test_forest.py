import numpy as np
from pyspark.sql import functions as F

from shopsight.operators.forest import BINS, Forest, best_cuts, find_cuts, grow_forest


def rows(spark, n=4000):
    """Label 1 exactly where a is above 6 and b is at most 2; c is noise."""
    df = spark.range(n, numPartitions=4).select((F.col("id") % 10).cast("double").alias("a"), (F.col("id") % 7).cast("double").alias("b"),
                                                (F.hash("id") % 1000 / 3).alias("c"))
    return df.withColumn("label", ((F.col("a") > 6) & (F.col("b") <= 2)).cast("int"))


def test_forest_learns_and_scores_the_same_when_loaded(spark, scratch):
    df = rows(spark)
    grown = grow_forest(df, ["a", "b", "c"], "label", trees=20, seed=1, max_depth=6)
    loaded = Forest.load(spark, (grown.save(spark, scratch), scratch)[1])
    scored = df.select("label", grown.probability(spark).alias("p"), loaded.probability(spark).alias("q")).collect()
    assert all((r.p > 0.5) == (r.label == 1) and r.p == r.q for r in scored)
    a, b, c = loaded.importances()
    assert abs(a + b + c - 1) < 1e-9 and c < min(a, b)
    again = grow_forest(df, ["a", "b", "c"], "label", trees=20, seed=1, max_depth=6)
    assert all(np.array_equal(x.left, y.left) and np.array_equal(x.counts, y.counts) for x, y in zip(grown.trees, again.trees))


def test_children_share_the_rows_of_their_node(spark):
    grown = grow_forest(rows(spark, 1000), ["a", "b", "c"], "label", trees=3, seed=2, max_depth=4)
    for tree in grown.trees:
        inner = np.flatnonzero(tree.left != np.arange(len(tree.left)))
        below, above = tree.counts[tree.left[inner]], tree.counts[tree.left[inner] + 1]
        assert len(inner) and (below + above == tree.counts[inner]).all()
        assert (below.sum(axis=1) > 0).all() and (above.sum(axis=1) > 0).all()


def test_best_cut_equals_trying_each():
    counts = np.random.default_rng(3).integers(0, 9, (5, 2, BINS, 2))
    tried, cut, gain, below, _ = best_cuts(counts)

    def gini(c):
        return c.sum() - (c ** 2).sum() / c.sum() if c.sum() else 0.0
    for node, held in enumerate(counts):
        gains = [[gini(f.sum(0)) - gini(f[:i + 1].sum(0)) - gini(f[i + 1:].sum(0)) for i in range(BINS - 1)] for f in held]
        assert abs(gain[node] - np.max(gains)) < 1e-9 and abs(gains[tried[node]][cut[node]] - gain[node]) < 1e-9
        assert (below[node] == held[tried[node], :cut[node] + 1].sum(0)).all()


def test_cuts_deal_many_values_evenly(spark):
    df = spark.range(20_000, numPartitions=3).select((F.col("id") * F.col("id")).cast("double").alias("a"),
                                                     F.when(F.col("id") % 3 > 0, F.col("id") % 3).cast("double").alias("b"))
    a, b = find_cuts(df, ["a", "b"])
    assert b.tolist() == [1.5] and len(a) == BINS - 1
    sizes = np.diff(np.searchsorted(np.arange(20_000.0) ** 2, [-1, *a, np.inf]))
    assert abs(sizes - 20_000 / BINS).max() < 60
