"""Surrogate keys and key lookups.

Keys are dense integers in the global sort order of the rows, numbered above
a starting offset. A global ``row_number`` would pull every row into one task,
so the numbering is done per range partition: rows are range-partitioned and
sorted, each partition counts its rows, and a running sum over those counts
(one row per partition) gives each partition its first key. Copies of one row
may fall in different partitions; they are indistinguishable, so every rerun
over the same rows gives the same (row, key) pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopsight.session import ensure_checkpoint_dir

BROADCAST_ROWS = 1_000_000  # every executor can hold a lookup of so many rows, about 150 MB
_POS_BITS = 33  # monotonically_increasing_id keeps the row position in the low 33 bits


def assign_keys(df: DataFrame, key_col: str, start_after: int = 0,
                order_cols: list[str] | None = None) -> DataFrame:
    """Add ``key_col`` numbering the rows ``start_after + 1`` upwards in the
    order of ``order_cols`` (default: every column)."""
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    cols = list(order_cols or df.columns)
    order = [F.col(c).asc_nulls_first() for c in cols]
    ranged = (df.withColumn("_tie", F.monotonically_increasing_id())
                .repartitionByRange(*order, F.col("_tie"))
                .sortWithinPartitions(*order, F.col("_tie"))
                .withColumn("_part", F.spark_partition_id())
                .withColumn("_pos", F.monotonically_increasing_id()
                            - F.shiftleft(F.spark_partition_id().cast("long"), _POS_BITS))
                .drop("_tie"))
    # Materialize once so the counts and the numbering see the same partitions.
    ranged = ranged.checkpoint(eager=True)
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    first = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_rows").over(first), F.lit(0)).alias("_offset"))
    # One row per partition: bounded by the partition count, safe to broadcast.
    keyed = ranged.join(F.broadcast(offsets), "_part")
    key = (F.lit(int(start_after)) + F.col("_offset") + F.col("_pos") + F.lit(1)).cast("long")
    return keyed.select(key.alias(key_col), *[F.col(c) for c in df.columns])


def keep_keys(df: DataFrame, stored: DataFrame | None, key_col: str, start_after: int) -> DataFrame:
    """Number the rows of ``df``, but give those that ``stored`` holds already the keys
    they have there. New rows get keys above ``start_after``, which must be the greatest
    key ever given. Of equal rows, each keeps one of their keys."""
    if stored is None:
        return assign_keys(df, key_col, start_after)
    cols = df.columns
    def numbered(rows: DataFrame, order) -> DataFrame:
        return rows.withColumn("_copy", F.row_number().over(Window.partitionBy(*cols).orderBy(order)))
    known = numbered(stored.select(key_col, *cols), F.col(key_col)).select(
        F.col(key_col), F.struct("_copy", *cols).alias("_row"))
    rows = numbered(df, F.lit(1)).select(F.struct("_copy", *cols).alias("_new"))
    both = rows.join(known, F.col("_new").eqNullSafe(F.col("_row")), "left").select(key_col, *[f"_new.{c}" for c in cols])
    old = both.where(F.col(key_col).isNotNull())
    return old.unionByName(assign_keys(both.where(F.col(key_col).isNull()).drop(key_col), key_col, start_after))


def max_key(df: DataFrame, key_col: str) -> int:
    """Greatest key held so far (0 for an empty table)."""
    value = df.agg(F.max(key_col)).first()[0]
    return int(value or 0)


def key_lookup(dim: DataFrame, natural: str, key: str) -> DataFrame:
    """One row per non-null natural value with the greatest key among its
    dimension rows (a later copy of a natural value wins)."""
    return (dim.filter(F.col(natural).isNotNull())
               .groupBy(natural).agg(F.max(key).alias(key)))


def stored_lookup(dim: DataFrame, natural: str, key: str) -> DataFrame:
    """``key_lookup``, computed once and stored without the partitioning that its
    aggregation leaves. A join then shuffles both sides, and only so can adaptive
    execution split the partition of a value that holds many of the fact rows. Spark may
    send a lookup to every executor, but not one of very many rows: it goes by the size of
    the compressed files, and in memory the rows take many times that."""
    ensure_checkpoint_dir(dim.sparkSession)
    lookup = key_lookup(dim, natural, key).hint("rebalance").checkpoint()
    return lookup.hint("merge") if lookup.count() > BROADCAST_ROWS else lookup


def small_lookup(dim: DataFrame, natural: str, key: str) -> DataFrame:
    """``key_lookup`` for a dimension of few values, such as device types. It goes to every executor: a
    shuffle by so few values would gather the fact rows in as few tasks."""
    return F.broadcast(key_lookup(dim, natural, key))


def resolve_key(fact: DataFrame, dim: DataFrame, natural: str, key: str,
                fact_col: str | None = None) -> DataFrame:
    """Left-join the key of each fact row's natural value; never adds or
    removes fact rows. A null or unknown value gets a null key."""
    fact_col = fact_col or natural
    lookup = stored_lookup(dim, natural, key).withColumnRenamed(natural, "_natural")
    joined = fact.join(lookup, fact[fact_col] == lookup["_natural"], "left")
    return joined.drop("_natural")


def unknown_member(c: str | Column, default: int = -1) -> Column:
    """An unresolved key becomes ``default`` and the row stays."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(c, F.lit(default)).cast("long")
