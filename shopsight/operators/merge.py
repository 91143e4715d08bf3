"""Merges by key: insert-only and latest-wins."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _keys_present(keys: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])


def rows_with_new_keys(old: DataFrame, new: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``new`` whose (non-null) key equals no key of ``old``."""
    old_keys = old.select(*keys).filter(_keys_present(keys)).distinct()
    return new.filter(_keys_present(keys)).join(old_keys, keys, "left_anti")


def insert_missing(old: DataFrame, new: DataFrame, keys: list[str]) -> DataFrame:
    """Every old row plus the new rows whose key ``old`` lacks; existing rows
    win, repeated new rows for an absent key are all kept, a null key is never
    inserted, and applying it again with the same rows changes nothing."""
    return old.unionByName(rows_with_new_keys(old, new.select(*old.columns), keys))


def latest_per_key(df: DataFrame, key: str, order: list[Column]) -> DataFrame:
    """One row per ``key``: the row that is greatest by ``order``.

    An aggregate (``max_by``) rather than a window, so a key with many rows is
    reduced map-side instead of landing whole in one task.
    """
    others = [c for c in df.columns if c != key]
    picked = F.max_by(F.struct(*[F.col(c) for c in others]), F.struct(*order))
    return df.groupBy(key).agg(picked.alias("_row")).select(key, "_row.*")
