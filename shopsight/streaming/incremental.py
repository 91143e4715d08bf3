"""Customer features kept current as fact batches arrive.

Per-customer aggregates of each fact (counts, exact decimal sums, the last
order date) are additive, so a batch is merged by adding its aggregates to
the stored ones; the result does not depend on how the facts were split
into batches or in which order they came. State and features are keyed tables:
a batch reads the buckets of the customers it touches and writes only those customers.

Batches carry ascending numbers, as a stream gives them. Each customer's state
remembers the last batch merged into it and the values before it, so a batch that
runs again after a stop, whatever it had written, counts once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsight.plans.features import (DEFAULT_AS_OF, activity_features, features_from_parts,
                                      order_aggregates, ticket_sums)
from shopsight.schemas import ORDERS, SESSIONS, TICKETS
from shopsight.sources.keyed import KeyedTable
from shopsight.sources.warehouse import Warehouse

STATE = {"orders": "feature_state_orders", "tickets": "feature_state_tickets",
         "sessions": "feature_state_sessions"}
FEATURE_TABLE = "customer_features"


def merged_state(old: DataFrame, new: DataFrame, batch: int) -> DataFrame:
    """Add the aggregates ``new`` of ``batch`` to the state: per customer the last batch merged,
    the values with it (``_now``) and without it (``_before``)."""
    fields = [f for f in new.schema.fields if f.name != "customer_id"]
    both = old.join(new.select("customer_id", F.struct(*[f.name for f in fields]).alias("_new")), "customer_id", "full")
    before = F.when(F.col("_batch") == batch, F.col("_before")).otherwise(F.col("_now"))

    def add(f):
        a, b = before[f.name], F.col("_new")[f.name]
        total = F.greatest(a, b) if f.name == "last_order_date" else F.coalesce(a + b, a, b)
        return total.cast(f.dataType).alias(f.name)
    unchanged = F.col("_new").isNull() | F.coalesce(F.col("_batch") > batch, F.lit(False))
    return both.select("customer_id", F.when(unchanged, F.col("_batch")).otherwise(batch).cast("long").alias("_batch"),
                       F.when(unchanged, F.col("_now")).otherwise(F.struct(*map(add, fields))).alias("_now"),
                       F.when(unchanged, F.col("_before")).otherwise(before).alias("_before"))


class IncrementalFeatures:
    """Feature table under ``root`` maintained batch by batch."""

    def __init__(self, spark: SparkSession, root: str, customers: DataFrame,
                 as_of=DEFAULT_AS_OF, buckets: int = 64, merge_every: int = 16):
        self.spark, self.wh = spark, Warehouse(spark, root)
        self.customers, self.as_of = customers, as_of
        self.state, self.table = ({kind: KeyedTable(self.wh, name, "customer_id", buckets, merge_every) for kind, name in STATE.items()},
                                  KeyedTable(self.wh, FEATURE_TABLE, "customer_id", buckets, merge_every))

    def _merge_state(self, kind: str, aggs: DataFrame, batch: int) -> None:
        state = self.state[kind]
        if state.exists():
            old = state.read_keys(aggs)
        else:
            values = F.struct(*[c for c in aggs.columns if c != "customer_id"])
            old = aggs.limit(0).select("customer_id", F.lit(None).cast("long").alias("_batch"),
                                       values.alias("_now"), values.alias("_before"))
        state.upsert(merged_state(old, aggs, batch), batch)

    def apply(self, batch: int, orders: DataFrame | None = None, tickets: DataFrame | None = None,
              sessions: DataFrame | None = None) -> int:
        """Merge batch number ``batch`` of facts; returns the number of customers it changed."""
        known = F.col("customer_id").isNotNull()
        parts = {}
        if orders is not None:
            parts["orders"] = order_aggregates(orders)
        if tickets is not None:
            parts["tickets"] = ticket_sums(tickets.filter(known))
        if sessions is not None:
            parts["sessions"] = activity_features(sessions.filter(known))
        if not parts:
            return 0
        parts = {kind: p.where(known).persist() for kind, p in parts.items()}
        changed = reduce(DataFrame.unionByName, [p.select("customer_id") for p in parts.values()]).distinct().persist()
        count = changed.count()
        if count:
            for kind, aggs in parts.items():
                self._merge_state(kind, aggs, batch)
            if self.table.exists():
                people = self.customers.join(changed, "customer_id", "left_semi")
                self.table.upsert(self._features(people, changed), batch)
            else:  # customers without facts have their rows of zeros too
                self.table.replace(self._features(self.customers, None))
        for stored in (changed, *parts.values()):
            stored.unpersist()
        return count

    def _values(self, kind: str, ids: DataFrame | None) -> DataFrame:
        state = self.state[kind]
        if state.exists():
            return (state.read() if ids is None else state.read_keys(ids)).select("customer_id", "_now.*")
        empty, schema = {"orders": (order_aggregates, ORDERS), "tickets": (ticket_sums, TICKETS),
                         "sessions": (activity_features, SESSIONS)}[kind]
        return empty(self.spark.createDataFrame([], schema))

    def _features(self, people: DataFrame, ids: DataFrame | None) -> DataFrame:
        return features_from_parts(people, *[self._values(kind, ids) for kind in STATE], self.as_of)

    def features(self) -> DataFrame:
        return self.table.read() if self.table.exists() else self._features(self.customers, None)
