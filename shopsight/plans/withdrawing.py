"""Take a workbook load back out of the stored warehouse.

The tables end as if the load had never come: its own rows go, and so do the devices,
support agents and calendar days that only it brought. Rows that stay keep their keys,
and keys of withdrawn rows are never given again.

Each table changes in one step, facts before the dimensions that follow from them, and the
load's line in the log goes last. A withdrawal that stopped midway leaves every table
readable and is completed by running it again. A corrected workbook can then be loaded
under the same number.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsight.plans.loading import LOAD_LOG, LOAD_TABLES, load_workbooks, side_by_side
from shopsight.session import scratch_path
from shopsight.sources.sheets import read_sheet
from shopsight.sources.warehouse import Warehouse

# Dimensions whose values come from a fact: their column and that fact.
DERIVED = {"dim_device": ("device_type", "fact_customer_activity"), "dim_support_agent": ("agent_id", "fact_support_tickets")}


def _withdraw_values(wh: Warehouse, table: str, batch: str) -> int:
    """Remove the batch's values that the fact no longer has. The others, which later loads use too,
    move to a batch of their own, so that loading the batch again doesn't replace them."""
    column, fact = DERIVED[table]
    held = wh.read_batch(table, batch)
    if held is None:
        return 0
    used = wh.read(fact).select(F.col(column).alias("_used")).distinct()
    return wh.remove(table, batch, keep=held.join(used, F.col(column).eqNullSafe(F.col("_used")), "left_semi"))


def _withdraw_days(wh: Warehouse) -> int:
    """Remove the days before the first and after the last order date that is left."""
    first, last = wh.read("fact_orders").agg(F.min("order_date"), F.max("order_date")).first()
    days = wh.read("dim_date")
    inside = F.coalesce(F.col("full_date").between(F.lit(first).cast("date"), F.lit(last).cast("date")), F.lit(False))
    outside = days.where(~inside).count()
    if outside:
        wh.replace(days.where(inside), "dim_date")
    return outside


def withdraw_load(warehouse: Warehouse, load_no: int) -> DataFrame:
    """Withdraw load ``load_no`` and return the rows removed from each table and those left.
    A load that the warehouse doesn't hold removes nothing."""
    batch = f"workbook-{load_no}"
    removed = side_by_side({t: partial(warehouse.remove, t, batch) for t in LOAD_TABLES if t not in DERIVED and t != "dim_date"})
    removed |= side_by_side({"dim_date": partial(_withdraw_days, warehouse),
                             **{t: partial(_withdraw_values, warehouse, t, batch) for t in DERIVED}})
    warehouse.remove(LOAD_LOG, batch)
    left = side_by_side({t: warehouse.read(t).count for t in LOAD_TABLES})
    return warehouse.spark.createDataFrame([(t, removed[t], left[t]) for t in LOAD_TABLES],
                                           "table_name string, rows_removed bigint, rows_left bigint")


def run_withdraw_load(spark: SparkSession, root: str, load_no: int = 2) -> DataFrame:
    """Load all workbooks of ``root`` into a new warehouse and withdraw one again."""
    path = scratch_path(spark, "warehouse")
    load_workbooks(read_sheet(spark, root, "workbook_rows"), path)
    return withdraw_load(Warehouse(spark, path), load_no)
