"""Erase customers who ask for it from the stored warehouse.

Their rows leave the customer tables; orders, sessions and tickets stay, without the
customer's id, so that revenue and other totals don't change. As the original customer
list loses them too and no fact names them any more, no backfill brings them back.

Each batch of a table is rewritten by itself, and only if its files hold such a customer. A run
that stopped midway is completed by running it again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsight.plans.repairing import plain_id
from shopsight.session import ensure_checkpoint_dir
from shopsight.sources.warehouse import Warehouse

DELETED_FROM = ["dim_customer", "customer_master", "customer_risk_scores"]
CLEARED_IN = ["fact_orders", "fact_customer_activity", "fact_support_tickets"]


def erase_customers(warehouse: Warehouse, requests: DataFrame) -> DataFrame:
    """Erase the customers whose ids are in column ``customer_id`` of ``requests``, whatever the case
    and padding in which the tables hold them. Returns, for each table, the rows deleted, those whose
    id was cleared, and those left.

    Replaced folders that ``warehouse`` wrote itself are deleted at once, so let no other job read the
    tables meanwhile. Folders that earlier jobs left behind still hold the customers until the retention
    rules of your storage remove them."""
    ensure_checkpoint_dir(warehouse.spark)
    # Stored without the partitioning that ``distinct`` leaves, so that a join can split a customer with many rows.
    gone = (requests.where(F.col("customer_id").isNotNull()).select(plain_id("customer_id").alias("_gone")).distinct()
            .hint("rebalance").checkpoint())
    asked = plain_id("customer_id") == F.col("_gone")
    report = []
    for table in DELETED_FROM + CLEARED_IN:
        parts = {batch: warehouse.read_batch(table, batch) for batch in warehouse.batches(table)}
        found = {batch: rows.join(gone, asked, "left_semi").count() for batch, rows in parts.items()}
        # A folder that several batches share goes only once all of them have left it.
        shared = warehouse.packed_batches(table) if any(found.values()) else set()
        for batch, rows in parts.items():
            if not found[batch] and batch not in shared:
                continue
            if table in DELETED_FROM:
                rest = rows.join(gone, asked, "left_anti")
            else:
                kept_id = F.when(F.col("_gone").isNull(), F.col("customer_id"))
                rest = rows.join(gone, asked, "left").withColumn("customer_id", kept_id).select(rows.columns)
            warehouse.append(rest, table, batch)
        touched = sum(found.values())
        deleted = table in DELETED_FROM
        report.append((table, touched if deleted else 0, 0 if deleted else touched, warehouse.read(table).count()))
    warehouse.expire(0)
    return warehouse.spark.createDataFrame(
        report, "table_name string, rows_deleted bigint, rows_cleared bigint, rows_left bigint")
