"""Repair of customer ids that differ from known ones only in case or padding."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsight.plans.conforming import BACKFILL_BATCH, MISSING_CUSTOMER_IDS_SQL, read_master
from shopsight.plans.loading import load_raw_sheets
from shopsight.session import scratch_path
from shopsight.sources.warehouse import Warehouse

# Warehouse fact -> the column of the repair report that counts its rows.
ROW_COUNTS = {"fact_orders": "order_rows", "fact_customer_activity": "session_rows",
              "fact_support_tickets": "ticket_rows"}
REPAIRS = "customer_id_repairs"

# DuckDB statement of the repair report over the sheets.
CUSTOMER_ID_REPAIRS_SQL = f"""
SELECT m.customer_id, CASE WHEN s.id IS NOT NULL THEN 'sheet' WHEN k.id IS NOT NULL THEN 'master' ELSE 'none' END
           AS found_in,
       COALESCE(s.id, CASE WHEN k.same THEN m.customer_id ELSE k.id END) AS repaired_id,
       CAST((SELECT COUNT(*) FROM shop_orders x WHERE x.customer_id = m.customer_id) AS BIGINT) AS order_rows,
       CAST((SELECT COUNT(*) FROM web_sessions x WHERE x.customer_id = m.customer_id) AS BIGINT) AS session_rows,
       CAST((SELECT COUNT(*) FROM support_tickets x WHERE x.customer_id = m.customer_id) AS BIGINT) AS ticket_rows
FROM ({MISSING_CUSTOMER_IDS_SQL}) m,
     LATERAL (SELECT min(customer_id) AS id FROM crm_customers c
              WHERE upper(trim(c.customer_id, ' ')) = upper(trim(m.customer_id, ' '))) s,
     LATERAL (SELECT min(customer_id) AS id, bool_or(c.customer_id = m.customer_id) AS same FROM customer_master c
              WHERE upper(trim(c.customer_id, ' ')) = upper(trim(m.customer_id, ' '))) k
"""


def plain_id(c: str) -> Column:
    """An id without the differences that a repair overlooks: case and outer spaces."""
    return F.upper(F.trim(c))


def customer_id_repairs(facts: dict[str, DataFrame], customers: DataFrame, master: DataFrame) -> DataFrame:
    """Per customer id that a fact uses and ``customers`` lacks: where a matching id was found
    (sheet, master or none), that id as written there (an equal one, else the least), and the
    rows of each fact that hold the unknown id."""
    used = reduce(DataFrame.unionByName, [
        df.select("customer_id", F.lit(name).alias("_fact")) for name, df in facts.items()])
    counts = used.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        *[F.count_if(F.col("_fact") == name).alias(column) for name, column in ROW_COUNTS.items()])
    unknown = counts.join(customers.select("customer_id"), "customer_id", "left_anti").withColumn(
        "_plain", plain_id("customer_id"))

    def least(ids: DataFrame, name: str) -> DataFrame:
        return ids.where(F.col("customer_id").isNotNull()).groupBy(plain_id("customer_id").alias("_plain")).agg(
            F.min("customer_id").alias(name))
    equal = master.select("customer_id", F.col("customer_id").alias("_equal")).distinct()
    found = (unknown.join(least(customers, "_sheet"), "_plain", "left").join(least(master, "_master"), "_plain", "left")
             .join(equal, "customer_id", "left"))
    return found.select(
        "customer_id", F.when(F.col("_sheet").isNotNull(), "sheet").when(F.col("_master").isNotNull(), "master")
        .otherwise("none").alias("found_in"),
        F.coalesce("_sheet", "_equal", "_master").alias("repaired_id"), *ROW_COUNTS.values())


def repair_customer_ids(spark: SparkSession, warehouse: str, master_root: str, fmt: str = "parquet") -> DataFrame:
    """Find repairs for the unknown customer ids of a loaded warehouse, store them, and rewrite
    the facts with the repaired ids, each batch by itself so that it can still be loaded again.
    Ids found nowhere stay as they are. Run it before conforming. Returns the repairs."""
    wh = Warehouse(spark, warehouse)
    facts = {name: wh.read(name) for name in ROW_COUNTS}
    wh.replace(customer_id_repairs(facts, wh.read_except("dim_customer", BACKFILL_BATCH),
                                   read_master(spark, master_root, fmt)), REPAIRS)
    repairs = wh.read(REPAIRS)
    better = repairs.where(F.col("repaired_id") != F.col("customer_id")).select("customer_id", "repaired_id")
    for name, fact in facts.items():
        for batch in wh.batches(name):
            repaired = wh.read_batch(name, batch).join(better, "customer_id", "left").withColumn(
                "customer_id", F.coalesce("repaired_id", "customer_id"))
            wh.append(repaired.select(*fact.columns), name, batch)
    return repairs


def run_repair_customer_ids(spark: SparkSession, root: str) -> DataFrame:
    """Load the sheets of ``root`` into a new warehouse under the shared folder and repair its ids."""
    warehouse = scratch_path(spark, "warehouse")
    load_raw_sheets(spark, root, warehouse)
    return repair_customer_ids(spark, warehouse, root)
