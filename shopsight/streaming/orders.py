"""Streaming order ingest with current order-rule outcomes.

Order files are read as a stream with the declared schema. Each micro-batch
is appended to ``fact_orders`` as the partition of its batch id, so a batch
replayed after a restart overwrites itself instead of landing twice; the
checkpoint records which batches are committed.

Rule outcomes are kept current without reading arrived orders again. Each batch
stores its own row and reference rule counts. For the uniqueness rules, a second
query over the same files keeps every value's number of rows in Spark's state
store, so a batch touches only the values that it brings, however many came
before; it stores how the number of values with one row changed. Both are written
under the batch id, so replays stay exact. Batches are told apart by their start
time, so the clock must not run backwards between them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopsight.operators.quality import batch_counts, combine_counts, evaluate, single_changes, value_arrivals
from shopsight.plans.quality import order_rules
from shopsight.schemas import ORDERS
from shopsight.sources.sheets import BATCH_BYTES, sheet_stream
from shopsight.sources.warehouse import Warehouse

OUTCOME_TABLE = "fact_orders_rule_outcomes"
COUNTS_TABLE = "fact_orders_rule_counts"
SINGLES_TABLE = "fact_orders_single_values"


def ingest_orders(spark: SparkSession, source: str, warehouse: str, checkpoint: str,
                  customers: DataFrame, products: DataFrame, fmt: str = "parquet",
                  batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Run the ingest until every file present has been processed, then
    return the current rule outcomes."""
    wh = Warehouse(spark, warehouse)
    stream = sheet_stream(spark, source, "shop_orders", fmt, batch_bytes)
    rules = order_rules(customers, products)

    def store_rows(batch: DataFrame, batch_id: int) -> None:
        name = f"stream-{batch_id:08d}"
        batch = batch.persist()
        wh.append(batch, "fact_orders", name)
        wh.append(batch_counts(batch, rules), COUNTS_TABLE, name)
        batch.unpersist()

    def store_singles(touched: DataFrame, batch_id: int) -> None:
        wh.append(single_changes(touched), SINGLES_TABLE, f"stream-{batch_id:08d}")

    for rows, store, folder in ((stream, store_rows, checkpoint),
                                (value_arrivals(stream, rules), store_singles, f"{checkpoint.rstrip('/')}-values")):
        (rows.writeStream.outputMode("update").foreachBatch(store).option("checkpointLocation", folder)
         .trigger(availableNow=True).start().awaitTermination())
    if not (wh.exists(COUNTS_TABLE) and wh.exists(SINGLES_TABLE)):
        return evaluate(spark.createDataFrame([], ORDERS), "fact_orders", rules)
    wh.replace(combine_counts(spark, "fact_orders", rules, wh.read(COUNTS_TABLE), wh.read(SINGLES_TABLE)), OUTCOME_TABLE)
    return wh.read(OUTCOME_TABLE)


def run_stream_order_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Stream the orders sheet of ``root`` into a new warehouse."""
    from shopsight.session import scratch_path
    from shopsight.sources.sheets import Sheets, sheet_files
    s = Sheets(spark, root)
    return ingest_orders(spark, sheet_files(root, "shop_orders"), scratch_path(spark, "warehouse"),
                         scratch_path(spark, "stream_checkpoint"), s.crm_customers, s.catalog_products)
