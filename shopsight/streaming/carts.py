"""Abandoned carts, kept current as sessions stream in.

A cart is abandoned unless the same customer buys within some hours after it. Purchases
may arrive long after the carts that they settle, so nothing expires: carts and purchases
are stored by customer and day. A purchase is kept with every day whose carts it can
settle. So a batch touches only the customers' days that it brings news for, all that
decides a cart lies in its own day, and a customer with very many sessions is spread over
many days. A batch that is replayed after a stop adds nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopsight.functions.columns import flag_is_true, seconds_of_day
from shopsight.schemas import SESSIONS
from shopsight.session import scratch_path
from shopsight.sources.keyed import KeyedTable
from shopsight.sources.sheets import BATCH_BYTES, sheet_files, sheet_stream
from shopsight.sources.warehouse import Warehouse

CARTS_TABLE = "open_carts"
DAY_SECONDS = 86_400
COLUMNS = ["session_id", "customer_id", "activity_timestamp"]

# DuckDB statement of the abandoned carts over every arrived session.
ABANDONED_CARTS_SQL = """
SELECT DISTINCT session_id, customer_id, activity_timestamp FROM web_sessions s
WHERE customer_id IS NOT NULL AND activity_timestamp IS NOT NULL AND COALESCE(add_to_cart <> 0, TRUE)
  AND NOT EXISTS (SELECT 1 FROM web_sessions p WHERE p.customer_id = s.customer_id AND COALESCE(p.purchase <> 0, TRUE)
                  AND p.activity_timestamp BETWEEN s.activity_timestamp AND s.activity_timestamp + INTERVAL 24 HOUR)
"""


def cart_marks(sessions: DataFrame, hours: int) -> DataFrame:
    """Carts with their customer and day, and purchases with each day whose carts they can settle.
    A session that also buys settles itself, so it counts as a purchase only."""
    day, second = F.to_date("activity_timestamp"), seconds_of_day("activity_timestamp")
    bought = flag_is_true("purchase")
    first = F.when(bought, F.floor((second - hours * 3600) / DAY_SECONDS).cast("int")).otherwise(0)
    known = sessions.where(F.col("customer_id").isNotNull() & F.col("activity_timestamp").isNotNull()
                           & (bought | flag_is_true("add_to_cart")))
    return known.select(
        F.when(~bought, F.col("session_id")).alias("session_id"), "customer_id", "activity_timestamp", bought.alias("bought"),
        F.explode(F.sequence(F.date_add(day, first), day)).alias("_day")).select(
        F.concat_ws(" ", "_day", "customer_id").alias("customer_day"), *COLUMNS, "bought").distinct()


def settled_carts(marks: DataFrame, hours: int) -> DataFrame:
    """``marks`` with column ``abandoned``: whether no purchase follows a cart in time."""
    micros = (F.datediff(F.to_date("activity_timestamp"), F.lit("1970-01-01")) * DAY_SECONDS
              + seconds_of_day("activity_timestamp")) * 1_000_000
    in_time = Window.partitionBy("customer_day").orderBy(micros.cast("long")).rangeBetween(0, hours * 3_600_000_000)
    return marks.withColumn("abandoned", ~F.max("bought").over(in_time))


def stream_abandoned_carts(spark: SparkSession, source: str, warehouse: str, checkpoint: str, hours: int = 24,
                           fmt: str = "parquet", batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Process every session file present, then return the abandoned carts among all sessions so far."""
    table = KeyedTable(Warehouse(spark, warehouse), CARTS_TABLE, "customer_day")
    stream = sheet_stream(spark, source, "web_sessions", fmt, batch_bytes)

    def merge(batch: DataFrame, batch_id: int) -> None:
        marks = cart_marks(batch, hours)
        if table.exists():
            stored = table.read_keys(marks.select("customer_day")).select(marks.columns)
            table.upsert(settled_carts(marks.unionByName(stored).distinct(), hours))
        else:
            table.replace(settled_carts(marks, hours))

    (stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
     .trigger(availableNow=True).start().awaitTermination())
    if not table.exists():
        return spark.createDataFrame([], SESSIONS).select(COLUMNS)
    return table.read().where("abandoned").select(COLUMNS)


def run_stream_abandoned_carts(spark: SparkSession, root: str) -> DataFrame:
    """Stream the sessions sheet of ``root`` into a new warehouse."""
    return stream_abandoned_carts(spark, sheet_files(root, "web_sessions"), scratch_path(spark, "warehouse"),
                                  scratch_path(spark, "stream_checkpoint"))
