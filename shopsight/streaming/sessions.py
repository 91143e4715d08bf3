"""Daily funnel counts per device, kept current as sessions stream in.

The aggregation keeps one state row per (day, device) and no watermark, so
a session that arrives long after its day still counts in that day; state
grows with days x devices, not with sessions. Each micro-batch emits the
updated totals and merges them into the result table by key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsight.functions.columns import flag_is_true
from shopsight.schemas import SESSIONS
from shopsight.sources.sheets import BATCH_BYTES, sheet_stream
from shopsight.sources.warehouse import Warehouse

FUNNEL_TABLE = "session_funnel_daily"
KEYS = ["activity_date", "device_type"]

# DuckDB statement of the funnel over every arrived session.
DAILY_FUNNEL_SQL = """
SELECT CAST(activity_timestamp AS DATE) AS activity_date, device_type, CAST(COUNT(*) AS BIGINT) AS sessions,
       CAST(COUNT(*) FILTER (WHERE page_view IS NULL OR page_view <> 0) AS BIGINT) AS page_views,
       CAST(COUNT(*) FILTER (WHERE add_to_cart IS NULL OR add_to_cart <> 0) AS BIGINT) AS cart_adds,
       CAST(COUNT(*) FILTER (WHERE checkout IS NULL OR checkout <> 0) AS BIGINT) AS checkouts,
       CAST(COUNT(*) FILTER (WHERE purchase IS NULL OR purchase <> 0) AS BIGINT) AS purchases
FROM web_sessions WHERE activity_timestamp IS NOT NULL GROUP BY 1, 2
"""


def daily_funnel(sessions: DataFrame) -> DataFrame:
    """Sessions and funnel-step counts per day and device (batch or stream)."""
    return (sessions.filter(F.col("activity_timestamp").isNotNull())
            .groupBy(F.to_date("activity_timestamp").alias("activity_date"), "device_type")
            .agg(F.count(F.lit(1)).alias("sessions"),
                 F.count_if(flag_is_true("page_view")).alias("page_views"),
                 F.count_if(flag_is_true("add_to_cart")).alias("cart_adds"),
                 F.count_if(flag_is_true("checkout")).alias("checkouts"),
                 F.count_if(flag_is_true("purchase")).alias("purchases")))


def merge_by_key(current: DataFrame | None, updates: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``updates`` replace the rows of ``current`` with equal keys
    (null keys compare equal)."""
    if current is None:
        return updates
    cond = None
    for k in keys:
        c = current[k].eqNullSafe(updates[k])
        cond = c if cond is None else cond & c
    return current.join(updates, cond, "left_anti").unionByName(updates)


def stream_session_funnel(spark: SparkSession, source: str, warehouse: str, checkpoint: str,
                          fmt: str = "parquet", batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Process every session file present, then return the funnel table."""
    wh = Warehouse(spark, warehouse)
    stream = sheet_stream(spark, source, "web_sessions", fmt, batch_bytes)

    def merge(updates: DataFrame, batch_id: int) -> None:
        current = wh.read(FUNNEL_TABLE) if wh.exists(FUNNEL_TABLE) else None
        wh.replace(merge_by_key(current, updates, KEYS), FUNNEL_TABLE)

    query = (daily_funnel(stream).writeStream.outputMode("update").foreachBatch(merge)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    if not wh.exists(FUNNEL_TABLE):
        return daily_funnel(spark.createDataFrame([], SESSIONS))
    return wh.read(FUNNEL_TABLE)


def run_stream_session_funnel(spark: SparkSession, root: str) -> DataFrame:
    from shopsight.session import scratch_path
    from shopsight.sources.sheets import sheet_files
    return stream_session_funnel(spark, sheet_files(root, "web_sessions"), scratch_path(spark, "warehouse"),
                                 scratch_path(spark, "stream_checkpoint"))
