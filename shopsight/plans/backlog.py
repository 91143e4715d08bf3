"""Support tickets opened, closed and still open, per day and channel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopsight.functions.columns import seconds_of_day
from shopsight.sources.sheets import Sheets

DAY_SECONDS = 86_400

# DuckDB statement of the backlog; tickets that close long after the last day never close in it.
SUPPORT_BACKLOG_SQL = """
WITH t AS (SELECT channel, created_at, CAST(created_at AS DATE) AS opened_on,
                  CASE WHEN resolution_hours < 1000000 THEN CAST(created_at + to_microseconds(
                      CAST(greatest(resolution_hours, 0) * 3600000000 AS BIGINT)) AS DATE) END AS closed_on
           FROM support_tickets WHERE created_at IS NOT NULL),
     grid AS (SELECT CAST(g.d AS DATE) AS day, c.channel
              FROM (SELECT min(opened_on) AS lo, max(opened_on) AS hi FROM t) b,
                   generate_series(b.lo, b.hi, INTERVAL 1 DAY) AS g(d), (SELECT DISTINCT channel FROM t) c)
SELECT day, channel, CAST((SELECT COUNT(*) FROM t WHERE t.channel IS NOT DISTINCT FROM grid.channel AND opened_on = day) AS BIGINT),
       CAST((SELECT COUNT(*) FROM t WHERE t.channel IS NOT DISTINCT FROM grid.channel AND closed_on = day) AS BIGINT),
       CAST((SELECT COUNT(*) FROM t WHERE t.channel IS NOT DISTINCT FROM grid.channel AND opened_on <= day
             AND (closed_on IS NULL OR closed_on > day)) AS BIGINT)
FROM grid
"""


def support_backlog(tickets: DataFrame) -> DataFrame:
    """One row per channel and day from the first to the last ticket. A ticket closes its hours of
    resolution after it was created: at once if they are 0 or fewer, never if they are null.

    Tickets are counted per day first, so the running total sees one row per day and channel."""
    later = F.floor((seconds_of_day("created_at") + F.greatest("resolution_hours", F.lit(0)) * 3600) / DAY_SECONDS)
    later = F.when(F.col("resolution_hours").isNotNull(), later)
    known = tickets.where(F.col("created_at").isNotNull()).select("channel", F.to_date("created_at").alias("day"), later.alias("_later"))
    first, last = known.agg(F.min("day"), F.max("day")).first()

    closed_on = F.when(F.col("_later") <= F.datediff(F.lit(last), "day"), F.date_add("day", F.col("_later").cast("int")))
    changes = F.array(F.struct("day", F.lit(1).alias("opened"), F.lit(0).alias("closed")),
                      F.struct(closed_on.alias("day"), F.lit(0).alias("opened"), F.lit(1).alias("closed")))
    counts = (known.select("channel", F.explode(changes).alias("_c")).where("_c.day is not null")
              .groupBy("channel", "_c.day").agg(F.sum("_c.opened").alias("opened"), F.sum("_c.closed").alias("closed")))
    days = F.explode(F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date")))
    every = known.select("channel").distinct().select("channel", days.alias("day"), F.lit(0).alias("opened"), F.lit(0).alias("closed"))
    full = counts.unionByName(every).groupBy("day", "channel").agg(F.sum("opened").alias("opened"), F.sum("closed").alias("closed"))
    so_far = Window.partitionBy("channel").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return full.withColumn("open_at_end", F.sum(F.col("opened") - F.col("closed")).over(so_far))


def run_support_backlog(spark: SparkSession, root: str) -> DataFrame:
    return support_backlog(Sheets(spark, root).support_tickets)
