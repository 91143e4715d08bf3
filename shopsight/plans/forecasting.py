"""Forecasting churn: features as they were known at a past date, what the
customers did in the year after it, and a test of the forecast on a later year.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsight.functions.columns import segment_code
from shopsight.operators.forest import Forest
from shopsight.operators.keys import assign_keys
from shopsight.plans import churn
from shopsight.plans.features import CUSTOMER_FEATURES_SQL, customer_features
from shopsight.schemas import CUSTOMER_COLUMNS, FEATURES
from shopsight.session import scratch_path
from shopsight.sources.sheets import Sheets

CUTOFFS = [dt.date(2017, 12, 31), dt.date(2018, 12, 31)]
# A forecast may also look at past orders: they don't state whether the customer will stop.
FORECAST_INPUTS = [*churn.MODEL_INPUTS, "total_orders", "total_spent", "avg_order_value", "days_since_last_order"]
GROUPS = 10


def _snapshot_sql(cutoff: dt.date) -> str:
    day = f"DATE '{cutoff}'"
    columns = ", ".join(f"CAST({day} - last_order_date AS BIGINT) AS {c}" if c == "days_since_last_order" else c
                        for c in FEATURES.fieldNames())
    return f"""
SELECT {day} AS cutoff, {columns},
       CAST(COALESCE(customer_id NOT IN (
           SELECT customer_id FROM main.shop_orders
           WHERE customer_id IS NOT NULL AND order_date BETWEEN {day} + 1 AND {day} + 365), TRUE) AS INTEGER)
           AS churned_later
FROM (WITH shop_orders AS (SELECT * FROM main.shop_orders WHERE order_date <= {day}),
           support_tickets AS (SELECT * FROM main.support_tickets WHERE CAST(created_at AS DATE) <= {day}),
           web_sessions AS (SELECT * FROM main.web_sessions WHERE CAST(activity_timestamp AS DATE) <= {day})
      SELECT * FROM ({CUSTOMER_FEATURES_SQL}) known) f
WHERE last_order_date > {day} - 365"""


# DuckDB statement of the snapshots over the sheets.
CHURN_SNAPSHOTS_SQL = " UNION ALL ".join(map(_snapshot_sql, CUTOFFS))


def snapshot(customers: DataFrame, orders: DataFrame, tickets: DataFrame, sessions: DataFrame,
             cutoff: dt.date) -> DataFrame:
    """Customers who were active at ``cutoff``: their features from what had happened by
    then, and ``churned_later``, 1 when they placed no order in the following 365 days."""
    day = F.lit(cutoff).cast("date")

    def by_then(rows: DataFrame, time: str) -> DataFrame:
        return rows.where(F.col(time).cast("date") <= day)
    known = customer_features(customers, by_then(orders, "order_date"), by_then(tickets, "created_at"),
                              by_then(sessions, "activity_timestamp"), cutoff)
    active = known.where(F.col("last_order_date").isNotNull() & (F.col("days_since_last_order") < churn.CHURN_DAYS))
    ahead = F.datediff("order_date", day)
    returned = orders.where(ahead.between(1, churn.CHURN_DAYS)).select("customer_id").distinct()
    return active.join(returned.withColumn("_returned", F.lit(True)), "customer_id", "left").select(
        day.alias("cutoff"), *FEATURES.fieldNames(), F.col("_returned").isNull().cast("int").alias("churned_later"))


def churn_snapshots(customers: DataFrame, orders: DataFrame, tickets: DataFrame, sessions: DataFrame,
                    cutoffs: list[dt.date] = CUTOFFS) -> DataFrame:
    """The snapshots of all ``cutoffs``."""
    return reduce(DataFrame.unionByName, [snapshot(customers, orders, tickets, sessions, c) for c in cutoffs])


def train_forecast(snapshots: DataFrame) -> Forest:
    """A forest that learns ``churned_later``; it records the ordered inputs."""
    labels = snapshots.withColumn("segment_code", segment_code("segment")).withColumn("churned", F.col("churned_later"))
    return churn.train(labels, inputs=FORECAST_INPUTS)


def forecast(model: Forest, snapshots: DataFrame) -> DataFrame:
    """Each snapshot row's probability of churn beside its outcome."""
    rows = snapshots.withColumn("segment_code", segment_code("segment"))
    return churn.churn_probability(model, rows).select(
        "cutoff", *CUSTOMER_COLUMNS, "churn_probability", "churned_later")


def score_groups(scored: DataFrame, groups: int = GROUPS) -> DataFrame:
    """Rank the rows by probability, highest first, and cut them into ``groups`` whose sizes
    differ by one at most, larger ones first. Rows are numbered per range of scores, so no
    task ranks them all."""
    ranked = assign_keys(scored.select((-F.col("churn_probability")).alias("_order"), "churned_later"),
                         "_rank", order_cols=["_order"])
    size, larger = divmod(ranked.count(), groups)
    place = F.col("_rank") - 1
    in_larger = F.floor(place / (size + 1))
    group = F.when(in_larger < larger, in_larger).otherwise(F.floor((place - larger) / max(size, 1)))
    return (ranked.groupBy((group + 1).cast("int").alias("decile"))
            .agg(F.count(F.lit(1)).alias("customers"), F.sum("churned_later").cast("long").alias("churned"),
                 F.avg(-F.col("_order")).alias("mean_score")))


def backtest_churn(snapshots: DataFrame, learn_from: dt.date, test_on: dt.date, model_path: str,
                   scored_path: str) -> DataFrame:
    """Learn from the snapshot of one date, save the model, write the score and outcome of
    every customer of a later date, and report how many churners each group of scores holds."""
    spark = snapshots.sparkSession
    past = snapshots.where(F.col("cutoff") == F.lit(learn_from)).persist()  # the forest scans its input often
    churn.save_model(train_forecast(past), model_path)
    past.unpersist()
    later = snapshots.where(F.col("cutoff") == F.lit(test_on))
    forecast(churn.load_model(model_path), later).write.mode("overwrite").parquet(scored_path)
    return score_groups(spark.read.parquet(scored_path))


def snapshots_from_sheets(spark: SparkSession, root: str, cutoffs: list[dt.date] = CUTOFFS) -> DataFrame:
    s = Sheets(spark, root)
    return churn_snapshots(s.crm_customers, s.shop_orders, s.support_tickets, s.web_sessions, cutoffs)


def run_churn_snapshots(spark: SparkSession, root: str) -> DataFrame:
    return snapshots_from_sheets(spark, root)


def run_backtest_churn(spark: SparkSession, root: str) -> DataFrame:
    """Learn from the customers of the end of 2017 and test on those of the end of 2018."""
    return backtest_churn(snapshots_from_sheets(spark, root), *CUTOFFS, scratch_path(spark, "forecast_model"),
                          scratch_path(spark, "forecast_scores"))
