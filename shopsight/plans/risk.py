"""Risk reports over the published risk table (one row per customer with
its churn risk score and tier)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopsight.functions.columns import RISK_TIERS, risk_level
from shopsight.schemas import CUSTOMER_COLUMNS, RISK_COLUMNS

LISTING_COLUMNS = ["name", "city", "segment", "churn_risk_score", "risk_level", "total_orders",
                   "total_spent", "ticket_count", "avg_satisfaction", "days_since_last_order"]
TOP_RISK_COLUMNS = ["name", "city", "segment", "churn_risk_score", "risk_level", "ticket_count",
                    "avg_satisfaction", "avg_resolution_hours", "days_since_last_order"]
SAMPLE_COLUMNS = ["name", "city", "segment", "churn_risk_score", "risk_level", "days_since_last_order"]
SAMPLE_SEED = 42


def tier_scores(df: DataFrame, raw_score: str | Column) -> DataFrame:
    """Add churn_risk_score (the raw 0-100 score to one place, halves to
    even) and risk_level, tiered on the rounded score."""
    raw = F.col(raw_score) if isinstance(raw_score, str) else raw_score
    return (df.withColumn("churn_risk_score", F.rint(raw.cast("double") * 10.0) / 10.0)
              .withColumn("risk_level", risk_level("churn_risk_score")))


def risk_levels(scored: DataFrame) -> DataFrame:
    return scored.select(*CUSTOMER_COLUMNS, "churn_risk_score", "risk_level")


def risk_table(scored: DataFrame) -> DataFrame:
    return scored.select(*RISK_COLUMNS)


def risk_listing(risk: DataFrame, level: str | None = None) -> DataFrame:
    """Customers by score, highest first, optionally for one tier."""
    rows = risk if level is None else risk.filter(F.col("risk_level") == level)
    return rows.select(*LISTING_COLUMNS).orderBy(F.col("churn_risk_score").desc())


def risk_overview(risk: DataFrame) -> DataFrame:
    """Customers, high-risk customers, mean score and total spend."""
    return risk.agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("risk_level") == "High Risk").alias("high_risk"),
        F.avg("churn_risk_score").alias("avg_score"),
        F.sum("total_spent").cast("double").alias("total_revenue"))


def risk_distribution(risk: DataFrame) -> DataFrame:
    """Customers per tier, all three tiers shown, most customers first."""
    counts = risk.groupBy("risk_level").agg(F.count(F.lit(1)).alias("customers"))
    tiers = risk.sparkSession.createDataFrame([(t,) for t, _ in RISK_TIERS], "risk_level string")
    return (tiers.join(counts, "risk_level", "left")
            .select("risk_level", F.coalesce("customers", F.lit(0)).cast("long").alias("customers"))
            .orderBy(F.col("customers").desc(), "risk_level"))


def top_risk_customers(scored: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest scores, ties by customer id, name, city, segment."""
    order = [F.col("churn_risk_score").desc()] + [F.col(c).asc_nulls_last() for c in CUSTOMER_COLUMNS]
    top = scored.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      *TOP_RISK_COLUMNS)


def score_summary(risk: DataFrame) -> DataFrame:
    s = F.col("churn_risk_score")
    return risk.agg(F.avg(s).alias("avg_score"), F.max(s).alias("max_score"), F.min(s).alias("min_score"),
                    F.count_if(s >= 75).alias("at_least_75"), F.count_if(s >= 50).alias("at_least_50"))


def risk_sample(risk: DataFrame, n: int = 2000, seed: int = SAMPLE_SEED) -> DataFrame:
    """Exactly min(n, rows) distinct rows, chosen by a seeded hash of each
    row's values, so the sample does not depend on partitioning."""
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in risk.columns])
    return risk.orderBy(h, *[F.col(c) for c in SAMPLE_COLUMNS]).limit(n).select(*SAMPLE_COLUMNS)
