"""The dashboard's figures, computed from the stored warehouse and published as one table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsight.plans import reports, risk
from shopsight.sources.warehouse import Warehouse

FIGURES = "dashboard_figures"


def warehouse_reports(wh: Warehouse) -> dict[str, tuple[DataFrame, str | None]]:
    """Each summary report over the stored tables, with the column that labels its rows."""
    orders, customers = wh.read("fact_orders"), wh.read("dim_customer")
    scores = wh.read("customer_risk_scores")
    return {
        "revenue_by_category": (reports.revenue_by_category(orders, wh.read("dim_product")), "category"),
        "revenue_by_city": (reports.revenue_by_city(orders, customers), "city"),
        "marketing_roas": (reports.marketing_roas(wh.read("fact_marketing_perf"), wh.read("dim_campaign")), "source"),
        "support_summary": (reports.support_summary(wh.read("fact_support_tickets")), "issue_type"),
        "risk_overview": (risk.risk_overview(scores), None),
        "risk_distribution": (risk.risk_distribution(scores), "risk_level"),
    }


def long_form(name: str, report: DataFrame, label: str | None) -> DataFrame:
    """One row per report row and number: report, label, metric, value."""
    metrics = [c for c in report.columns if c != label]
    labelled = F.lit(None).cast("string") if label is None else F.col(label)
    return report.select(F.lit(name).alias("report"), labelled.alias("label"),
                         *[F.col(c).cast("double").alias(c) for c in metrics]).unpivot(
        ["report", "label"], metrics, "metric", "value")


def publish_dashboard(spark: SparkSession, warehouse: str) -> DataFrame:
    """Compute every report from the stored tables, replace the published figures whole and
    return them."""
    wh = Warehouse(spark, warehouse)
    figures = [long_form(name, report, label) for name, (report, label) in warehouse_reports(wh).items()]
    wh.replace(reduce(DataFrame.unionByName, figures), FIGURES)
    return wh.read(FIGURES)
