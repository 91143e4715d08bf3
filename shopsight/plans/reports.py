"""Revenue, marketing and support reports.

Facts are aggregated on their join key before meeting a dimension, so a
product or customer that holds a large share of the orders is summed
map-side and the join sees one row per key. Money is summed as exact
decimals and turned into doubles last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopsight.functions.columns import count_true, safe_ratio
from shopsight.plans.loading import (campaign_dimension, extend_calendar, marketing_fact,
                                     order_calendar)
from shopsight.sources.sheets import Sheets

REVENUE_BY_CATEGORY_SQL = """
SELECT p.category,
       CAST(SUM(o.price) AS DOUBLE) AS total_revenue,
       CAST(COUNT(o.order_id) AS BIGINT) AS total_orders
FROM shop_orders o JOIN catalog_products p ON o.product_id = p.product_id
GROUP BY p.category
"""

REVENUE_BY_CITY_SQL = """
WITH g AS (
  SELECT c.city, SUM(o.price) AS rev, COUNT(DISTINCT c.customer_id) AS customers
  FROM shop_orders o JOIN crm_customers c ON o.customer_id = c.customer_id
  GROUP BY c.city)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY rev DESC NULLS FIRST, city ASC NULLS LAST) AS INTEGER) AS rank,
       city, CAST(rev AS DOUBLE) AS total_revenue, CAST(customers AS BIGINT) AS customers
FROM g ORDER BY rank LIMIT 15
"""

MARKETING_ROAS_SQL = """
SELECT d.source,
       CAST(SUM(f.spend) AS DOUBLE) AS total_spend,
       CAST(SUM(f.revenue) AS DOUBLE) AS total_revenue,
       CAST(ROUND(SUM(f.revenue) / NULLIF(SUM(f.spend), 0), 2) AS DOUBLE) AS roas
FROM ad_campaigns f JOIN ad_campaigns d ON f.campaign_id = d.campaign_id
GROUP BY d.source
"""

SUPPORT_SUMMARY_SQL = """
SELECT issue_type, CAST(COUNT(*) AS BIGINT) AS ticket_count,
       CAST(ROUND(AVG(resolution_hours), 1) AS DOUBLE) AS avg_hours,
       CAST(ROUND(AVG(satisfaction_score), 2) AS DOUBLE) AS avg_satisfaction
FROM support_tickets GROUP BY issue_type
"""

AGENT_PERFORMANCE_SQL = """
SELECT agent_id, CAST(COUNT(*) AS BIGINT) AS tickets,
       CAST(COUNT(*) FILTER (WHERE resolution_status = 'Resolved') AS BIGINT) AS resolved,
       CAST(COUNT(*) FILTER (WHERE resolution_status = 'Escalated') AS BIGINT) AS escalated,
       CAST(AVG(CAST(satisfaction_score AS DOUBLE)) AS DOUBLE) AS avg_satisfaction,
       CAST(AVG(CAST(resolution_hours AS DOUBLE)) AS DOUBLE) AS avg_hours,
       CAST(COUNT(*) FILTER (WHERE resolution_status = 'Escalated') AS DOUBLE) / COUNT(*) AS escalation_rate
FROM support_tickets GROUP BY agent_id
"""

CAMPAIGN_FUNNEL_SQL = """
SELECT source, goal,
       CAST(COALESCE(SUM(impressions), 0) AS BIGINT) AS impressions,
       CAST(COALESCE(SUM(clicks), 0) AS BIGINT) AS clicks,
       CAST(COALESCE(SUM(conversions), 0) AS BIGINT) AS conversions,
       CAST(COALESCE(SUM(clicks), 0) AS DOUBLE) / NULLIF(COALESCE(SUM(impressions), 0), 0) AS ctr,
       CAST(COALESCE(SUM(conversions), 0) AS DOUBLE) / NULLIF(COALESCE(SUM(clicks), 0), 0) AS cvr
FROM ad_campaigns GROUP BY source, goal
"""

SPEND_VS_REVENUE_SQL = f"""
SELECT source, 'total_spend' AS metric, total_spend AS amount FROM ({MARKETING_ROAS_SQL}) r
UNION ALL
SELECT source, 'total_revenue', total_revenue FROM ({MARKETING_ROAS_SQL}) r
"""

REVENUE_BY_MONTH_SQL = """
WITH days AS (
  SELECT CAST(g.d AS DATE) AS d
  FROM (SELECT min(order_date) AS lo, max(order_date) AS hi FROM shop_orders) b,
       generate_series(b.lo, b.hi, INTERVAL 1 DAY) AS g(d) WHERE b.lo IS NOT NULL
  UNION SELECT CAST(d AS DATE) FROM generate_series(DATE '2015-01-01', DATE '2019-12-31', INTERVAL 1 DAY) AS g(d)),
months AS (SELECT DISTINCT CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
                  strftime(d, '%B') AS month_name FROM days),
g AS (SELECT CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month,
             SUM(price) AS rev, COUNT(*) AS orders, COUNT(DISTINCT customer_id) AS customers
      FROM shop_orders WHERE order_date IS NOT NULL GROUP BY 1, 2)
SELECT m.year, m.month, m.month_name, COALESCE(CAST(g.rev AS DOUBLE), 0.0) AS revenue,
       CAST(COALESCE(g.orders, 0) AS BIGINT) AS orders, CAST(COALESCE(g.customers, 0) AS BIGINT) AS customers
FROM months m LEFT JOIN g ON m.year = g.year AND m.month = g.month
"""

CUSTOMER_LIFETIME_VALUE_SQL = """
WITH o AS (
  SELECT customer_id, COUNT(order_id) AS orders, SUM(price) AS rev, COUNT(order_date) AS dated,
         MIN(order_date) AS first_order_date, MAX(order_date) AS last_order_date
  FROM shop_orders WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT customer_id,
       customer_id IN (SELECT customer_id FROM crm_customers WHERE customer_id IS NOT NULL) AS known_customer,
       CAST(orders AS BIGINT) AS orders, CAST(rev AS DOUBLE) AS revenue, first_order_date, last_order_date,
       CAST(last_order_date - first_order_date AS BIGINT) AS active_days,
       CASE WHEN dated >= 2 THEN CAST(last_order_date - first_order_date AS DOUBLE) / (dated - 1) END
           AS avg_days_between_orders
FROM o
"""

SEGMENT_REVENUE_BY_CATEGORY_SQL = """
SELECT p.category,
       CAST(SUM(o.price) AS DOUBLE) AS total_revenue,
       CAST(COUNT(o.order_id) AS BIGINT) AS total_orders
FROM shop_orders o JOIN catalog_products p ON o.product_id = p.product_id
WHERE o.customer_id IN (SELECT customer_id FROM crm_customers WHERE segment = 'Premium')
GROUP BY p.category
"""


COHORT_RETENTION_SQL = """
WITH m AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS month
           FROM shop_orders WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
c AS (SELECT *, min(month) OVER (PARTITION BY customer_id) AS cohort_month FROM m),
n AS (SELECT cohort_month, month, CAST(COUNT(*) AS BIGINT) AS customers FROM c GROUP BY cohort_month, month),
s AS (SELECT cohort_month, CAST(COUNT(DISTINCT customer_id) AS BIGINT) AS cohort_size FROM c GROUP BY cohort_month)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_since,
       customers, cohort_size, customers / cohort_size AS retention
FROM n JOIN s USING (cohort_month)
"""


def _by_key(orders: DataFrame, key: str) -> DataFrame:
    """Per non-null key: exact revenue and the orders with an id."""
    return (orders.filter(F.col(key).isNotNull()).groupBy(key)
            .agg(F.sum("price").alias("_rev"), F.count("order_id").alias("_orders")))


def revenue_by_category(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue (sum of price, the order's whole revenue) and orders per
    category as written; a product listed twice counts its orders twice."""
    per_product = _by_key(orders, "product_id")
    joined = per_product.join(products.select("product_id", "category"), "product_id")
    return (joined.groupBy("category")
            .agg(F.sum("_rev").cast("double").alias("total_revenue"),
                 F.sum("_orders").cast("long").alias("total_orders"))
            .orderBy(F.col("total_revenue").desc_nulls_first(), F.col("category").asc_nulls_last()))


def segment_revenue_by_category(orders: DataFrame, products: DataFrame, customers: DataFrame,
                                segment: str = "Premium") -> DataFrame:
    """Category revenue of the orders whose customer has a row in
    ``segment``; each order counts once however many rows match."""
    members = customers.filter(F.col("segment") == segment).select("customer_id")
    return revenue_by_category(orders.join(members, "customer_id", "left_semi"), products)


def revenue_by_city(orders: DataFrame, customers: DataFrame, k: int = 15) -> DataFrame:
    """The ``k`` cities with the highest revenue, with exact distinct
    ordering customers, ranked by revenue (null first) then city."""
    per_customer = _by_key(orders, "customer_id")
    joined = per_customer.join(customers.select("customer_id", "city"), "customer_id")
    by_city = joined.groupBy("city").agg(
        F.sum("_rev").alias("_rev"), F.count_distinct("customer_id").alias("customers"))
    order = [F.col("_rev").desc_nulls_first(), F.col("city").asc_nulls_last()]
    top = by_city.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "city",
                      F.col("_rev").cast("double").alias("total_revenue"),
                      F.col("customers").cast("long").alias("customers"))


def approx_customers_by_city(orders: DataFrame, customers: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct ordering customers for every city from mergeable
    HyperLogLog sketches: about 0.8% standard error at ``lg_k`` 14, and the
    sketch counts small sets exactly."""
    ids = orders.filter(F.col("customer_id").isNotNull()).select("customer_id").distinct()
    joined = ids.join(customers.select("customer_id", "city"), "customer_id")
    return joined.groupBy("city").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", lg_k)).cast("long").alias("customers_estimate"))


def order_value_quantiles(orders: DataFrame, products: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 of order value per category (rank error
    at most 1/``accuracy`` of the category's orders), with the exact count."""
    joined = (orders.filter(F.col("product_id").isNotNull()).select("product_id", "price")
              .join(products.select("product_id", "category"), "product_id"))
    price = F.col("price").cast("double")
    q = F.percentile_approx(price, [0.5, 0.9, 0.99], accuracy)
    out = joined.groupBy("category").agg(F.count("price").alias("orders"), q.alias("_q"))
    return out.select("category", F.col("orders").cast("long"),
                      *[F.col("_q")[i].alias(n) for i, n in enumerate(["p50", "p90", "p99"])])


def customer_lifetime_value(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Per ordering customer id: orders, revenue, first and last order
    dates, the days between them, and the mean gap between dated orders
    (null below two); ``known_customer`` tells whether the customer sheet
    holds the id."""
    per = (orders.filter(F.col("customer_id").isNotNull()).groupBy("customer_id")
           .agg(F.count("order_id").alias("orders"), F.sum("price").alias("_rev"),
                F.count("order_date").alias("_dated"), F.min("order_date").alias("first_order_date"),
                F.max("order_date").alias("last_order_date")))
    known = (customers.select("customer_id").filter(F.col("customer_id").isNotNull()).distinct()
             .withColumn("known_customer", F.lit(True)))
    span = F.datediff("last_order_date", "first_order_date")
    return per.join(known, "customer_id", "left").select(
        "customer_id", F.coalesce("known_customer", F.lit(False)).alias("known_customer"),
        F.col("orders").cast("long"), F.col("_rev").cast("double").alias("revenue"),
        "first_order_date", "last_order_date", span.cast("long").alias("active_days"),
        F.when(F.col("_dated") >= 2, span.cast("double") / (F.col("_dated") - 1)).alias("avg_days_between_orders"))


def marketing_roas(perf: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Per source: spend, revenue and their ratio to 2 places (halves away
    from zero), null at zero or missing spend; null ratios first."""
    per_campaign = (perf.filter(F.col("campaign_id").isNotNull()).groupBy("campaign_id")
                    .agg(F.sum("spend").alias("_spend"), F.sum("revenue").alias("_rev")))
    joined = per_campaign.join(campaigns.select("campaign_id", "source"), "campaign_id")
    g = joined.groupBy("source").agg(F.sum("_spend").alias("_spend"), F.sum("_rev").alias("_rev"))
    roas = F.round(F.try_divide(F.col("_rev"), F.when(F.col("_spend") != 0, F.col("_spend"))), 2)
    return g.select("source", F.col("_spend").cast("double").alias("total_spend"),
                    F.col("_rev").cast("double").alias("total_revenue"),
                    roas.cast("double").alias("roas")).orderBy(
        F.col("roas").desc_nulls_first(), F.col("source").asc_nulls_last())


def spend_vs_revenue(roas: DataFrame) -> DataFrame:
    """Spend and revenue per source in long form: (source, metric, amount)."""
    return roas.unpivot(["source"], ["total_spend", "total_revenue"], "metric", "amount")


def support_summary(tickets: DataFrame) -> DataFrame:
    """Per issue type: tickets, mean hours (1 place) and mean satisfaction
    (2 places), rounding the decimal mean halves away from zero; slowest
    first with null first."""
    g = tickets.groupBy("issue_type").agg(
        F.count(F.lit(1)).alias("ticket_count"),
        F.round(F.avg("resolution_hours"), 1).cast("double").alias("avg_hours"),
        F.round(F.avg("satisfaction_score"), 2).cast("double").alias("avg_satisfaction"))
    return g.orderBy(F.col("avg_hours").desc_nulls_first(), F.col("issue_type").asc_nulls_last())


def agent_performance(tickets: DataFrame) -> DataFrame:
    """Per agent id as written: tickets, resolved, escalated, mean
    satisfaction and hours, and the escalation rate."""
    status = F.col("resolution_status")
    g = tickets.groupBy("agent_id").agg(
        F.count(F.lit(1)).alias("tickets"),
        count_true(status == "Resolved").alias("resolved"),
        count_true(status == "Escalated").alias("escalated"),
        (F.sum("satisfaction_score").cast("double") / F.count("satisfaction_score")).alias("avg_satisfaction"),
        (F.sum("resolution_hours").cast("double") / F.count("resolution_hours")).alias("avg_hours"))
    return g.withColumn("escalation_rate", F.col("escalated") / F.col("tickets"))


def campaign_funnel_by_source(campaigns: DataFrame) -> DataFrame:
    """Per (source, goal): impressions, clicks and conversions summed, with
    click-through and conversion rates (null at a zero denominator)."""
    g = campaigns.groupBy("source", "goal").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in ("impressions", "clicks", "conversions")])
    return g.withColumns({"ctr": safe_ratio("clicks", "impressions"),
                          "cvr": safe_ratio("conversions", "clicks")})


def revenue_by_month(orders: DataFrame, calendar: DataFrame) -> DataFrame:
    """Revenue, orders and distinct customers per calendar month; months
    without orders show zeros."""
    months = calendar.select("year", "month", "month_name").distinct()
    dated = orders.filter(F.col("order_date").isNotNull()).select(
        F.year("order_date").alias("year"), F.month("order_date").alias("month"), "price", "customer_id")
    g = dated.groupBy("year", "month").agg(
        F.sum("price").alias("_rev"), F.count(F.lit(1)).alias("orders"),
        F.count_distinct("customer_id").alias("customers"))
    return months.join(g, ["year", "month"], "left").select(
        F.col("year").cast("int"), F.col("month").cast("int"), "month_name",
        F.coalesce(F.col("_rev").cast("double"), F.lit(0.0)).alias("revenue"),
        F.coalesce("orders", F.lit(0)).cast("long").alias("orders"),
        F.coalesce("customers", F.lit(0)).cast("long").alias("customers"))


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Per month of first order and later month: how many of the cohort's customers ordered
    in it, and their share of the cohort. A customer's set of months is bounded by the calendar."""
    month = F.trunc("order_date", "month")
    months = (orders.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
              .groupBy("customer_id").agg(F.collect_set(month).alias("_months")))
    active = months.select(F.array_min("_months").alias("cohort_month"), F.explode("_months").alias("_month"))
    since = ((F.year("_month") - F.year("cohort_month")) * 12 + F.month("_month") - F.month("cohort_month")).cast("int")
    counts = active.groupBy("cohort_month", since.alias("months_since")).agg(F.count(F.lit(1)).alias("customers"))
    size = F.max("customers").over(Window.partitionBy("cohort_month"))  # all of a cohort ordered in its own month
    return counts.withColumn("cohort_size", size).withColumn("retention", F.col("customers") / F.col("cohort_size"))


# ------------------------------------------------------------ jobs

def run_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    return cohort_retention(Sheets(spark, root).shop_orders)


def run_revenue_by_category(spark: SparkSession, root: str) -> DataFrame:
    s = Sheets(spark, root)
    return revenue_by_category(s.shop_orders, s.catalog_products)


def run_segment_revenue_by_category(spark: SparkSession, root: str, segment: str = "Premium") -> DataFrame:
    s = Sheets(spark, root)
    return segment_revenue_by_category(s.shop_orders, s.catalog_products, s.crm_customers, segment)


def run_revenue_by_city(spark: SparkSession, root: str) -> DataFrame:
    s = Sheets(spark, root)
    return revenue_by_city(s.shop_orders, s.crm_customers)


def run_approx_customers_by_city(spark: SparkSession, root: str) -> DataFrame:
    s = Sheets(spark, root)
    return approx_customers_by_city(s.shop_orders, s.crm_customers)


def run_customer_lifetime_value(spark: SparkSession, root: str) -> DataFrame:
    s = Sheets(spark, root)
    return customer_lifetime_value(s.shop_orders, s.crm_customers)


def run_order_value_quantiles(spark: SparkSession, root: str) -> DataFrame:
    s = Sheets(spark, root)
    return order_value_quantiles(s.shop_orders, s.catalog_products)


def run_marketing_roas(spark: SparkSession, root: str) -> DataFrame:
    c = Sheets(spark, root).ad_campaigns
    return marketing_roas(marketing_fact(c), campaign_dimension(c))


def run_spend_vs_revenue(spark: SparkSession, root: str) -> DataFrame:
    return spend_vs_revenue(run_marketing_roas(spark, root))


def run_support_summary(spark: SparkSession, root: str) -> DataFrame:
    return support_summary(Sheets(spark, root).support_tickets)


def run_agent_performance(spark: SparkSession, root: str) -> DataFrame:
    return agent_performance(Sheets(spark, root).support_tickets)


def run_campaign_funnel_by_source(spark: SparkSession, root: str) -> DataFrame:
    return campaign_funnel_by_source(Sheets(spark, root).ad_campaigns)


def run_revenue_by_month(spark: SparkSession, root: str) -> DataFrame:
    orders = Sheets(spark, root).shop_orders
    return revenue_by_month(orders, extend_calendar(order_calendar(orders)))
