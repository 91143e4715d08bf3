"""Per-customer features from orders, support tickets and web sessions.

Each fact is aggregated by customer id before it meets the customers, so
the joins see one row per customer instead of one per event and a customer
holding a large share of the orders is summed map-side. A customer row that
appears twice counts its orders twice, as the join of the two tables would.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsight.functions.columns import count_true, flag_is_true
from shopsight.schemas import CUSTOMER_COLUMNS, FEATURES
from shopsight.sources.sheets import CSV_READ, CSV_WRITE, Sheets

# Recency is measured from this day unless the caller names another; pinned
# so reruns reproduce. Pass as_of=None for the run date.
DEFAULT_AS_OF = dt.date(2020, 1, 1)

# DuckDB statements of the feature queries over the sheets, as of DEFAULT_AS_OF.
ORDER_FEATURES_SQL = """
SELECT c.customer_id, c.name, c.city, c.segment,
       CAST(COUNT(o.order_id) AS BIGINT) AS total_orders,
       COALESCE(CAST(SUM(o.price) AS DOUBLE), 0.0) AS total_spent,
       COALESCE(CAST(SUM(o.price) AS DOUBLE) / NULLIF(COUNT(o.price), 0), 0.0) AS avg_order_value,
       MAX(o.order_date) AS last_order_date,
       CAST(DATE '2020-01-01' - MAX(o.order_date) AS BIGINT) AS days_since_last_order
FROM crm_customers c LEFT JOIN shop_orders o ON c.customer_id = o.customer_id
GROUP BY c.customer_id, c.name, c.city, c.segment
"""

TICKET_FEATURES_SQL = """
SELECT customer_id,
       CAST(COUNT(ticket_id) AS BIGINT) AS ticket_count,
       COALESCE(CAST(SUM(satisfaction_score) AS DOUBLE) / NULLIF(COUNT(satisfaction_score), 0), 3.0)
           AS avg_satisfaction,
       COALESCE(CAST(SUM(resolution_hours) AS DOUBLE) / NULLIF(COUNT(resolution_hours), 0), 0.0)
           AS avg_resolution_hours,
       CAST(COUNT(*) FILTER (WHERE resolution_status = 'Resolved') AS BIGINT) AS resolved_tickets,
       CAST(COUNT(*) FILTER (WHERE resolution_status = 'Escalated') AS BIGINT) AS escalated_tickets
FROM support_tickets GROUP BY customer_id
"""

ACTIVITY_FEATURES_SQL = """
SELECT customer_id,
       CAST(COUNT(session_id) AS BIGINT) AS total_sessions,
       CAST(COUNT(*) FILTER (WHERE purchase IS NULL OR purchase <> 0) AS BIGINT) AS online_purchases,
       CAST(COUNT(*) FILTER (WHERE add_to_cart IS NULL OR add_to_cart <> 0) AS BIGINT) AS cart_additions,
       CAST(COUNT(*) FILTER (WHERE checkout IS NULL OR checkout <> 0) AS BIGINT) AS checkouts
FROM web_sessions GROUP BY customer_id
"""

CUSTOMER_FEATURES_SQL = f"""
WITH o AS ({ORDER_FEATURES_SQL}),
t AS ({TICKET_FEATURES_SQL}),
s AS ({ACTIVITY_FEATURES_SQL})
SELECT o.customer_id, o.name, o.city, o.segment, o.total_orders, o.total_spent, o.avg_order_value,
       o.last_order_date, COALESCE(o.days_since_last_order, 0) AS days_since_last_order,
       COALESCE(t.ticket_count, 0) AS ticket_count, COALESCE(t.avg_satisfaction, 0.0) AS avg_satisfaction,
       COALESCE(t.avg_resolution_hours, 0.0) AS avg_resolution_hours,
       COALESCE(t.resolved_tickets, 0) AS resolved_tickets, COALESCE(t.escalated_tickets, 0) AS escalated_tickets,
       COALESCE(s.total_sessions, 0) AS total_sessions, COALESCE(s.online_purchases, 0) AS online_purchases,
       COALESCE(s.cart_additions, 0) AS cart_additions, COALESCE(s.checkouts, 0) AS checkouts
FROM o LEFT JOIN t ON o.customer_id = t.customer_id LEFT JOIN s ON o.customer_id = s.customer_id
"""


def as_of_column(as_of) -> Column:
    return F.current_date() if as_of is None else F.lit(as_of).cast("date")


def order_aggregates(orders: DataFrame) -> DataFrame:
    """Per non-null customer id: orders with an id, exact price sum, priced
    orders and the last order date."""
    return (orders.filter(F.col("customer_id").isNotNull())
            .groupBy("customer_id")
            .agg(F.count("order_id").alias("_orders"), F.sum("price").alias("_spent"),
                 F.count("price").alias("_priced"), F.max("order_date").alias("last_order_date")))


def order_features(customers: DataFrame, orders: DataFrame, as_of=DEFAULT_AS_OF,
                   fill: bool = False) -> DataFrame:
    """One row per distinct (customer_id, name, city, segment): total_orders,
    total_spent, avg_order_value, last_order_date, days_since_last_order.
    Without orders, counts and money are 0 and the dates null (``fill``
    also sets days_since_last_order to 0)."""
    people = customers.groupBy(*CUSTOMER_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    joined = people.join(order_aggregates(orders), "customer_id", "left")
    m = F.col("_copies")
    days = F.datediff(as_of_column(as_of), F.col("last_order_date")).cast("long")
    return joined.select(
        *CUSTOMER_COLUMNS,
        F.coalesce(F.col("_orders") * m, F.lit(0)).cast("long").alias("total_orders"),
        F.coalesce((F.col("_spent") * m).cast("double"), F.lit(0.0)).alias("total_spent"),
        F.coalesce((F.col("_spent") * m).cast("double") / (F.col("_priced") * m),
                   F.lit(0.0)).alias("avg_order_value"),
        "last_order_date",
        (F.coalesce(days, F.lit(0).cast("long")) if fill else days).alias("days_since_last_order"))


def ticket_sums(tickets: DataFrame) -> DataFrame:
    """Per customer id of the tickets: additive parts of the ticket features
    (counts and exact decimal sums), so batches can be merged."""
    status = F.col("resolution_status")
    return tickets.groupBy("customer_id").agg(
        F.count("ticket_id").alias("ticket_count"),
        F.sum("satisfaction_score").alias("_sat_sum"), F.count("satisfaction_score").alias("_sat_n"),
        F.sum("resolution_hours").alias("_hours_sum"), F.count("resolution_hours").alias("_hours_n"),
        count_true(status == "Resolved").alias("resolved_tickets"),
        count_true(status == "Escalated").alias("escalated_tickets"))


def finish_ticket_features(sums: DataFrame) -> DataFrame:
    """Means from the ticket sums: satisfaction 3 when none rated, hours 0
    when none recorded."""
    return sums.select(
        "customer_id", "ticket_count",
        F.coalesce(F.col("_sat_sum").cast("double") / F.col("_sat_n"), F.lit(3.0)).alias("avg_satisfaction"),
        F.coalesce(F.col("_hours_sum").cast("double") / F.col("_hours_n"), F.lit(0.0)).alias("avg_resolution_hours"),
        "resolved_tickets", "escalated_tickets")


def ticket_features(tickets: DataFrame) -> DataFrame:
    """Per customer id of the tickets (null forms one row): ticket_count,
    avg_satisfaction (3 when none rated), avg_resolution_hours (0 when none),
    resolved_tickets, escalated_tickets."""
    return finish_ticket_features(ticket_sums(tickets))


def activity_features(sessions: DataFrame) -> DataFrame:
    """Per customer id of the sessions (null forms one row): total_sessions
    and the sessions with a purchase, a cart addition and a checkout, where
    any flag value other than 0 (null included) is true."""
    return sessions.groupBy("customer_id").agg(
        F.count("session_id").alias("total_sessions"),
        F.count_if(flag_is_true("purchase")).alias("online_purchases"),
        F.count_if(flag_is_true("add_to_cart")).alias("cart_additions"),
        F.count_if(flag_is_true("checkout")).alias("checkouts"))


def features_from_parts(customers: DataFrame, order_aggs: DataFrame, ticket_parts: DataFrame,
                        activity_counts: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The 18-column feature rows from per-customer aggregates of each fact."""
    people = customers.groupBy(*CUSTOMER_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    joined = (people.join(order_aggs, "customer_id", "left")
              .join(finish_ticket_features(ticket_parts), "customer_id", "left")
              .join(activity_counts, "customer_id", "left"))
    m = F.col("_copies")
    days = F.datediff(as_of_column(as_of), F.col("last_order_date")).cast("long")
    out = joined.withColumns({
        "total_orders": F.col("_orders") * m,
        "total_spent": (F.col("_spent") * m).cast("double"),
        "avg_order_value": (F.col("_spent") * m).cast("double") / (F.col("_priced") * m),
        "days_since_last_order": days,
    })
    numeric = {f.name: 0 for f in FEATURES.fields
               if f.name not in CUSTOMER_COLUMNS and f.name != "last_order_date"}
    typed = out.select(*[F.col(f.name).cast(f.dataType) for f in FEATURES.fields])
    return typed.fillna(numeric)


def customer_features(customers: DataFrame, orders: DataFrame, tickets: DataFrame,
                      sessions: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The 18-column feature row per customer; numeric gaps are 0 and
    last_order_date stays null for a customer who never ordered."""
    known = F.col("customer_id").isNotNull()
    return features_from_parts(customers, order_aggregates(orders), ticket_sums(tickets.filter(known)),
                               activity_features(sessions.filter(known)), as_of)


def features_from_sheets(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, fmt: str = "parquet") -> DataFrame:
    s = Sheets(spark, root, fmt)
    return customer_features(s.crm_customers, s.shop_orders, s.support_tickets, s.web_sessions, as_of)


def write_csv(df: DataFrame, path: str) -> None:
    """Write a headed CSV dataset, replacing it whole."""
    df.write.mode("overwrite").options(**CSV_WRITE).csv(path)


def write_features_csv(features: DataFrame, path: str) -> None:
    write_csv(features, path)


def read_features_csv(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(FEATURES).options(**CSV_READ).csv(path)


def build_customer_features(spark: SparkSession, root: str, out_path: str, as_of=DEFAULT_AS_OF,
                            fmt: str = "parquet") -> DataFrame:
    """Compute the features, write them as a headed CSV at ``out_path`` (a
    rerun replaces it) and return them as read back from it."""
    write_features_csv(features_from_sheets(spark, root, as_of, fmt), out_path)
    return read_features_csv(spark, out_path)


def run_order_features(spark: SparkSession, root: str) -> DataFrame:
    s = Sheets(spark, root)
    return order_features(s.crm_customers, s.shop_orders)


def run_ticket_features(spark: SparkSession, root: str) -> DataFrame:
    return ticket_features(Sheets(spark, root).support_tickets)


def run_activity_features(spark: SparkSession, root: str) -> DataFrame:
    return activity_features(Sheets(spark, root).web_sessions)


def run_build_customer_features(spark: SparkSession, root: str) -> DataFrame:
    from shopsight.session import scratch_path
    return build_customer_features(spark, root, scratch_path(spark, "customer_features_csv"))
