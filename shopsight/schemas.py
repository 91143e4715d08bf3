"""Declared schemas of the raw sheets and the derived warehouse tables.

Every column is nullable: the quality rules must be able to see bad rows.
Money, hours and satisfaction are ``decimal(18,4)``; event times carry no zone.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 4)

CUSTOMERS = T.StructType([
    T.StructField("customer_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("signup_date", T.StringType()),
    T.StructField("segment", T.StringType()),
])

PRODUCTS = T.StructType([
    T.StructField("product_id", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("brand", T.StringType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("price_min", MONEY),
    T.StructField("price_max", MONEY),
    T.StructField("supplier", T.StringType()),
    T.StructField("supplier_sku", T.StringType()),
])

ORDERS = T.StructType([
    T.StructField("order_id", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("order_date", T.DateType()),
    T.StructField("quantity", T.LongType()),
    T.StructField("price", MONEY),
])

CAMPAIGNS = T.StructType([
    T.StructField("campaign_id", T.StringType()),
    T.StructField("campaign_name", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("goal", T.StringType()),
    T.StructField("start_date", T.DateType()),
    T.StructField("impressions", T.LongType()),
    T.StructField("clicks", T.LongType()),
    T.StructField("conversions", T.LongType()),
    T.StructField("spend", MONEY),
    T.StructField("revenue", MONEY),
])

SESSIONS = T.StructType([
    T.StructField("session_id", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("activity_timestamp", T.TimestampNTZType()),
    T.StructField("session_duration_sec", T.LongType()),
    T.StructField("device_type", T.StringType()),
    T.StructField("page_view", T.IntegerType()),
    T.StructField("add_to_cart", T.IntegerType()),
    T.StructField("checkout", T.IntegerType()),
    T.StructField("purchase", T.IntegerType()),
])

TICKETS = T.StructType([
    T.StructField("ticket_id", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("issue_type", T.StringType()),
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("resolution_hours", MONEY),
    T.StructField("resolution_status", T.StringType()),
    T.StructField("satisfaction_score", MONEY),
    T.StructField("agent_id", T.StringType()),
    T.StructField("channel", T.StringType()),
])

MESSAGE = T.StructType([
    T.StructField("role", T.StringType()),
    T.StructField("content", T.StringType()),
])

CHATS = T.StructType([
    T.StructField("session_id", T.StringType()),
    T.StructField("started_at", T.TimestampNTZType()),
    T.StructField("messages", T.ArrayType(MESSAGE)),
])

# Sheet rows of many workbooks: the struct of a row's sheet is filled, the others are null.
WORKBOOK_SHEETS = {"customer": "crm_customers", "product": "catalog_products", "campaign": "ad_campaigns",
                   "shop_order": "shop_orders", "web_session": "web_sessions", "support_ticket": "support_tickets"}

# Raw sheet name -> declared schema.
SHEETS: dict[str, T.StructType] = {
    "crm_customers": CUSTOMERS,
    "customer_master": CUSTOMERS,
    "catalog_products": PRODUCTS,
    "shop_orders": ORDERS,
    "ad_campaigns": CAMPAIGNS,
    "web_sessions": SESSIONS,
    "support_tickets": TICKETS,
    "analyst_chats": CHATS,
}
SHEETS["workbook_rows"] = T.StructType([T.StructField("load_no", T.LongType())] + [
    T.StructField(field, SHEETS[sheet]) for field, sheet in WORKBOOK_SHEETS.items()])

DATE_DIM = T.StructType([
    T.StructField("date_key", T.IntegerType()),
    T.StructField("full_date", T.DateType()),
    T.StructField("day", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("month_name", T.StringType()),
    T.StructField("quarter", T.IntegerType()),
    T.StructField("year", T.IntegerType()),
])

ACTIVITY_TYPE_DIM = T.StructType([
    T.StructField("activity_type_key", T.LongType()),
    T.StructField("activity_type", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("funnel_stage", T.StringType()),
])

FEATURES = T.StructType([
    T.StructField("customer_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("segment", T.StringType()),
    T.StructField("total_orders", T.LongType()),
    T.StructField("total_spent", T.DoubleType()),
    T.StructField("avg_order_value", T.DoubleType()),
    T.StructField("last_order_date", T.DateType()),
    T.StructField("days_since_last_order", T.LongType()),
    T.StructField("ticket_count", T.LongType()),
    T.StructField("avg_satisfaction", T.DoubleType()),
    T.StructField("avg_resolution_hours", T.DoubleType()),
    T.StructField("resolved_tickets", T.LongType()),
    T.StructField("escalated_tickets", T.LongType()),
    T.StructField("total_sessions", T.LongType()),
    T.StructField("online_purchases", T.LongType()),
    T.StructField("cart_additions", T.LongType()),
    T.StructField("checkouts", T.LongType()),
])

CUSTOMER_COLUMNS = ["customer_id", "name", "city", "segment"]

RISK_COLUMNS = [
    "customer_id", "name", "city", "segment", "churn_risk_score", "risk_level",
    "total_orders", "total_spent", "ticket_count", "avg_satisfaction", "days_since_last_order",
]

RULE_RESULT = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("rule_id", T.StringType()),
    T.StructField("rule_name", T.StringType()),
    T.StructField("passed", T.BooleanType()),
    T.StructField("failed_count", T.LongType()),
    T.StructField("total_count", T.LongType()),
    T.StructField("pass_rate", T.DoubleType()),
])
