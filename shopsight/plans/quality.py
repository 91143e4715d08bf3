"""The 58 data-quality rules over the seven warehouse tables, and the jobs
that report them. Failures are reported, never enforced: nothing is removed
or changed in the data."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsight.operators import quality as q
from shopsight.plans.loading import campaign_dimension, marketing_fact, session_flags
from shopsight.session import scratch_path
from shopsight.sources.sheets import Sheets, read_sheet, workbook_sheets
from shopsight.sources.warehouse import Warehouse

# Allowed values of the categorical columns, compared exactly.
SEGMENTS = ["Standard", "Basic", "Premium", "Enterprise", "Trial"]
CATEGORIES = ["Electronics", "Home & Garden", "Clothing", "Books", "Sports", "Beauty"]
SOURCES = ["Facebook", "Google Ads", "Email", "Instagram", "LinkedIn", "YouTube", "SMS", "TikTok",
           "Affiliate", "Display"]
GOALS = ["Brand Awareness", "Product Launch", "Retargeting", "Lead Generation", "Seasonal Sale"]
DEVICES = ["Mobile", "Desktop", "Tablet"]
ISSUES = ["Delayed Delivery", "Order Cancellation", "Product Defect", "Account Access", "Payment Issue"]
STATUSES = ["Resolved", "Escalated", "Pending", "Refunded", "Closed"]
CHANNELS = ["Phone", "Email", "Chat", "Social Media"]


# DuckDB statements of the rule reports over the sheets. Each suite lists its
# rules' failed-row counts; the shared tail adds totals, pass rates and status.
def _suite_sql(table: str, source: str, rules: str) -> str:
    return f"""
WITH t AS ({source}),
n AS (SELECT COUNT(*) AS total FROM t),
r AS ({rules})
SELECT '{table}' AS table_name, rule_id, rule_name, n.total > 0 AND failed = 0 AS passed,
       CAST(failed AS BIGINT) AS failed_count, CAST(n.total AS BIGINT) AS total_count,
       CASE WHEN n.total > 0 THEN CAST(ROUND(CAST(100 * (n.total - failed) AS DECIMAL(38, 6)) / n.total, 2)
            AS DOUBLE) ELSE 0.0 END AS pass_rate
FROM r, n"""


def _fails(rule_id: str, name: str, ok: str, when: str = "") -> str:
    guard = f" WHERE {when}" if when else ""
    return (f"SELECT '{rule_id}' AS rule_id, '{name}' AS rule_name, "
            f"COUNT(*) FILTER (WHERE NOT COALESCE({ok}, FALSE)) AS failed FROM t{guard}")


def _dups(rule_id: str, name: str, cols: str) -> str:
    return (f"SELECT '{rule_id}', '{name}', COALESCE(SUM(c) FILTER (WHERE c > 1), 0) "
            f"FROM (SELECT COUNT(*) AS c FROM t GROUP BY {cols}) g")


def _ref(rule_id: str, name: str, col: str, parent: str, parent_col: str) -> str:
    keys = f"(SELECT {parent_col} FROM {parent} WHERE {parent_col} IS NOT NULL)"
    return _fails(rule_id, name, f"{col} IN {keys}", f"(SELECT COUNT(*) FROM {parent}) > 0")


def _in(values: list[str]) -> str:
    return "(" + ", ".join("'" + v.replace("'", "''") + "'" for v in values) + ")"


_DATE_TEXT = (r"(regexp_full_match(signup_date, '\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?')"
              r" AND try_strptime(substr(signup_date, 1, 10), '%Y-%m-%d') IS NOT NULL"
              r" AND (length(signup_date) <= 10"
              r" OR TRY_CAST('2000-01-01 ' || substr(signup_date, 12) AS TIMESTAMP) IS NOT NULL))")

VALIDATE_CUSTOMERS_SQL = _suite_sql("dim_customer", "SELECT * FROM crm_customers", " UNION ALL ".join([
    _fails("C1", "customer_id not null", "customer_id IS NOT NULL"),
    _dups("C2", "customer_id unique", "customer_id"),
    _fails("C3", "name not null", "name IS NOT NULL"),
    _fails("C4", "city not null", "city IS NOT NULL"),
    _fails("C5", "signup_date is a valid date", _DATE_TEXT),
    _fails("C6", "segment in allowed values", f"segment IN {_in(SEGMENTS)}"),
]))

VALIDATE_PRODUCTS_SQL = _suite_sql("dim_product", "SELECT * FROM catalog_products", " UNION ALL ".join([
    _fails("P1", "product_id not null", "product_id IS NOT NULL"),
    _dups("P2", "product_id unique", "product_id"),
    _fails("P3", "product_name not null", "product_name IS NOT NULL"),
    _fails("P4", "category in allowed values", f"category IN {_in(CATEGORIES)}"),
    _fails("P5", "brand not null", "brand IS NOT NULL"),
    _fails("P6", "price_min > 0", "price_min > 0"),
    _fails("P7", "price_max > price_min", "price_max > price_min"),
    _fails("P8", "supplier not null", "supplier IS NOT NULL"),
]))

_CAMPAIGN_DIM = "SELECT campaign_id, campaign_name, source, goal FROM ad_campaigns"

VALIDATE_CAMPAIGNS_SQL = _suite_sql("dim_campaign", _CAMPAIGN_DIM, " UNION ALL ".join([
    _fails("D1", "campaign_id not null", "campaign_id IS NOT NULL"),
    _dups("D2", "campaign_id unique", "campaign_id"),
    _fails("D3", "source in allowed values", f"source IN {_in(SOURCES)}"),
    _fails("D4", "goal in allowed values", f"goal IN {_in(GOALS)}"),
    _fails("D5", "campaign_name not null", "campaign_name IS NOT NULL"),
]))

VALIDATE_ORDERS_SQL = _suite_sql("fact_orders", "SELECT * FROM shop_orders", " UNION ALL ".join([
    _fails("O1", "order_id not null", "order_id IS NOT NULL"),
    _dups("O2", "order_id unique", "order_id"),
    _fails("O3", "customer_id not null", "customer_id IS NOT NULL"),
    _ref("O4", "customer_id exists in dim_customer", "customer_id", "crm_customers", "customer_id"),
    _ref("O5", "product_id exists in dim_product", "product_id", "catalog_products", "product_id"),
    _fails("O6", "price > 0", "price > 0"),
    _fails("O7", "quantity > 0", "quantity > 0"),
    _fails("O8", "order_date is a valid date", "order_date IS NOT NULL"),
    _dups("O9", "no duplicate rows", "order_id, customer_id, product_id, order_date, quantity, price"),
]))

VALIDATE_MARKETING_PERF_SQL = _suite_sql(
    "fact_marketing_perf",
    "SELECT campaign_id, start_date, impressions, clicks, conversions, spend, revenue FROM ad_campaigns",
    " UNION ALL ".join([
        _fails("M1", "campaign_id not null", "campaign_id IS NOT NULL"),
        _dups("M2", "campaign_id unique", "campaign_id"),
        _ref("M3", "campaign_id exists in dim_campaign", "campaign_id", "ad_campaigns", "campaign_id"),
        _fails("M4", "impressions > 0", "impressions > 0"),
        _fails("M5", "clicks <= impressions", "clicks <= impressions"),
        _fails("M6", "conversions <= clicks", "conversions <= clicks"),
        _fails("M7", "spend > 0", "spend > 0"),
        _fails("M8", "revenue >= 0", "revenue >= 0"),
    ]))

_SESSIONS_LOADED = """
SELECT session_id, customer_id, activity_timestamp, session_duration_sec, device_type,
       COALESCE(page_view <> 0, TRUE) AS page_view, COALESCE(add_to_cart <> 0, TRUE) AS add_to_cart,
       COALESCE(checkout <> 0, TRUE) AS checkout, COALESCE(purchase <> 0, TRUE) AS purchase
FROM web_sessions"""

VALIDATE_SESSIONS_SQL = _suite_sql("fact_customer_activity", _SESSIONS_LOADED, " UNION ALL ".join([
    _fails("S1", "session_id not null", "session_id IS NOT NULL"),
    _dups("S2", "session_id unique", "session_id"),
    _fails("S3", "customer_id not null", "customer_id IS NOT NULL"),
    _ref("S4", "customer_id exists in dim_customer", "customer_id", "crm_customers", "customer_id"),
    _fails("S5", "activity_timestamp is a valid time", "activity_timestamp IS NOT NULL"),
    _fails("S6", "session_duration_sec > 0", "session_duration_sec > 0"),
    _fails("S7", "device_type in allowed values", f"device_type IN {_in(DEVICES)}"),
    _fails("S8", "page_view is true", "page_view = TRUE"),
    _fails("S9", "purchase implies checkout", "(NOT purchase) OR checkout"),
    _fails("S10", "checkout implies add_to_cart", "(NOT checkout) OR add_to_cart"),
]))

VALIDATE_TICKETS_SQL = _suite_sql("fact_support_tickets", "SELECT * FROM support_tickets", " UNION ALL ".join([
    _fails("T1", "ticket_id not null", "ticket_id IS NOT NULL"),
    _dups("T2", "ticket_id unique", "ticket_id"),
    _fails("T3", "customer_id not null", "customer_id IS NOT NULL"),
    _ref("T4", "customer_id exists in dim_customer", "customer_id", "crm_customers", "customer_id"),
    _fails("T5", "issue_type in allowed values", f"issue_type IN {_in(ISSUES)}"),
    _fails("T6", "created_at is a valid time", "created_at IS NOT NULL"),
    _fails("T7", "resolution_hours > 0", "resolution_hours > 0"),
    _fails("T8", "satisfaction_score between 1 and 5", "satisfaction_score BETWEEN 1 AND 5"),
    _fails("T9", "agent_id not null", "agent_id IS NOT NULL"),
    _ref("T10", "agent_id exists in dim_support_agent", "agent_id", "support_tickets", "agent_id"),
    _fails("T11", "channel in allowed values", f"channel IN {_in(CHANNELS)}"),
    _fails("T12", "resolution_status in allowed values", f"resolution_status IN {_in(STATUSES)}"),
]))

VALIDATE_WAREHOUSE_SQL = "\nUNION ALL\n".join(
    f"SELECT * FROM ({s}) x" for s in (VALIDATE_CUSTOMERS_SQL, VALIDATE_PRODUCTS_SQL, VALIDATE_CAMPAIGNS_SQL,
                                       VALIDATE_ORDERS_SQL, VALIDATE_MARKETING_PERF_SQL, VALIDATE_SESSIONS_SQL,
                                       VALIDATE_TICKETS_SQL))

QUALITY_TABLE_SUMMARY_SQL = f"""
SELECT table_name, CAST(COUNT(*) AS BIGINT) AS rules_total,
       CAST(COUNT(*) FILTER (WHERE passed) AS BIGINT) AS rules_passed,
       CAST(COUNT(*) FILTER (WHERE NOT passed) AS BIGINT) AS rules_failed,
       CASE WHEN COUNT(*) FILTER (WHERE NOT passed) = 0 THEN 'ALL CLEAR'
            WHEN COUNT(*) FILTER (WHERE NOT passed) <= 2 THEN 'WARNINGS' ELSE 'CRITICAL' END AS status
FROM ({VALIDATE_WAREHOUSE_SQL}) v GROUP BY table_name
"""

QUALITY_SCORECARD_SQL = f"""
WITH s AS ({QUALITY_TABLE_SUMMARY_SQL})
SELECT table_name, rules_total, rules_passed, rules_failed,
       CASE WHEN rules_failed = 0 THEN 'CLEAN' WHEN rules_failed <= 2 THEN 'WARN' ELSE 'FAIL' END AS status
FROM s
UNION ALL
SELECT 'OVERALL', CAST(SUM(rules_total) AS BIGINT), CAST(SUM(rules_passed) AS BIGINT),
       CAST(SUM(rules_failed) AS BIGINT),
       CASE WHEN SUM(rules_failed) = 0 THEN 'ALL CLEAR' ELSE 'ISSUES FOUND' END FROM s
"""


def customer_rules() -> list[q.Rule]:
    from shopsight.functions.columns import is_date_text
    return [
        q.not_null("C1", "customer_id"),
        q.unique("C2", "customer_id"),
        q.not_null("C3", "name"),
        q.not_null("C4", "city"),
        q.holds("C5", "signup_date is a valid date", is_date_text("signup_date")),
        q.in_set("C6", "segment", SEGMENTS),
    ]


def product_rules() -> list[q.Rule]:
    return [
        q.not_null("P1", "product_id"),
        q.unique("P2", "product_id"),
        q.not_null("P3", "product_name"),
        q.in_set("P4", "category", CATEGORIES),
        q.not_null("P5", "brand"),
        q.bound("P6", "price_min", ">", 0),
        q.compare("P7", "price_max", ">", "price_min"),
        q.not_null("P8", "supplier"),
    ]


def campaign_rules() -> list[q.Rule]:
    return [
        q.not_null("D1", "campaign_id"),
        q.unique("D2", "campaign_id"),
        q.in_set("D3", "source", SOURCES),
        q.in_set("D4", "goal", GOALS),
        q.not_null("D5", "campaign_name"),
    ]


def order_rules(customers: DataFrame, products: DataFrame) -> list[q.Rule]:
    return [
        q.not_null("O1", "order_id"),
        q.unique("O2", "order_id"),
        q.not_null("O3", "customer_id"),
        q.references("O4", "customer_id", customers, name="customer_id exists in dim_customer"),
        q.references("O5", "product_id", products, name="product_id exists in dim_product"),
        q.bound("O6", "price", ">", 0),
        q.bound("O7", "quantity", ">", 0),
        q.not_null("O8", "order_date", name="order_date is a valid date"),
        q.unique_rows("O9"),
    ]


def marketing_rules(campaigns: DataFrame) -> list[q.Rule]:
    return [
        q.not_null("M1", "campaign_id"),
        q.unique("M2", "campaign_id"),
        q.references("M3", "campaign_id", campaigns, name="campaign_id exists in dim_campaign"),
        q.bound("M4", "impressions", ">", 0),
        q.compare("M5", "clicks", "<=", "impressions"),
        q.compare("M6", "conversions", "<=", "clicks"),
        q.bound("M7", "spend", ">", 0),
        q.bound("M8", "revenue", ">=", 0),
    ]


def session_rules(customers: DataFrame) -> list[q.Rule]:
    return [
        q.not_null("S1", "session_id"),
        q.unique("S2", "session_id"),
        q.not_null("S3", "customer_id"),
        q.references("S4", "customer_id", customers, name="customer_id exists in dim_customer"),
        q.not_null("S5", "activity_timestamp", name="activity_timestamp is a valid time"),
        q.bound("S6", "session_duration_sec", ">", 0),
        q.in_set("S7", "device_type", DEVICES),
        q.holds("S8", "page_view is true", q.is_true("page_view")),
        q.holds("S9", "purchase implies checkout", q.implies("purchase", "checkout")),
        q.holds("S10", "checkout implies add_to_cart", q.implies("checkout", "add_to_cart")),
    ]


def ticket_rules(customers: DataFrame, agents: DataFrame) -> list[q.Rule]:
    return [
        q.not_null("T1", "ticket_id"),
        q.unique("T2", "ticket_id"),
        q.not_null("T3", "customer_id"),
        q.references("T4", "customer_id", customers, name="customer_id exists in dim_customer"),
        q.in_set("T5", "issue_type", ISSUES),
        q.not_null("T6", "created_at", name="created_at is a valid time"),
        q.bound("T7", "resolution_hours", ">", 0),
        q.between("T8", "satisfaction_score", 1, 5),
        q.not_null("T9", "agent_id"),
        q.references("T10", "agent_id", agents, name="agent_id exists in dim_support_agent"),
        q.in_set("T11", "channel", CHANNELS),
        q.in_set("T12", "resolution_status", STATUSES),
    ]


def suites(tables: dict[str, DataFrame]) -> list[tuple[str, DataFrame, list[q.Rule]]]:
    """(table name, table, rules) for the seven validated tables. ``tables``
    holds the warehouse tables by name (``dim_support_agent`` only needs
    ``agent_id``)."""
    t = tables
    return [
        ("dim_customer", t["dim_customer"], customer_rules()),
        ("dim_product", t["dim_product"], product_rules()),
        ("dim_campaign", t["dim_campaign"], campaign_rules()),
        ("fact_orders", t["fact_orders"], order_rules(t["dim_customer"], t["dim_product"])),
        ("fact_marketing_perf", t["fact_marketing_perf"], marketing_rules(t["dim_campaign"])),
        ("fact_customer_activity", t["fact_customer_activity"], session_rules(t["dim_customer"])),
        ("fact_support_tickets", t["fact_support_tickets"],
         ticket_rules(t["dim_customer"], t["dim_support_agent"])),
    ]


def validate_all(tables: dict[str, DataFrame]) -> DataFrame:
    """Every rule's outcome over the seven tables."""
    return reduce(DataFrame.unionByName, [q.evaluate(df, name, rules) for name, df, rules in suites(tables)])


def samples_all(tables: dict[str, DataFrame], n: int = 5) -> DataFrame:
    """Up to ``n`` failing rows per failing rule, as JSON."""
    return reduce(DataFrame.unionByName,
                  [q.failure_samples(df, name, rules, n) for name, df, rules in suites(tables)])


# The column that names a row of each validated table.
RECORD_IDS = {"dim_customer": "customer_id", "dim_product": "product_id", "dim_campaign": "campaign_id",
              "fact_orders": "order_id", "fact_marketing_perf": "campaign_id",
              "fact_customer_activity": "session_id", "fact_support_tickets": "ticket_id"}


def quarantine(tables: dict[str, DataFrame], out: str) -> DataFrame:
    """Write each validated table under ``out``, split into folders ``quarantined=true`` (rows
    that fail a rule) and ``quarantined=false``, each row whole with its ``failed_rules``. The
    tables themselves stay as they are. Returns the quarantined rows' ids and failed rules."""
    found = []
    for name, df, rules in suites(tables):
        path = f"{out.rstrip('/')}/{name}"
        judged = q.with_failed_rules(df, rules)
        judged.withColumn("quarantined", F.size("failed_rules") > 0).write.partitionBy("quarantined").parquet(path)
        stored = df.sparkSession.read.schema(
            judged.schema.add("quarantined", "boolean")).parquet(path)
        found.append(stored.where("quarantined").select(
            F.lit(name).alias("table_name"), F.col(RECORD_IDS[name]).alias("record_id"), "failed_rules"))
    return reduce(DataFrame.unionByName, found)


def run_quarantine_bad_rows(spark: SparkSession, root: str) -> DataFrame:
    return quarantine(tables_from_sheets(spark, root), scratch_path(spark, "quarantine"))


def quality_trend(workbook_rows: DataFrame) -> DataFrame:
    """Pass rate of every rule over the rows of each workbook load, with its trend."""
    tables = tables_of(workbook_sheets(workbook_rows), ["load_no"])
    return q.pass_trend(reduce(DataFrame.unionByName, [
        q.evaluate_by_load(df, name, rules) for name, df, rules in suites(tables)]))


def run_quality_trend(spark: SparkSession, root: str) -> DataFrame:
    return quality_trend(read_sheet(spark, root, "workbook_rows"))


def tables_from_sheets(spark: SparkSession, root: str, fmt: str = "parquet") -> dict[str, DataFrame]:
    """The seven validated tables as the load builds them, straight from
    the sheets (surrogate keys are not needed by any rule)."""
    return tables_of(Sheets(spark, root, fmt))


def tables_of(s, also: Sequence[str] = ()) -> dict[str, DataFrame]:
    """The validated tables of sheets ``s``, whose columns ``also`` stay on every table."""
    campaigns = s.ad_campaigns
    return {
        "dim_customer": s.crm_customers,
        "dim_product": s.catalog_products,
        "dim_campaign": campaign_dimension(campaigns, also),
        "fact_orders": s.shop_orders,
        "fact_marketing_perf": marketing_fact(campaigns, also),
        "fact_customer_activity": session_flags(s.web_sessions),
        "fact_support_tickets": s.support_tickets,
        "dim_support_agent": s.support_tickets.select("agent_id", *also).distinct(),
    }


def tables_from_warehouse(wh: Warehouse) -> dict[str, DataFrame]:
    names = ["dim_customer", "dim_product", "dim_campaign", "fact_orders", "fact_marketing_perf",
             "fact_customer_activity", "fact_support_tickets", "dim_support_agent"]
    out = {n: wh.read(n) for n in names}
    for n, key in (("dim_customer", "customer_key"), ("dim_product", "product_key")):
        out[n] = out[n].drop(key)
    return out


def _one(spark: SparkSession, root: str, table: str) -> DataFrame:
    tables = tables_from_sheets(spark, root)
    name, df, rules = next(s for s in suites(tables) if s[0] == table)
    return q.evaluate(df, name, rules)


def run_validate_customers(spark: SparkSession, root: str) -> DataFrame:
    return _one(spark, root, "dim_customer")


def run_validate_products(spark: SparkSession, root: str) -> DataFrame:
    return _one(spark, root, "dim_product")


def run_validate_campaigns(spark: SparkSession, root: str) -> DataFrame:
    return _one(spark, root, "dim_campaign")


def run_validate_orders(spark: SparkSession, root: str) -> DataFrame:
    return _one(spark, root, "fact_orders")


def run_validate_marketing_perf(spark: SparkSession, root: str) -> DataFrame:
    return _one(spark, root, "fact_marketing_perf")


def run_validate_sessions(spark: SparkSession, root: str) -> DataFrame:
    return _one(spark, root, "fact_customer_activity")


def run_validate_tickets(spark: SparkSession, root: str) -> DataFrame:
    return _one(spark, root, "fact_support_tickets")


def run_validate_warehouse(spark: SparkSession, root: str) -> DataFrame:
    return validate_all(tables_from_sheets(spark, root))


def run_rule_failure_samples(spark: SparkSession, root: str) -> DataFrame:
    return samples_all(tables_from_sheets(spark, root))


def run_quality_table_summary(spark: SparkSession, root: str) -> DataFrame:
    return q.table_summary(run_validate_warehouse(spark, root))


def run_quality_scorecard(spark: SparkSession, root: str) -> DataFrame:
    return q.scorecard(run_validate_warehouse(spark, root))


def validate_warehouse(spark: SparkSession, warehouse: str) -> dict[str, DataFrame]:
    """The validation job over a loaded warehouse: rule results, failure
    samples, per-table summary and scorecard. Failures never stop the run."""
    tables = tables_from_warehouse(Warehouse(spark, warehouse))
    results = validate_all(tables).cache()
    return {"results": results, "samples": samples_all(tables),
            "summary": q.table_summary(results), "scorecard": q.scorecard(results)}
