"""Conforming the warehouse: surrogate keys, orphan customers, and the three
surrogate-keyed final facts with their audits.

Each final fact is one plan: the fact is left-joined to one key per natural
value of each dimension, unresolved rows are counted and dropped, and the
result replaces its table whole. A customer missing from the dimension keeps
the row with the unknown-member key -1.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from shopsight.functions.columns import date_key, flag_is_true, round_binary_half_even
from shopsight.operators.keys import assign_keys, max_key, small_lookup, stored_lookup, unknown_member
from shopsight.operators.merge import insert_missing
from shopsight.plans import loading
from shopsight.schemas import CUSTOMERS
from shopsight.sources.sheets import Sheets, read_sheet
from shopsight.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Source fact table -> final fact table.
FINAL_FACTS = {
    "fact_orders": "fact_orders_final",
    "fact_customer_activity": "fact_customer_activity_final",
    "fact_support_tickets": "fact_support_tickets_final",
}
# Rows every final fact was expected to hold when the warehouse was first built.
EXPECTED_ROWS = 20000

# DuckDB statements of the key-coverage queries over the sheets.
_FACT_IDS_SQL = """
SELECT DISTINCT 'fact_orders' AS fact_name, customer_id FROM shop_orders WHERE customer_id IS NOT NULL
UNION SELECT DISTINCT 'fact_customer_activity', customer_id FROM web_sessions WHERE customer_id IS NOT NULL
UNION SELECT DISTINCT 'fact_support_tickets', customer_id FROM support_tickets WHERE customer_id IS NOT NULL
"""

KEY_COVERAGE_SQL = f"""
SELECT fact_name, CAST(COUNT(*) AS BIGINT) AS distinct_customers,
       CAST(COUNT(*) FILTER (WHERE customer_id NOT IN
            (SELECT customer_id FROM crm_customers WHERE customer_id IS NOT NULL)) AS BIGINT) AS missing_customers
FROM ({_FACT_IDS_SQL}) f GROUP BY fact_name
"""

MISSING_CUSTOMER_IDS_SQL = f"""
SELECT DISTINCT customer_id FROM ({_FACT_IDS_SQL}) f
WHERE customer_id NOT IN (SELECT customer_id FROM crm_customers WHERE customer_id IS NOT NULL)
"""

BACKFILL_CUSTOMERS_SQL = f"""
SELECT customer_id, name, city, signup_date, segment, FALSE AS backfilled FROM crm_customers
UNION ALL
SELECT customer_id, name, city, signup_date, segment, TRUE FROM customer_master
WHERE customer_id IN ({MISSING_CUSTOMER_IDS_SQL})
"""

INSERT_MISSING_ROWS_SQL = """
SELECT customer_id, name, city, signup_date, segment FROM crm_customers
UNION ALL
SELECT customer_id, name, city, signup_date, segment FROM customer_master
WHERE customer_id IS NOT NULL
  AND customer_id NOT IN (SELECT customer_id FROM crm_customers WHERE customer_id IS NOT NULL)
"""

# Customer ids the final facts resolve: the sheet's and the backfilled ones.
_KNOWN_IDS_SQL = f"""
SELECT customer_id FROM ({BACKFILL_CUSTOMERS_SQL}) d WHERE customer_id IS NOT NULL
"""

LOAD_AUDIT_SQL = f"""
WITH o AS (
  SELECT COALESCE(product_id IN (SELECT product_id FROM catalog_products WHERE product_id IS NOT NULL)
                   AND order_date IS NOT NULL, FALSE) AS kept,
         customer_id IN ({_KNOWN_IDS_SQL}) AS known FROM shop_orders),
a AS (
  SELECT (device_type IS NOT NULL AND activity_timestamp IS NOT NULL) AS kept,
         customer_id IN ({_KNOWN_IDS_SQL}) AS known FROM web_sessions),
t AS (
  SELECT (agent_id IS NOT NULL AND created_at IS NOT NULL) AS kept,
         customer_id IN ({_KNOWN_IDS_SQL}) AS known FROM support_tickets),
u AS (SELECT 'fact_orders_final' AS fact_name, * FROM o
      UNION ALL SELECT 'fact_customer_activity_final', * FROM a
      UNION ALL SELECT 'fact_support_tickets_final', * FROM t)
SELECT fact_name, CAST(COUNT(*) AS BIGINT) AS rows_before,
       CAST(COUNT(*) FILTER (WHERE kept) AS BIGINT) AS rows_after,
       CAST(COUNT(*) FILTER (WHERE NOT kept) AS BIGINT) AS rows_dropped,
       CAST(COUNT(*) FILTER (WHERE kept AND NOT COALESCE(known, FALSE)) AS BIGINT) AS unknown_customer_rows
FROM u GROUP BY fact_name
"""

RECONCILE_COUNTS_SQL = f"""
WITH a AS (SELECT fact_name AS table_name, rows_after AS actual_rows, CAST(20000 AS BIGINT) AS expected_rows
           FROM ({LOAD_AUDIT_SQL}) x)
SELECT table_name, actual_rows, expected_rows, actual_rows = expected_rows AS matches FROM a
UNION ALL
SELECT 'ALL', CAST(SUM(actual_rows) AS BIGINT), CAST(SUM(expected_rows) AS BIGINT),
       bool_and(actual_rows = expected_rows) FROM a
"""

CONFORM_WAREHOUSE_SQL = f"""
SELECT fact_name, rows_before, rows_after, rows_dropped, CAST(20000 AS BIGINT) AS expected_rows,
       rows_after = 20000 AS matches
FROM ({LOAD_AUDIT_SQL}) a
"""

FACT_NULL_PROFILE_SQL = f"""
WITH o AS (
  SELECT CAST(COUNT(*) FILTER (WHERE customer_id IS NULL OR customer_id NOT IN ({_KNOWN_IDS_SQL})) AS BIGINT)
             AS customer_key,
         CAST(COUNT(*) FILTER (WHERE product_id IS NULL OR product_id NOT IN
             (SELECT product_id FROM catalog_products WHERE product_id IS NOT NULL)) AS BIGINT) AS product_key,
         CAST(COUNT(*) FILTER (WHERE order_date IS NULL) AS BIGINT) AS order_date_key,
         CAST(COUNT(*) FILTER (WHERE quantity IS NULL) AS BIGINT) AS quantity,
         CAST(COUNT(*) FILTER (WHERE price IS NULL) AS BIGINT) AS total_amount
  FROM shop_orders),
t AS (
  SELECT CAST(COUNT(*) FILTER (WHERE customer_id IS NULL OR customer_id NOT IN ({_KNOWN_IDS_SQL})) AS BIGINT)
             AS customer_key,
         CAST(COUNT(*) FILTER (WHERE agent_id IS NULL) AS BIGINT) AS agent_key,
         CAST(COUNT(*) FILTER (WHERE created_at IS NULL) AS BIGINT) AS date_key,
         CAST(COUNT(*) FILTER (WHERE resolution_hours IS NULL) AS BIGINT) AS resolution_hours,
         CAST(COUNT(*) FILTER (WHERE satisfaction_score IS NULL) AS BIGINT) AS satisfaction_score
  FROM support_tickets)
SELECT * FROM (
  SELECT 'fact_orders_final' AS fact_name, column_name, null_count
  FROM (UNPIVOT o ON COLUMNS(*) INTO NAME column_name VALUE null_count)
  UNION ALL
  SELECT 'fact_support_tickets_final', column_name, null_count
  FROM (UNPIVOT t ON COLUMNS(*) INTO NAME column_name VALUE null_count)) x
WHERE null_count > 0
"""


BACKFILL_BATCH = "backfill"  # the customers that the master list adds to the dimension


def customer_keys(customers: DataFrame, start_after: int = 0) -> DataFrame:
    """Every customer row, repeats kept, with a distinct positive key."""
    return assign_keys(customers, "customer_key", start_after)


def product_keys(products: DataFrame, start_after: int = 0) -> DataFrame:
    """Every product row, repeats kept, with a distinct positive key."""
    return assign_keys(products, "product_key", start_after)


def _fact_ids(facts: dict[str, DataFrame]) -> DataFrame:
    """Distinct non-null (fact_name, customer_id) over the facts."""
    tagged = [df.select(F.lit(name).alias("fact_name"), "customer_id") for name, df in facts.items()]
    return reduce(DataFrame.unionByName, tagged).filter(F.col("customer_id").isNotNull()).distinct()


def _dim_ids(dim: DataFrame) -> DataFrame:
    return dim.select("customer_id").filter(F.col("customer_id").isNotNull()).distinct()


def key_coverage(facts: dict[str, DataFrame], dim: DataFrame) -> DataFrame:
    """Per fact: distinct non-null customer ids, and how many of them the
    dimension lacks (exact comparison)."""
    known = _dim_ids(dim).withColumn("_known", F.lit(True))
    counts = (_fact_ids(facts).join(known, "customer_id", "left")
              .groupBy("fact_name")
              .agg(F.count(F.lit(1)).alias("distinct_customers"),
                   F.count_if(F.col("_known").isNull()).alias("missing_customers")))
    names = dim.sparkSession.createDataFrame([(n,) for n in facts], "fact_name string")
    return names.join(counts, "fact_name", "left").select(
        "fact_name",
        F.coalesce("distinct_customers", F.lit(0)).cast("long").alias("distinct_customers"),
        F.coalesce("missing_customers", F.lit(0)).cast("long").alias("missing_customers"))


def missing_customer_ids(facts: dict[str, DataFrame], dim: DataFrame) -> DataFrame:
    """Distinct non-null customer ids used by any fact that the dimension lacks. The ids of both are
    grouped together, so no task holds all those of the dimension."""
    ids = [df.select("customer_id", F.lit(known).alias("_known")) for df, known in [*((f, False) for f in facts.values()), (dim, True)]]
    return (reduce(DataFrame.unionByName, ids).filter(F.col("customer_id").isNotNull())
            .groupBy("customer_id").agg(F.bool_or("_known").alias("_known")).filter(~F.col("_known")).select("customer_id"))


def backfill_rows(dim: DataFrame, master: DataFrame | None, facts: dict[str, DataFrame]) -> DataFrame:
    """Master-list rows (repeats kept) of the customers facts use but the
    dimension lacks."""
    if master is None:
        return dim.limit(0).select(*CUSTOMERS.fieldNames())
    missing = missing_customer_ids(facts, dim)
    return master.select(*CUSTOMERS.fieldNames()).join(missing, "customer_id", "left_semi")


def backfill_customers(dim: DataFrame, master: DataFrame | None, facts: dict[str, DataFrame]) -> DataFrame:
    """The dimension after backfill: its own rows (backfilled false) plus the
    master rows of missing customers (backfilled true); existing rows win."""
    base = dim.select(*CUSTOMERS.fieldNames()).withColumn("backfilled", F.lit(False))
    added = backfill_rows(dim, master, facts).withColumn("backfilled", F.lit(True))
    return base.unionByName(added)


def keyed_customers(dim: DataFrame, master: DataFrame | None, facts: dict[str, DataFrame]) -> DataFrame:
    """The customer dimension after backfill with surrogate keys: its own
    rows first, backfilled rows numbered above them."""
    base = customer_keys(dim.select(*CUSTOMERS.fieldNames()))
    added = backfill_rows(dim, master, facts)
    return base.unionByName(customer_keys(added, start_after=max_key(base, "customer_key")))


def unresolved_after_backfill(facts: dict[str, DataFrame], dim_after: DataFrame) -> int:
    """How many used customer ids stay unknown after the backfill."""
    return missing_customer_ids(facts, dim_after).count()


# ---------------------------------------------------------------- final facts

def resolve_orders(orders: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Orders with their customer and product keys (null when unresolved)
    and the final columns, before any fill or drop."""
    cust = stored_lookup(customers, "customer_id", "customer_key")
    prod = stored_lookup(products, "product_id", "product_key")
    return (orders.join(cust, "customer_id", "left").join(prod, "product_id", "left")
            .select(F.col("customer_key").cast("long").alias("customer_key"),
                    F.col("product_key").cast("long").alias("product_key"),
                    date_key("order_date").alias("order_date_key"),
                    F.col("quantity").cast("long").alias("quantity"),
                    round_binary_half_even("price", 2).alias("total_amount")))


def resolve_activity(sessions: DataFrame, customers: DataFrame, devices: DataFrame) -> DataFrame:
    cust = stored_lookup(customers, "customer_id", "customer_key")
    dev = small_lookup(devices, "device_type", "device_key")
    return (sessions.join(cust, "customer_id", "left").join(dev, "device_type", "left")
            .select(F.col("customer_key").cast("long").alias("customer_key"),
                    F.col("device_key").cast("long").alias("device_key"),
                    date_key("activity_timestamp").alias("date_key"),
                    F.lit(None).cast("long").alias("activity_type_key"),
                    "session_id", F.col("session_duration_sec").cast("long").alias("session_duration_sec"),
                    *[flag_is_true(c).alias(c) for c in loading.FLAGS]))


def resolve_tickets(tickets: DataFrame, customers: DataFrame, agents: DataFrame) -> DataFrame:
    cust = stored_lookup(customers, "customer_id", "customer_key")
    agt = small_lookup(agents, "agent_id", "agent_key")
    return (tickets.join(cust, "customer_id", "left").join(agt, "agent_id", "left")
            .select(F.col("customer_key").cast("long").alias("customer_key"),
                    F.col("agent_key").cast("long").alias("agent_key"),
                    date_key("created_at").alias("date_key"),
                    round_binary_half_even("resolution_hours", 1).alias("resolution_hours"),
                    round_binary_half_even("satisfaction_score", 1).alias("satisfaction_score")))


# Per final fact: the keys whose absence drops a row.
REQUIRED_KEYS = {
    "fact_orders_final": ["product_key", "order_date_key"],
    "fact_customer_activity_final": ["device_key", "date_key"],
    "fact_support_tickets_final": ["agent_key", "date_key"],
}


def _kept(fact_name: str):
    return reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in REQUIRED_KEYS[fact_name]])


def finalize(resolved: DataFrame, fact_name: str) -> DataFrame:
    """Drop rows lacking a required key; an unknown customer becomes -1."""
    return (resolved.filter(_kept(fact_name))
            .withColumn("customer_key", unknown_member("customer_key")))


def null_profile(resolved: DataFrame, fact_name: str) -> DataFrame:
    """Nulls per column before the fill and drop; only columns with nulls."""
    counts = resolved.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in resolved.columns])
    long = counts.unpivot([], resolved.columns, "column_name", "null_count")
    return long.filter(F.col("null_count") > 0).select(
        F.lit(fact_name).alias("fact_name"), "column_name", F.col("null_count").cast("long"))


def load_audit(resolved: DataFrame, fact_name: str) -> DataFrame:
    """Rows before and after conforming, dropped, and kept with key -1; one
    pass over the resolved rows."""
    kept = _kept(fact_name)
    a = resolved.agg(F.count(F.lit(1)).alias("rows_before"),
                     F.count_if(kept).alias("rows_after"),
                     F.count_if(kept & F.col("customer_key").isNull()).alias("unknown_customer_rows"))
    return a.select(F.lit(fact_name).alias("fact_name"), "rows_before", "rows_after",
                    (F.col("rows_before") - F.col("rows_after")).alias("rows_dropped"),
                    "unknown_customer_rows")


def reconcile_counts(actual: DataFrame, expected: dict[str, int] | int = EXPECTED_ROWS) -> DataFrame:
    """``actual`` has (table_name, actual_rows). Adds expected rows, a match
    flag, and an ALL row that matches only when every table does."""
    spark = actual.sparkSession
    names = list(FINAL_FACTS.values())
    exp = expected if isinstance(expected, dict) else {n: int(expected) for n in names}
    exp_df = spark.createDataFrame([(n, int(exp[n])) for n in names], "table_name string, expected_rows bigint")
    rows = exp_df.join(actual, "table_name", "left").select(
        "table_name", F.coalesce("actual_rows", F.lit(0)).cast("long").alias("actual_rows"), "expected_rows")
    rows = rows.withColumn("matches", F.col("actual_rows") == F.col("expected_rows"))
    total = rows.agg(F.lit("ALL").alias("table_name"),
                     F.sum("actual_rows").cast("long").alias("actual_rows"),
                     F.sum("expected_rows").cast("long").alias("expected_rows"),
                     F.bool_and("matches").alias("matches"))
    return rows.unionByName(total)


# ------------------------------------------------------------ sheet-based plans

def _facts_from_sheets(s: Sheets) -> dict[str, DataFrame]:
    return {"fact_orders": s.shop_orders, "fact_customer_activity": s.web_sessions,
            "fact_support_tickets": s.support_tickets}


def read_master(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame | None:
    """The customer master list, or None when it cannot be read."""
    try:
        return read_sheet(spark, root, "customer_master", fmt)
    except AnalysisException:
        log.warning("customer master list unreadable under %s; no customers backfilled", root)
        return None


class SheetConformer:
    """Builds the final facts straight from the sheets, with the customer
    dimension backfilled and keyed in the same run.

    ``with_keys=False`` serves the audits, which only ask whether a natural
    value resolves: every dimension row then carries key 1 instead of an
    assigned surrogate key, which saves the key-numbering passes."""

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet", with_keys: bool = True):
        self.spark, self.sheets = spark, Sheets(spark, root, fmt)
        self.master = read_master(spark, root, fmt)
        self.with_keys = with_keys
        self._customers = None

    @property
    def facts(self) -> dict[str, DataFrame]:
        return _facts_from_sheets(self.sheets)

    def _keyed(self, df: DataFrame, key: str, assign) -> DataFrame:
        return assign(df) if self.with_keys else df.withColumn(key, F.lit(1).cast("long"))

    @property
    def customers(self) -> DataFrame:
        if self._customers is None:
            if self.with_keys:
                self._customers = keyed_customers(self.sheets.crm_customers, self.master, self.facts)
            else:
                dim = self.sheets.crm_customers.select(*CUSTOMERS.fieldNames())
                both = dim.unionByName(backfill_rows(dim, self.master, self.facts))
                self._customers = both.withColumn("customer_key", F.lit(1).cast("long"))
        return self._customers

    def resolved(self, fact_name: str) -> DataFrame:
        s = self.sheets
        if fact_name == "fact_orders_final":
            return resolve_orders(s.shop_orders, self.customers,
                                  self._keyed(s.catalog_products, "product_key", product_keys))
        if fact_name == "fact_customer_activity_final":
            devices = loading.distinct_values(s.web_sessions, "device_type")
            return resolve_activity(s.web_sessions, self.customers,
                                    self._keyed(devices, "device_key", loading.device_dimension))
        agents = loading.distinct_values(s.support_tickets, "agent_id")
        return resolve_tickets(s.support_tickets, self.customers,
                               self._keyed(agents, "agent_key", loading.agent_dimension))

    def final(self, fact_name: str) -> DataFrame:
        return finalize(self.resolved(fact_name), fact_name)


def run_customer_keys(spark: SparkSession, root: str) -> DataFrame:
    return customer_keys(Sheets(spark, root).crm_customers).select(
        "customer_key", *CUSTOMERS.fieldNames())


def run_product_keys(spark: SparkSession, root: str) -> DataFrame:
    df = Sheets(spark, root).catalog_products
    return product_keys(df).select("product_key", *df.columns)


def run_key_coverage(spark: SparkSession, root: str) -> DataFrame:
    s = Sheets(spark, root)
    return key_coverage(_facts_from_sheets(s), s.crm_customers)


def run_missing_customer_ids(spark: SparkSession, root: str) -> DataFrame:
    s = Sheets(spark, root)
    return missing_customer_ids(_facts_from_sheets(s), s.crm_customers)


def run_backfill_customers(spark: SparkSession, root: str) -> DataFrame:
    s = Sheets(spark, root)
    return backfill_customers(s.crm_customers, read_master(spark, root), _facts_from_sheets(s))


def run_insert_missing_rows(spark: SparkSession, root: str) -> DataFrame:
    s = Sheets(spark, root)
    return insert_missing(s.crm_customers, s.customer_master, ["customer_id"])


def run_conform_orders(spark: SparkSession, root: str) -> DataFrame:
    return SheetConformer(spark, root).final("fact_orders_final")


def run_conform_activity(spark: SparkSession, root: str) -> DataFrame:
    return SheetConformer(spark, root).final("fact_customer_activity_final")


def run_conform_tickets(spark: SparkSession, root: str) -> DataFrame:
    return SheetConformer(spark, root).final("fact_support_tickets_final")


def run_fact_null_profile(spark: SparkSession, root: str) -> DataFrame:
    c = SheetConformer(spark, root, with_keys=False)
    return null_profile(c.resolved("fact_orders_final"), "fact_orders_final").unionByName(
        null_profile(c.resolved("fact_support_tickets_final"), "fact_support_tickets_final"))


def run_load_audit(spark: SparkSession, root: str) -> DataFrame:
    c = SheetConformer(spark, root, with_keys=False)
    return reduce(DataFrame.unionByName, [load_audit(c.resolved(n), n) for n in FINAL_FACTS.values()])


def run_reconcile_counts(spark: SparkSession, root: str, expected: dict[str, int] | int = EXPECTED_ROWS) -> DataFrame:
    audit = run_load_audit(spark, root)
    return reconcile_counts(audit.select(F.col("fact_name").alias("table_name"),
                                         F.col("rows_after").alias("actual_rows")), expected)


def run_extend_calendar(spark: SparkSession, root: str) -> DataFrame:
    return loading.extend_calendar(loading.order_calendar(Sheets(spark, root).shop_orders))


# ------------------------------------------------------------ warehouse job

def conform_warehouse(spark: SparkSession, warehouse: str, master_root: str | None,
                      fmt: str = "parquet", expected: dict[str, int] | int = EXPECTED_ROWS) -> DataFrame:
    """Conform a warehouse built by the load: extend the calendar, backfill
    missing customers from the master list, build the three final facts and
    replace them whole, then reconcile counts. Every step is rerunnable: the
    calendar and backfill are fixed batches and the facts are replaced."""
    wh = Warehouse(spark, warehouse)
    wh.insert_missing(
        loading.calendar_days(loading.day_range(spark, loading.CALENDAR_START, loading.CALENDAR_END)),
        "dim_date", ["date_key"], "calendar")
    log.info("calendar days: %d", wh.read("dim_date").count())
    facts = {name: wh.read(name) for name in FINAL_FACTS}
    master = read_master(spark, master_root, fmt) if master_root else None
    dim_before = wh.read_except("dim_customer", BACKFILL_BATCH)
    added = backfill_rows(dim_before, master, facts)
    loading.append_keyed(wh, added, "dim_customer", "customer_key", BACKFILL_BATCH)
    customers = wh.read("dim_customer")
    log.info("customer ids unresolved after backfill: %d", unresolved_after_backfill(facts, customers))
    resolved = {
        "fact_orders_final": resolve_orders(facts["fact_orders"], customers, wh.read("dim_product")),
        "fact_customer_activity_final": resolve_activity(
            wh.read("fact_customer_activity").withColumns(
                {c: F.col(c).cast("int") for c in loading.FLAGS}),
            customers, wh.read("dim_device")),
        "fact_support_tickets_final": resolve_tickets(facts["fact_support_tickets"], customers,
                                                      wh.read("dim_support_agent")),
    }
    rows = []
    for source, final in FINAL_FACTS.items():
        before = facts[source].count()
        for line in null_profile(resolved[final], final).collect():
            log.info("nulls before fill: %s.%s = %d", final, line.column_name, line.null_count)
        after = wh.replace(finalize(resolved[final], final), final)
        rows.append((final, before, after))
    exp = expected if isinstance(expected, dict) else {n: int(expected) for n in FINAL_FACTS.values()}
    out = spark.createDataFrame([(n, b, a, b - a, exp[n], a == exp[n]) for n, b, a in rows],
                                "fact_name string, rows_before bigint, rows_after bigint, rows_dropped bigint, "
                                "expected_rows bigint, matches boolean")
    return out


def run_conform_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Load the sheets into a new warehouse under the shared folder, then
    conform it."""
    from shopsight.session import scratch_path
    warehouse = scratch_path(spark, "warehouse")
    loading.load_raw_sheets(spark, root, warehouse).collect()
    return conform_warehouse(spark, warehouse, root)
