"""Loading the raw sheets into the warehouse tables.

The sheets become ten tables: three copied as read (customers, products,
orders), campaigns split into a dimension and a performance fact, sessions
with boolean funnel flags, and three derived dimensions (calendar, devices,
support agents).
"""

from __future__ import annotations

import datetime as dt
import hashlib
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopsight.functions.columns import date_key, flag_is_true
from shopsight.operators.keys import assign_keys, keep_keys, max_key
from shopsight.operators.merge import insert_missing
from shopsight.session import scratch_path
from shopsight.sources.sheets import LOAD_SHEETS, Sheets, read_sheet, sheet_path, workbook_sheets
from shopsight.sources.warehouse import BATCH, Warehouse, list_files

FLAGS = ["page_view", "add_to_cart", "checkout", "purchase"]

# DuckDB statements of the loading queries over the sheets.
CAMPAIGN_DIMENSION_SQL = "SELECT campaign_id, campaign_name, source, goal FROM ad_campaigns"

MARKETING_FACT_SQL = """
SELECT campaign_id, start_date, impressions, clicks, conversions, spend, revenue FROM ad_campaigns
"""

SESSION_FLAGS_SQL = """
SELECT session_id, customer_id, activity_timestamp, session_duration_sec, device_type,
       COALESCE(page_view <> 0, TRUE) AS page_view, COALESCE(add_to_cart <> 0, TRUE) AS add_to_cart,
       COALESCE(checkout <> 0, TRUE) AS checkout, COALESCE(purchase <> 0, TRUE) AS purchase
FROM web_sessions
"""

_CALENDAR_COLUMNS = """
       CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INTEGER) AS date_key, CAST(d AS DATE) AS full_date,
       CAST(day(d) AS INTEGER) AS day, CAST(month(d) AS INTEGER) AS month, strftime(d, '%B') AS month_name,
       CAST(quarter(d) AS INTEGER) AS quarter, CAST(year(d) AS INTEGER) AS year"""

ORDER_CALENDAR_SQL = f"""
SELECT {_CALENDAR_COLUMNS}
FROM (SELECT min(order_date) AS lo, max(order_date) AS hi FROM shop_orders) b,
     generate_series(b.lo, b.hi, INTERVAL 1 DAY) AS g(d)
WHERE b.lo IS NOT NULL
"""

LOAD_RAW_SHEETS_SQL = f"""
SELECT 'dim_customer' AS table_name, CAST(COUNT(*) AS BIGINT) AS rows_written FROM crm_customers
UNION ALL SELECT 'dim_product', COUNT(*) FROM catalog_products
UNION ALL SELECT 'dim_campaign', COUNT(*) FROM ad_campaigns
UNION ALL SELECT 'dim_date', COUNT(*) FROM ({ORDER_CALENDAR_SQL}) c
UNION ALL SELECT 'dim_device', COUNT(*) FROM (SELECT DISTINCT device_type FROM web_sessions) d
UNION ALL SELECT 'dim_support_agent', COUNT(*) FROM (SELECT DISTINCT agent_id FROM support_tickets) a
UNION ALL SELECT 'fact_orders', COUNT(*) FROM shop_orders
UNION ALL SELECT 'fact_marketing_perf', COUNT(*) FROM ad_campaigns
UNION ALL SELECT 'fact_customer_activity', COUNT(*) FROM web_sessions
UNION ALL SELECT 'fact_support_tickets', COUNT(*) FROM support_tickets
"""

EXTEND_CALENDAR_SQL = f"""
SELECT DISTINCT {_CALENDAR_COLUMNS}
FROM (SELECT CAST(g.d AS DATE) AS d
      FROM (SELECT min(order_date) AS lo, max(order_date) AS hi FROM shop_orders) b,
           generate_series(b.lo, b.hi, INTERVAL 1 DAY) AS g(d) WHERE b.lo IS NOT NULL
      UNION
      SELECT CAST(d AS DATE) FROM generate_series(DATE '2015-01-01', DATE '2019-12-31', INTERVAL 1 DAY) AS g(d)) u
"""

# The calendar range every warehouse holds, whatever the order dates.
CALENDAR_START = dt.date(2015, 1, 1)
CALENDAR_END = dt.date(2019, 12, 31)


def campaign_dimension(campaigns: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """Campaign id, name, source and goal (and columns ``also``); one row per sheet row."""
    return campaigns.select("campaign_id", "campaign_name", "source", "goal", *also)


def marketing_fact(campaigns: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """Campaign performance (and columns ``also``); one row per sheet row, money as read."""
    return campaigns.select("campaign_id", "start_date", "impressions", "clicks",
                            "conversions", "spend", "revenue", *also)


def session_flags(sessions: DataFrame, null_as: bool = True) -> DataFrame:
    """The activity fact as loaded: integer flags become booleans (0 false,
    any other value true, a missing flag ``null_as``)."""
    keep = [c for c in sessions.columns if c not in FLAGS]
    return sessions.select(*keep, *[flag_is_true(c, null_as).alias(c) for c in FLAGS])


def calendar_days(days: DataFrame, *also: Column) -> DataFrame:
    """Date-dimension rows for a column ``full_date`` of days (and columns ``also``)."""
    d = F.col("full_date")
    return days.select(
        date_key(d).alias("date_key"), d.alias("full_date"),
        F.dayofmonth(d).alias("day"), F.month(d).alias("month"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.quarter(d).alias("quarter"), F.year(d).alias("year"), *also)


def day_range(spark: SparkSession, start, end) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive."""
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date"))).alias("full_date"))


def order_calendar(orders: DataFrame) -> DataFrame:
    """Every day from the first to the last order date, inclusive; no rows
    when no order has a date."""
    bounds = orders.agg(F.min("order_date").alias("lo"), F.max("order_date").alias("hi"))
    days = bounds.filter(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi")).alias("full_date"))
    return calendar_days(days)


def extend_calendar(dim_date: DataFrame, start=CALENDAR_START, end=CALENDAR_END) -> DataFrame:
    """Add the days of ``start``..``end`` whose date key is absent; existing
    rows stay unchanged and a rerun changes nothing."""
    extra = calendar_days(day_range(dim_date.sparkSession, start, end))
    return insert_missing(dim_date, extra, ["date_key"])


def distinct_values(df: DataFrame, col: str) -> DataFrame:
    """Distinct values compared exactly; null is kept as one value."""
    return df.select(col).distinct()


def keyed_dimension(values: DataFrame, existing: DataFrame | None, natural: str, key: str) -> DataFrame:
    """Rows of ``values`` not yet in ``existing`` (compared null-safely), with
    keys above the existing ones; existing rows keep their keys."""
    if existing is None:
        return assign_keys(values, key)
    known = existing.select(F.col(natural).alias("_known"))
    fresh = values.join(known, values[natural].eqNullSafe(known["_known"]), "left_anti")
    return assign_keys(fresh, key, start_after=max_key(existing, key))


def device_dimension(sessions: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Distinct device types (case and white space matter, null kept) with a
    surrogate key that stays the same when more rows arrive."""
    new = keyed_dimension(distinct_values(sessions, "device_type"), existing, "device_type", "device_key")
    return new if existing is None else existing.select("device_key", "device_type").unionByName(new)


def agent_dimension(tickets: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Distinct support agent ids (null kept) with a stable surrogate key."""
    new = keyed_dimension(distinct_values(tickets, "agent_id"), existing, "agent_id", "agent_key")
    return new if existing is None else existing.select("agent_key", "agent_id").unionByName(new)


# Warehouse tables written by the load, in write order.
LOAD_TABLES = ["dim_customer", "dim_product", "dim_campaign", "dim_date", "dim_device",
               "dim_support_agent", "fact_orders", "fact_marketing_perf",
               "fact_customer_activity", "fact_support_tickets"]


LOAD_LOG = "load_log"
ROWS_AT_ONCE = 5_000_000  # rows of small workbooks that are written together


def append_keyed(wh: Warehouse, df: DataFrame, table: str, key: str, batch: str) -> int:
    """Append rows with surrogate keys; rows that the batch held before keep theirs. The greatest key ever
    given is noted with the table, so a key whose row is gone is never given to another."""
    last = wh.notes(table).get("last_key") or (max_key(wh.read(table), key) if wh.exists(table) else 0)
    return wh.append(keep_keys(df, wh.read_batch(table, batch), key, last), table, batch,
                     lambda rows: {"last_key": max(last, max_key(rows, key))})


def _append_new_values(wh: Warehouse, values: DataFrame, table: str, natural: str, key: str,
                       batch: str) -> int:
    """Append the values that no other batch holds; those the batch held before keep their keys."""
    if wh.exists(table):
        known = wh.read_except(table, batch).select(F.col(natural).alias("_known"))
        values = values.join(known, values[natural].eqNullSafe(known["_known"]), "left_anti")
    return append_keyed(wh, values, table, key, batch)


def _append_days(wh: Warehouse, orders: DataFrame, batch: str) -> int:
    """Append the days that the calendar lacks to run unbroken over these orders and its own days."""
    dates = orders.select("order_date")
    if wh.exists("dim_date"):
        dates = dates.union(wh.read_except("dim_date", batch).select("full_date"))
    return wh.insert_missing(order_calendar(dates), "dim_date", ["date_key"], batch)


def batch_of_input(spark: SparkSession, root: str, fmt: str) -> str:
    """A batch name that is the same for the same sheet files and differs for others."""
    files = [f for name in LOAD_SHEETS for f in list_files(spark, sheet_path(root, name, fmt))]
    return "sheets-" + hashlib.sha256(repr(files).encode()).hexdigest()[:16]


def load_raw_sheets(spark: SparkSession, root: str, warehouse: str, fmt: str = "parquet",
                    batch: str | None = None) -> DataFrame:
    """Read the six sheets with declared schemas and append them to the ten
    warehouse tables as batch ``batch``. Customers and products get surrogate
    keys on the way in; devices and agents get keys for new values only.
    Without a name, the batch is named after the sheet files, so a restarted load
    adds nothing and a load of other sheets replaces nothing. Returns the rows this
    run appended per table."""
    written = load_sheets(Sheets(spark, root, fmt), Warehouse(spark, warehouse), batch or batch_of_input(spark, root, fmt))
    return spark.createDataFrame([(t, int(written[t])) for t in LOAD_TABLES],
                                 "table_name string, rows_written bigint")


def load_sheets(sheets, wh: Warehouse, batch: str) -> dict[str, int]:
    """Append ``sheets``, which holds each sheet as an attribute, as ``batch`` and return the
    rows that the batch holds in each table. The tables don't depend on each other, so they are
    written side by side."""
    campaigns, sessions, tickets = sheets.ad_campaigns, sheets.web_sessions, sheets.support_tickets
    return side_by_side({
        "dim_customer": lambda: append_keyed(wh, sheets.crm_customers, "dim_customer", "customer_key", batch),
        "dim_product": lambda: append_keyed(wh, sheets.catalog_products, "dim_product", "product_key", batch),
        "dim_campaign": lambda: wh.append(campaign_dimension(campaigns), "dim_campaign", batch),
        "dim_date": lambda: _append_days(wh, sheets.shop_orders, batch),
        "dim_device": lambda: _append_new_values(wh, distinct_values(sessions, "device_type"),
                                                 "dim_device", "device_type", "device_key", batch),
        "dim_support_agent": lambda: _append_new_values(wh, distinct_values(tickets, "agent_id"),
                                                        "dim_support_agent", "agent_id", "agent_key", batch),
        "fact_orders": lambda: wh.append(sheets.shop_orders, "fact_orders", batch),
        "fact_marketing_perf": lambda: wh.append(marketing_fact(campaigns), "fact_marketing_perf", batch),
        "fact_customer_activity": lambda: wh.append(session_flags(sessions), "fact_customer_activity", batch),
        "fact_support_tickets": lambda: wh.append(tickets, "fact_support_tickets", batch),
    })


def side_by_side(writes: dict[str, Callable]) -> dict:
    """Run the write of each table and return their results."""
    with ThreadPoolExecutor(len(writes)) as pool:
        running = {table: pool.submit(write) for table, write in writes.items()}
        return {table: job.result() for table, job in running.items()}


def _append_keyed_loads(wh: Warehouse, df: DataFrame, table: str, key: str, batches: list[str]) -> dict[str, int]:
    """``append_keyed`` for many loads at once: earlier loads get lower keys."""
    last = wh.notes(table).get("last_key") or (max_key(wh.read(table), key) if wh.exists(table) else 0)
    named = df.select("load_no", _batch_name("load_no").alias(BATCH), *[c for c in df.columns if c != "load_no"])
    stored = wh.read_named(table, batches)
    if stored is not None:
        stored = stored.withColumn("load_no", F.substring_index(BATCH, "-", -1).cast("long"))
    return wh.append_batches(keep_keys(named, stored, key, last).drop("load_no"), table, batches,
                             lambda rows: {"last_key": max(last, max_key(rows, key))})


def _append_new_values_of_loads(wh: Warehouse, rows: DataFrame, table: str, natural: str, key: str,
                                batches: list[str], unfinished: set[str]) -> dict[str, int]:
    """Append each value that no other batch holds with the first load that brings it."""
    values = rows.groupBy(natural).agg(F.min("load_no").alias("load_no"))
    if wh.exists(table):
        known = wh.read_except(table, *unfinished).select(F.col(natural).alias("_known"))
        values = values.join(known, values[natural].eqNullSafe(known["_known"]), "left_anti")
    return _append_keyed_loads(wh, values, table, key, batches)


def _append_days_of_loads(wh: Warehouse, orders: DataFrame, batches: list[str], unfinished: set[str]) -> dict[str, int]:
    """Append the days that the calendar lacks, each with the load from which on it must run over that day."""
    spans = orders.groupBy("load_no").agg(F.min("order_date").alias("lo"), F.max("order_date").alias("hi"))
    known = wh.read_except("dim_date", *unfinished) if wh.exists("dim_date") else None
    if known is not None:
        spans = spans.union(known.agg(F.lit(None).cast("long"), F.min("full_date"), F.max("full_date")))
    so_far = Window.orderBy(F.asc_nulls_first("load_no"))  # one row per load
    days = (spans.select("load_no", F.min("lo").over(so_far).alias("lo"), F.max("hi").over(so_far).alias("hi"))
            .where("load_no is not null and lo is not null")
            .select("load_no", F.explode(F.sequence("lo", "hi")).alias("full_date"))
            .groupBy("full_date").agg(F.min("load_no").alias("load_no")))
    if known is not None:
        days = days.join(known.select("full_date"), "full_date", "left_anti")
    return wh.append_batches(calendar_days(days, _batch_name("load_no").alias(BATCH)), "dim_date", batches)


def _batch_name(load: str) -> Column:
    return F.concat(F.lit("workbook-"), load)


def load_many(sheets, wh: Warehouse, batches: list[str], unfinished: set[str]) -> dict[str, dict[str, int]]:
    """Like ``load_sheets`` for several loads, which column ``load_no`` of each sheet tells apart, with
    one write per table. Gives the same rows as loading them one after another in their order. What a
    stopped run has left of ``unfinished`` loads, these included, doesn't count as loaded."""
    def plain(rows: DataFrame, table: str) -> dict[str, int]:
        return wh.append_batches(rows.withColumn(BATCH, _batch_name("load_no")).drop("load_no"), table, batches)
    campaigns, sessions, tickets = sheets.ad_campaigns, sheets.web_sessions, sheets.support_tickets
    return side_by_side({
        "dim_customer": lambda: _append_keyed_loads(wh, sheets.crm_customers, "dim_customer", "customer_key", batches),
        "dim_product": lambda: _append_keyed_loads(wh, sheets.catalog_products, "dim_product", "product_key", batches),
        "dim_campaign": lambda: plain(campaign_dimension(campaigns, ["load_no"]), "dim_campaign"),
        "dim_date": lambda: _append_days_of_loads(wh, sheets.shop_orders, batches, unfinished),
        "dim_device": lambda: _append_new_values_of_loads(wh, sessions, "dim_device", "device_type", "device_key", batches, unfinished),
        "dim_support_agent": lambda: _append_new_values_of_loads(wh, tickets, "dim_support_agent", "agent_id", "agent_key",
                                                                 batches, unfinished),
        "fact_orders": lambda: plain(sheets.shop_orders, "fact_orders"),
        "fact_marketing_perf": lambda: plain(marketing_fact(campaigns, ["load_no"]), "fact_marketing_perf"),
        "fact_customer_activity": lambda: plain(session_flags(sessions), "fact_customer_activity"),
        "fact_support_tickets": lambda: plain(tickets, "fact_support_tickets"),
    })


def load_workbooks(workbook_rows: DataFrame, warehouse: str, rows_at_once: int = ROWS_AT_ONCE) -> DataFrame:
    """Load the workbooks in ``workbook_rows`` in their order, each as a batch of its own.

    The rows are first stored by load. Neighbouring loads of up to ``rows_at_once`` rows in all are
    written together, so that many small workbooks don't each cost ten small writes. If that fails,
    they are loaded in halves, so that every load before the bad one is applied. A load counts as
    applied once its line is in table ``load_log``; others run again and replace what they had written.
    So a restart completes the series. Returns the log: the rows that each load added to each table,
    and the table's rows after it."""
    spark = workbook_rows.sparkSession
    wh = Warehouse(spark, warehouse)
    staged = scratch_path(spark, "workbooks")
    workbook_rows.hint("rebalance", "load_no").write.partitionBy("load_no").parquet(staged)
    rows = spark.read.schema(workbook_rows.schema).parquet(staged)
    applied = set(wh.batches(LOAD_LOG))
    sizes = sorted((r.load_no, r["count"]) for r in rows.groupBy("load_no").count().collect() if f"workbook-{r.load_no}" not in applied)
    unfinished = {f"workbook-{load}" for load, _ in sizes}
    totals = {t: wh.read_except(t, *unfinished).count() if wh.exists(t) else 0 for t in LOAD_TABLES}

    def load(loads: list[int]) -> None:
        batches = [f"workbook-{n}" for n in loads]
        try:
            added = load_many(workbook_sheets(rows.where(F.col("load_no").between(loads[0], loads[-1]) & F.col("load_no").isin(loads))),
                              wh, batches, unfinished)
        except Exception:
            if len(loads) == 1:
                raise
            load(loads[:len(loads) // 2])
            load(loads[len(loads) // 2:])
            return
        unfinished.difference_update(batches)
        lines = []
        for n, batch in zip(loads, batches):
            for t in LOAD_TABLES:
                totals[t] += added[t][batch]
                lines.append((batch, n, t, added[t][batch], totals[t]))
        wh.append_batches(spark.createDataFrame(lines, f"{BATCH} string, load_no long, table_name string, rows_added long, rows_total long")
                          .coalesce(1), LOAD_LOG, batches)

    together, held = [], 0
    for n, size in sizes:
        if together and held + size > rows_at_once:
            load(together)
            together, held = [], 0
        together, held = [*together, n], held + size
    if together:
        load(together)
    return wh.read(LOAD_LOG)


def run_load_workbooks(spark: SparkSession, root: str) -> DataFrame:
    """Load the workbooks of ``root`` into a new warehouse under the shared folder."""
    return load_workbooks(read_sheet(spark, root, "workbook_rows"), scratch_path(spark, "warehouse"))


def run_campaign_dimension(spark: SparkSession, root: str) -> DataFrame:
    return campaign_dimension(Sheets(spark, root).ad_campaigns)


def run_marketing_fact(spark: SparkSession, root: str) -> DataFrame:
    return marketing_fact(Sheets(spark, root).ad_campaigns)


def run_session_flags(spark: SparkSession, root: str) -> DataFrame:
    return session_flags(Sheets(spark, root).web_sessions)


def run_order_calendar(spark: SparkSession, root: str) -> DataFrame:
    return order_calendar(Sheets(spark, root).shop_orders)


def run_device_dimension(spark: SparkSession, root: str) -> DataFrame:
    return device_dimension(Sheets(spark, root).web_sessions).select("device_type", "device_key")


def run_agent_dimension(spark: SparkSession, root: str) -> DataFrame:
    return agent_dimension(Sheets(spark, root).support_tickets).select("agent_id", "agent_key")


def run_load_raw_sheets(spark: SparkSession, root: str) -> DataFrame:
    """Load the sheets of ``root`` into a new warehouse under the shared folder."""
    return load_raw_sheets(spark, root, scratch_path(spark, "warehouse"))
