"""Workbook loads, their quality trend, quarantine, id repair, forecasts and stored reports."""

import datetime as dt

import pytest

from helpers import rows
from shopsight.operators import quality as q
from shopsight.plans import dashboard, forecasting, loading, quality, questions, reports, risk
from shopsight.schemas import RISK_COLUMNS
from shopsight.sources.sheets import Sheets, read_sheet, workbook_sheets
from shopsight.sources.warehouse import Warehouse


@pytest.fixture(scope="module")
def small(data_dir):
    return str(data_dir / "sf0.001")


def test_workbook_series_equals_one_load_and_restarts(spark, small, scratch):
    books = read_sheet(spark, small, "workbook_rows").where("load_no <= 3")
    loading.load_workbooks(books.where("load_no <= 1"), scratch)
    wh = Warehouse(spark, scratch)
    before = {r.customer_key: r.customer_id for r in wh.read("dim_customer").collect()}
    log = rows(loading.load_workbooks(books, scratch))
    assert rows(loading.load_workbooks(books, scratch)) == log and len(log) == 30
    one = Warehouse(spark, scratch + "-one")
    loading.load_sheets(workbook_sheets(books.drop("load_no")), one, "all")
    for table in loading.LOAD_TABLES:
        plain = [c for c in one.read(table).columns if not c.endswith("_key") or c == "date_key"]
        assert rows(wh.read(table).select(plain)) == rows(one.read(table).select(plain)), table
    after = {r.customer_key: r.customer_id for r in wh.read("dim_customer").collect()}
    assert before.items() <= after.items()


def test_small_workbooks_are_written_together_and_a_bad_one_stops_only_later_ones(spark, small, scratch, monkeypatch):
    books = read_sheet(spark, small, "workbook_rows").where("load_no <= 4")
    load_many, bad = loading.load_many, {"workbook-3"}

    def failing(sheets, wh, batches, unfinished):
        added = load_many(sheets, wh, batches, unfinished)
        if bad.intersection(batches):
            raise OSError("made up for the test")
        return added
    monkeypatch.setattr(loading, "load_many", failing)
    with pytest.raises(OSError):
        loading.load_workbooks(books, scratch)
    wh = Warehouse(spark, scratch)
    assert {r.load_no for r in wh.read(loading.LOAD_LOG).collect()} == {1, 2}
    keys = rows(wh.read_named("dim_customer", ["workbook-1", "workbook-2"]))
    bad.clear()
    log = rows(loading.load_workbooks(books, scratch))
    assert keys == rows(wh.read_named("dim_customer", ["workbook-1", "workbook-2"]))
    assert log == rows(loading.load_workbooks(books, scratch + "-anew"))
    assert all(len(set(Warehouse(spark, scratch + "-anew")._version(t)[1].values())) == 1 for t in loading.LOAD_TABLES)


def test_rules_by_load_judge_rows_by_what_had_arrived(spark):
    df = spark.createDataFrame([(1, "a", "p"), (1, "b", "p"), (2, "a", "q"), (2, None, None), (3, "c", "q"), (3, "c", "q"),
                                (4, None, "p")], "load_no long, id string, parent string")
    parent = spark.createDataFrame([(2, "p"), (3, "q")], "load_no long, parent string")
    rules = [q.not_null("N", "id"), q.unique("U", "id"), q.references("R", "parent", parent), q.unique_rows("W")]
    out = q.pass_trend(q.evaluate_by_load(df, "t", rules))
    got = {(r.rule_id, r.load_no): (r.total_count, r.failed_count, r.trend) for r in out.collect()}
    assert got == {
        ("N", 1): (2, 0, "first"), ("N", 2): (2, 1, "dirtier"), ("N", 3): (2, 0, "cleaner"), ("N", 4): (1, 1, "dirtier"),
        ("U", 1): (2, 0, "first"), ("U", 2): (2, 1, "dirtier"), ("U", 3): (2, 2, "dirtier"), ("U", 4): (1, 1, "same"),
        ("R", 2): (2, 2, "first"), ("R", 3): (2, 0, "cleaner"), ("R", 4): (1, 0, "same"),
        ("W", 1): (2, 0, "first"), ("W", 2): (2, 0, "same"), ("W", 3): (2, 2, "dirtier"), ("W", 4): (1, 0, "cleaner")}


def test_first_load_of_the_trend_equals_its_validation(spark, small):
    books = read_sheet(spark, small, "workbook_rows").where("load_no = 1")
    key = ["table_name", "rule_id", "total_count", "failed_count", "pass_rate"]
    assert rows(quality.quality_trend(books).select(key)) == rows(
        quality.validate_all(quality.tables_of(workbook_sheets(books.drop("load_no")))).select(key))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_quarantine_agrees_with_validation(spark, data_dir, scratch, scale):
    tables = quality.tables_from_sheets(spark, str(data_dir / scale))
    found = quality.quarantine(tables, scratch)
    failed = {(r.table_name, r.rule): r["count"] for r in
              found.selectExpr("table_name", "explode(failed_rules) AS rule").groupBy("table_name", "rule").count().collect()}
    assert failed == {(r.table_name, r.rule_id): r.failed_count for r in quality.validate_all(tables).collect()
                      if r.failed_count}
    orders = spark.read.parquet(f"{scratch}/fact_orders").drop("failed_rules", "quarantined")
    assert rows(orders) == rows(tables["fact_orders"])


def test_forecast_finds_planted_churners(spark, scratch):
    # Made-up customers who stop ordering exactly after two escalated tickets.
    values = [(c, f"c{i}", "n", "x", "Basic", 3, 10.0 + i % 7, 5.0, c, i % 300, 2, 3.0, 4.0, 1, i % 4, i % 5, 1, 1, 1,
               int(i % 4 >= 2)) for c in forecasting.CUTOFFS for i in range(203)]
    schema = ("cutoff date, customer_id string, name string, city string, segment string, total_orders long, "
              "total_spent double, avg_order_value double, last_order_date date, days_since_last_order long, "
              "ticket_count long, avg_satisfaction double, avg_resolution_hours double, resolved_tickets long, "
              "escalated_tickets long, total_sessions long, online_purchases long, cart_additions long, checkouts long, "
              "churned_later int")
    out = rows(forecasting.backtest_churn(spark.createDataFrame(values, schema), *forecasting.CUTOFFS,
                                          scratch + "/model", scratch + "/scores"))
    groups = sorted(out)
    assert [g[1] for g in groups] == [21, 21, 21] + [20] * 7
    assert sum(g[2] for g in groups[:4]) == 83 and sum(g[2] for g in groups) == 101
    assert all(a[3] >= b[3] for a, b in zip(groups, groups[1:]))


def test_cohorts_by_hand(spark):
    d = dt.date
    orders = spark.createDataFrame([("a", d(2018, 12, 5)), ("a", d(2019, 2, 1)), ("a", d(2019, 2, 9)), ("b", d(2018, 12, 31)),
                                    ("c", None), (None, d(2018, 1, 1))], "customer_id string, order_date date")
    assert rows(reports.cohort_retention(orders)) == [(d(2018, 12, 1), 0, 2, 2, 1.0), (d(2018, 12, 1), 2, 1, 2, 0.5)]


def test_dashboard_and_questions_read_the_stored_tables(spark, small, scratch):
    loading.load_raw_sheets(spark, small, scratch)
    wh = Warehouse(spark, scratch)
    # Made-up scores for the test.
    scores = Sheets(spark, small).crm_customers.selectExpr(
        "customer_id", "name", "city", "segment", "80D churn_risk_score", "'High Risk' risk_level", "1L total_orders",
        "2D total_spent", "0L ticket_count", "0D avg_satisfaction", "0L days_since_last_order").select(RISK_COLUMNS)
    wh.replace(scores, "customer_risk_scores")
    figures = {(r.report, r.label, r.metric): r.value for r in dashboard.publish_dashboard(spark, scratch).collect()}
    for r in reports.run_revenue_by_category(spark, small).collect():
        assert figures["revenue_by_category", r.category, "total_revenue"] == pytest.approx(r.total_revenue)
    assert figures["risk_overview", None, "customers"] == risk.risk_overview(scores).first().customers

    # Made-up replies: what runs, and what must not.
    replies = {
        "SELECT * FROM warehouse.dim_device -- all; of them\n; /* done */": wh.read("dim_device").count(),
        "SELECT a.device_key, b.device_key FROM warehouse.dim_device a JOIN warehouse.dim_device b USING (device_type)":
            wh.read("dim_device").where("device_type IS NOT NULL").count(),
        "SELECT ';--' AS x": 1, "SELECT 1 AS x WHERE false": 0, "SELECT 1 AS x, 2 AS x": 1,
        "SELECT device_key FROM warehouse.dim_device WHERE device_key < 0": 0, "SELECT 1; SELECT 2": None, "DROP VIEW warehouse.dim_device": None, "": None, None: None,
        "SELECT 1) a, (SELECT 2": None, "SELECT nothing FROM warehouse.dim_device": None, "SHOW TABLES": None,
        "SELECT CAST('x' AS INT)": None}
    store = spark.createDataFrame([("s", None, [("user", "q")] + [("assistant", t) for t in replies])],
                                  "session_id string, started_at timestamp_ntz, "
                                  "messages array<struct<role:string,content:string>>")
    out = sorted(questions.ask_warehouse(store, wh, loading.LOAD_TABLES).collect(), key=lambda r: r.turn)
    assert [r.row_count for r in out] == list(replies.values())
    assert [r.turn for r in out] == list(range(2, len(replies) + 2)) and out[0].question == "q"
    assert all((r.status == "ran") == (r.row_count is not None) for r in out)
