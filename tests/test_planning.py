"""Baskets, demand, history of customers and withdrawn loads, on small made-up rows."""

import datetime as dt
from collections import defaultdict

from helpers import rows
from shopsight.plans import backlog, baskets, demand, erasing, history, loading, withdrawing
from shopsight.schemas import ORDERS
from shopsight.sources.sheets import read_sheet
from shopsight.sources.warehouse import Warehouse


def orders_of(spark, made):
    """Orders of (customer, product, date, quantity)."""
    return spark.createDataFrame([(f"o{k}", c, p, d, q, None) for k, (c, p, d, q) in enumerate(made)], ORDERS)


def test_pairs_of_a_customer_who_bought_everything(spark):
    made = [("all", f"p{k:02}", None, 1) for k in range(40)] + [(f"c{k % 6}", f"p{k % 4:02}", None, 1) for k in range(48)]
    made += [(None, "p01", None, 1), ("c1", None, None, 1), *made[:5]]
    bought = defaultdict(set)
    for c, p, _, _ in made:
        if c and p:
            bought[p].add(c)
    everyone = len(set().union(*bought.values()))
    want = [(a, b, n, len(bought[a]), len(bought[b]), n * everyone / (len(bought[a]) * len(bought[b])))
            for a in bought for b in bought if a < b and (n := len(bought[a] & bought[b])) >= 2]
    assert want and rows(baskets.products_bought_together(orders_of(spark, made), 2, part=3)) == sorted(want)
    assert len(rows(baskets.products_bought_together(orders_of(spark, made), 1, part=3))) == 40 * 39 // 2


def test_a_customer_with_very_many_products_makes_no_pairs_alone(spark):
    # Made-up orders: one customer has 100,000 products, whose five billion pairs nobody else shares but one.
    wide = spark.range(100_000).selectExpr("'wide' customer_id", "concat('p', id) product_id")
    others = spark.createDataFrame([(f"c{i}", p) for i in range(4) for p in ("p7", "p12")] + [("d", f"p{i}") for i in range(9)],
                                   "customer_id string, product_id string")
    found = baskets.products_bought_together(wide.unionByName(others).unionByName(others))
    assert rows(found) == [("p12", "p7", 5, 5, 6, 5 * 6 / (5 * 6))]


def test_demand_of_steady_seasonal_and_new_products(spark):
    made = []
    for back in range(1, 49):
        year, month = divmod(2020 * 12 - back, 12)
        day = dt.date(year, month + 1, 9)
        made += [("c", "steady", day, 7), ("c", "seasonal", day, (month + 1) ** 2)]
        made += [("c", "new", day, 6)] if back <= 2 else []
        made += [("c", "returned", day, -3)] if back <= 20 else []
    made += [("c", "steady", dt.date(2020, 1, 1), 900), ("c", None, dt.date(2019, 1, 1), 5), ("c", "undated", None, 5),
             ("c", "old", dt.date(2012, 1, 1), 5), ("c", "empty", dt.date(2019, 12, 1), None)]
    got = {(r.product_id, r.month.month): round(r.units, 6) for r in demand.forecast_demand(orders_of(spark, made)).collect()}
    want = {"steady": (7, 7, 7), "seasonal": (1, 4, 9), "new": (6, 6, 6), "returned": (0, 0, 0), "old": (0, 0, 0), "empty": (0, 0, 0)}
    assert got == {(p, m + 1): u for p, units in want.items() for m, u in enumerate(units)}
    before = [m for m in made if m[1] in ("steady", "seasonal") and m[2].year < 2020]
    assert {r.method: round(r.error, 6) for r in demand.forecast_error(orders_of(spark, before)).collect()} == {
        "seasonal level": 0, "same month a year before": 0}


def test_backlog_without_tickets(spark, sf001):
    assert backlog.support_backlog(read_sheet(spark, sf001, "support_tickets").limit(0)).collect() == []


def test_history_by_load_equals_history_at_once(spark, data_dir, scratch):
    books = read_sheet(spark, str(data_dir / "sf0.001"), "workbook_rows")
    by_load = Warehouse(spark, scratch)
    for load in (1, 2, 2, 3, 4):
        found = history.extend_history(by_load, books.where(f"load_no = {load}"))
    at_once = rows(history.customer_versions(books.select("load_no", "customer.*")))
    assert rows(found) == at_once and any(r[1] > 1 for r in at_once)


def test_withdrawn_load_leaves_no_trace_and_frees_no_key(spark, data_dir, scratch):
    books = read_sheet(spark, str(data_dir / "sf0.001"), "workbook_rows").where("load_no <= 3")
    loading.load_workbooks(books, scratch)
    wh, other = Warehouse(spark, scratch), Warehouse(spark, scratch + "-other")
    loading.load_workbooks(books.where("load_no <> 2"), other.root)
    keyed = {"dim_customer": "customer_key", "dim_product": "product_key", "dim_device": "device_key", "dim_support_agent": "agent_key"}
    before = {t: {r[k]: r for r in wh.read(t).collect()} for t, k in keyed.items()}
    total = {t: wh.read(t).count() for t in loading.LOAD_TABLES}

    def plain(w, table):
        return rows(w.read(table).drop(keyed.get(table, "-")))

    assert {r.rows_removed for r in withdrawing.withdraw_load(wh, 77).collect()} == {0}
    report = withdrawing.withdraw_load(wh, 2).collect()
    assert all(r.rows_removed + r.rows_left == total[r.table_name] for r in report)
    for table in loading.LOAD_TABLES:
        assert plain(wh, table) == plain(other, table), table
    for table, key in keyed.items():
        assert all(before[table][r[key]] == r for r in wh.read(table).collect()), table
    assert {r.rows_removed for r in withdrawing.withdraw_load(wh, 2).collect()} == {0}

    loading.load_workbooks(books, scratch)  # the same number again
    assert {t: wh.read(t).count() for t in loading.LOAD_TABLES} == total
    for table, key in keyed.items():
        now = wh.read(table).collect()
        assert len({r[key] for r in now}) == len(now)
        assert all(before[table].get(r[key], r) == r for r in now), table


def test_erased_customers_leave_tables_and_files(spark, scratch):
    wh = Warehouse(spark, scratch, many=4)
    people, facts = "customer_id string, name string", "order_id int, customer_id string"
    for table in erasing.DELETED_FROM:
        wh.replace(spark.createDataFrame([("C-7", "x"), (" c-7 ", "x"), ("C-8", "y"), (None, "z")], people), table)
    for table in erasing.CLEARED_IN:
        for batch in range(5):  # packed together from the fourth on
            wh.append(spark.createDataFrame([(batch, "c-7 " if batch else "C-9"), (9, "C-8"), (8, None)], facts), table, str(batch))
    assert wh.packed_batches("fact_orders")
    asked = spark.createDataFrame([("C-7",), ("C-7",), (None,), ("C-1",)], "customer_id string")
    want = [(t, 2, 0, 2) for t in erasing.DELETED_FROM] + [(t, 0, 4, 15) for t in erasing.CLEARED_IN]
    assert rows(erasing.erase_customers(wh, asked)) == sorted(want)
    assert rows(wh.read("fact_orders").where("order_id < 5")) == [(0, "C-9"), (1, None), (2, None), (3, None), (4, None)]
    for table in erasing.DELETED_FROM + erasing.CLEARED_IN:
        stored = spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet").parquet(wh.path(table))
        assert stored.where("upper(trim(customer_id)) = 'C-7'").isEmpty(), table
    assert {r[1:3] for r in rows(erasing.erase_customers(wh, asked))} == {(0, 0)}
