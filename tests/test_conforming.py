import datetime as dt
from decimal import Decimal

from shopsight.plans import conforming as cf
from shopsight.plans import loading

CUST = "customer_id string, name string, city string, signup_date string, segment string"
ORD = "order_id string, customer_id string, product_id string, order_date date, quantity long, price decimal(18,4)"


def test_orders_keys_rounding_unknown_and_drops(spark):
    customers = spark.createDataFrame([("c1", 1), ("c1", 7)], "customer_id string, customer_key long")
    products = spark.createDataFrame([("p1", 3)], "product_id string, product_key long")
    d = dt.date(2016, 2, 29)
    orders = spark.createDataFrame([
        ("o1", "c1", "p1", d, 2, Decimal("0.125")), ("o2", "zz", "p1", d, None, Decimal("1.015")),
        ("o3", None, "p1", d, 1, Decimal("2.675")), ("o4", "c1", "nope", d, 1, Decimal("1")),
        ("o5", "c1", "p1", None, 1, Decimal("1")), ("o1", "c1", "p1", d, 2, Decimal("0.125"))], ORD)
    resolved = cf.resolve_orders(orders, customers, products)
    final = sorted(map(tuple, cf.finalize(resolved, "fact_orders_final").collect()), key=str)
    assert final == sorted([(7, 3, 20160229, 2, 0.12), (-1, 3, 20160229, None, 1.01), (-1, 3, 20160229, 1, 2.68),
                            (7, 3, 20160229, 2, 0.12)], key=str)
    audit = cf.load_audit(resolved, "fact_orders_final").first()
    assert (audit.rows_before, audit.rows_after, audit.rows_dropped, audit.unknown_customer_rows) == (6, 4, 2, 2)
    prof = {r.column_name: r.null_count for r in cf.null_profile(resolved, "fact_orders_final").collect()}
    assert prof == {"customer_key": 2, "product_key": 1, "order_date_key": 1, "quantity": 1}


def test_backfill_and_coverage(spark):
    dim = spark.createDataFrame([("c1", "A", "X", None, "Basic")], CUST)
    master = spark.createDataFrame([("c2", "B", "Y", None, "Basic"), ("c2", "B2", "Y", None, "Basic"),
                                    ("c1", "other", "Z", None, "Trial")], CUST)
    facts = {"fact_orders": spark.createDataFrame([("c1",), ("c2",), ("c3",), (None,), (" c1",)], "customer_id string")}
    out = cf.backfill_customers(dim, master, facts)
    assert sorted((r.customer_id, r.name, r.backfilled) for r in out.collect()) == [
        ("c1", "A", False), ("c2", "B", True), ("c2", "B2", True)]
    again = cf.backfill_customers(out.drop("backfilled"), master, facts)
    assert again.count() == out.count()
    assert sorted(r.customer_id for r in cf.missing_customer_ids(facts, dim).collect()) == [" c1", "c2", "c3"]
    cov = cf.key_coverage(facts, dim).first()
    assert (cov.distinct_customers, cov.missing_customers) == (4, 3)
    assert cf.backfill_customers(dim, None, facts).count() == 1


def test_keyed_dimension_keeps_old_keys(spark):
    first = loading.device_dimension(spark.createDataFrame([("Mobile",), ("Desktop",), (None,)], "device_type string"))
    old = {r.device_type: r.device_key for r in first.collect()}
    more = spark.createDataFrame([("Mobile",), ("Tablet",), (None,), ("mobile",)], "device_type string")
    second = {r.device_type: r.device_key for r in loading.device_dimension(more, first).collect()}
    assert all(second[k] == v for k, v in old.items())
    assert min(second["Tablet"], second["mobile"]) > max(old.values()) and len(second) == 5


def test_calendar_and_extension(spark):
    orders = spark.createDataFrame([("o", "c", "p", dt.date(2016, 2, 28), 1, None),
                                    ("o", "c", "p", dt.date(2016, 3, 1), 1, None)], ORD)
    cal = loading.order_calendar(orders).orderBy("date_key").collect()
    assert [r.date_key for r in cal] == [20160228, 20160229, 20160301] and cal[0].month_name == "February"
    ext = loading.extend_calendar(loading.order_calendar(orders))
    assert ext.count() == 1826 and loading.extend_calendar(ext).count() == 1826
    assert loading.order_calendar(orders.limit(0)).count() == 0


def test_reconcile(spark):
    actual = spark.createDataFrame([("fact_orders_final", 20000), ("fact_customer_activity_final", 5)],
                                   "table_name string, actual_rows long")
    got = {r.table_name: r for r in cf.reconcile_counts(actual).collect()}
    assert got["fact_orders_final"].matches and not got["ALL"].matches and got["ALL"].expected_rows == 60000


def test_warehouse_job_reruns_to_same_tables(spark, data_dir, scratch):
    root = str(data_dir / "sf0.001")
    first = loading.load_raw_sheets(spark, root, scratch)
    second = loading.load_raw_sheets(spark, root, scratch)
    assert sorted(map(tuple, first.collect())) == sorted(map(tuple, second.collect()))
    out1 = sorted(map(tuple, cf.conform_warehouse(spark, scratch, root).collect()))
    from shopsight.sources.warehouse import Warehouse
    wh = Warehouse(spark, scratch)
    keys1 = sorted(map(tuple, wh.read("dim_customer").collect()), key=str)
    out2 = sorted(map(tuple, cf.conform_warehouse(spark, scratch, root).collect()))
    assert out1 == out2
    assert keys1 == sorted(map(tuple, wh.read("dim_customer").collect()), key=str)
    assert wh.read("dim_date").count() >= 1826
    audit = {r[0]: r for r in out1}
    assert all(r[1] == r[2] + r[3] for r in audit.values())


def test_load_from_csv_and_json_sheets(spark, data_dir, scratch):
    from shopsight.plans.features import CSV_WRITE
    from shopsight.sources.sheets import LOAD_SHEETS, read_sheet
    root = str(data_dir / "sf0.001")
    want = sorted(map(tuple, loading.load_raw_sheets(spark, root, f"{scratch}/wh_parquet").collect()))
    for fmt in ("csv", "json"):
        raw = f"{scratch}/raw_{fmt}"
        for name in LOAD_SHEETS:
            writer = read_sheet(spark, root, name).write.mode("overwrite").format(fmt)
            writer = writer.options(**CSV_WRITE) if fmt == "csv" else writer.option("ignoreNullFields", "false")
            writer.save(f"{raw}/{name}.{fmt}")
        got = sorted(map(tuple, loading.load_raw_sheets(spark, raw, f"{scratch}/wh_{fmt}", fmt).collect()))
        assert got == want
        back = read_sheet(spark, raw, "crm_customers", fmt)
        assert back.exceptAll(read_sheet(spark, root, "crm_customers")).count() == 0
