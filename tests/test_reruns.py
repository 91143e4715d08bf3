"""Loads, reloads and further batches over one stored warehouse."""

from pyspark.sql import functions as F

from shopsight.plans.conforming import conform_warehouse
from shopsight.plans.loading import append_keyed, load_raw_sheets
from shopsight.schemas import CUSTOMERS, SHEETS
from shopsight.sources.sheets import CSV_WRITE, LOAD_SHEETS, read_sheet
from shopsight.sources.warehouse import Warehouse

KEYS = {"dim_customer": "customer_key", "dim_product": "product_key", "dim_device": "device_key",
        "dim_support_agent": "agent_key"}


def rows(wh, table):
    return sorted(map(str, wh.read(table).collect()))


def test_keys_stay_over_reloads_and_further_batches(spark, data_dir, scratch):
    root, other = str(data_dir / "sf0.001"), f"{scratch}/other"
    for name in LOAD_SHEETS:  # other sheets: those of the first load without every second row
        sheet = read_sheet(spark, root, name)
        sheet.where(F.pmod(F.xxhash64(*sheet.columns), 2) == 0).write.parquet(f"{other}/{name}.parquet")
    wh = Warehouse(spark, f"{scratch}/wh")
    load_raw_sheets(spark, root, wh.root)
    conform_warehouse(spark, wh.root, root)
    before = {t: set(rows(wh, t)) for t in KEYS}
    orders = wh.read("fact_orders").count()
    load_raw_sheets(spark, root, wh.root)
    assert {t: set(rows(wh, t)) for t in KEYS} == before and wh.read("fact_orders").count() == orders
    load_raw_sheets(spark, other, wh.root)
    conform_warehouse(spark, wh.root, root)
    for table, key in KEYS.items():
        assert before[table] <= set(rows(wh, table))
        assert wh.read(table).groupBy(key).count().where("count > 1").isEmpty()
    assert wh.read("fact_orders").count() > orders


def test_a_freed_key_is_never_given_again(spark, scratch):
    wh = Warehouse(spark, scratch)

    def load(ids, batch):
        rows = spark.createDataFrame([(i, None, None, None, None) for i in ids], CUSTOMERS)
        append_keyed(wh, rows, "dim_customer", "customer_key", batch)
        return {r.customer_id: r.customer_key for r in wh.read("dim_customer").collect()}
    first = load("ab", "1") | load("cd", "2")
    assert sorted(first.values()) == [1, 2, 3, 4]
    rerun = load("c", "2")  # without "d", whose key is free now
    assert rerun == {k: v for k, v in first.items() if k != "d"}
    later = load("e", "3")
    assert later["e"] == 5 and rerun.items() <= later.items()
    wh.remove("dim_customer", "3")
    assert load("f", "4")["f"] == 6


def test_csv_sheets_come_back_exactly(spark, scratch):
    # Made-up customers with text that CSV files easily lose.
    texts = ["", None, " pad ", 'say "hi"', "two\nlines", "a,b", "\\", '"', "null"]
    made = spark.createDataFrame([(f"CUST-{k}", t, t, None, "") for k, t in enumerate(texts)], CUSTOMERS)
    made.write.options(**CSV_WRITE).csv(f"{scratch}/crm_customers.csv")
    back = read_sheet(spark, scratch, "crm_customers", "csv")
    assert sorted(map(str, back.collect())) == sorted(map(str, made.collect())) and back.schema == SHEETS["crm_customers"]
