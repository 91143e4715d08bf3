import datetime as dt

from pyspark.sql import functions as F

from helpers import same_rows
from shopsight.operators.quality import evaluate
from shopsight.plans import features as ft
from shopsight.plans.quality import order_rules
from shopsight.sources.sheets import Sheets, sheet_files
from shopsight.sources.warehouse import Warehouse
from shopsight.streaming.incremental import IncrementalFeatures
from shopsight.streaming.orders import ingest_orders
from shopsight.streaming.sessions import FUNNEL_TABLE, daily_funnel, stream_session_funnel


def test_order_stream_equals_batch_rules_and_restarts(spark, data_dir, scratch):
    s = Sheets(spark, str(data_dir / "sf0.001"))
    orders = s.shop_orders
    src = f"{scratch}/in"
    orders.limit(1000).coalesce(1).write.parquet(f"{src}/shop_orders-1.parquet")
    wh, ck = f"{scratch}/wh", f"{scratch}/ck"
    ingest_orders(spark, sheet_files(src, "shop_orders"), wh, ck, s.crm_customers, s.catalog_products)
    orders.exceptAll(orders.limit(1000)).coalesce(1).write.parquet(f"{src}/shop_orders-2.parquet")
    orders.limit(50).coalesce(1).write.parquet(f"{src}/shop_orders-3.parquet")
    got = ingest_orders(spark, sheet_files(src, "shop_orders"), wh, ck, s.crm_customers, s.catalog_products)
    arrived = orders.unionByName(orders.limit(50))
    want = evaluate(arrived, "fact_orders", order_rules(s.crm_customers, s.catalog_products))
    assert same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()])


def test_small_files_share_a_batch(spark, data_dir, scratch):
    s = Sheets(spark, str(data_dir / "sf0.001"))
    s.shop_orders.repartition(5).write.parquet(f"{scratch}/in/shop_orders.parquet")
    s.web_sessions.repartition(5).write.parquet(f"{scratch}/in/web_sessions.parquet")
    ingest_orders(spark, sheet_files(f"{scratch}/in", "shop_orders"), f"{scratch}/wh", f"{scratch}/ck1", s.crm_customers, s.catalog_products)
    stream_session_funnel(spark, sheet_files(f"{scratch}/in", "web_sessions"), f"{scratch}/wh", f"{scratch}/ck2")
    wh = Warehouse(spark, f"{scratch}/wh")
    assert wh.batches("fact_orders") == ["stream-00000000"] and wh._version(FUNNEL_TABLE)[0] == 1


def test_session_funnel_counts_late_sessions(spark, data_dir, scratch):
    sessions = Sheets(spark, str(data_dir / "sf0.001")).web_sessions
    src = f"{scratch}/in"
    recent = sessions.filter(F.year("activity_timestamp") >= 2018)
    recent.coalesce(1).write.parquet(f"{src}/web_sessions-1.parquet")
    wh, ck = f"{scratch}/wh", f"{scratch}/ck"
    stream_session_funnel(spark, sheet_files(src, "web_sessions"), wh, ck)
    late = sessions.filter(~(F.year("activity_timestamp") >= 2018) | F.col("activity_timestamp").isNull())
    late.coalesce(1).write.parquet(f"{src}/web_sessions-2.parquet")
    got = stream_session_funnel(spark, sheet_files(src, "web_sessions"), wh, ck)
    want = daily_funnel(sessions)
    assert same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()])


def test_incremental_features_independent_of_batches(spark, data_dir, scratch):
    s = Sheets(spark, str(data_dir / "sf0.001"))
    as_of = dt.date(2020, 1, 1)
    inc = IncrementalFeatures(spark, scratch, s.crm_customers, as_of, buckets=8)
    o, t, w = s.shop_orders, s.support_tickets, s.web_sessions
    def part(df):
        return F.pmod(F.xxhash64(*df.columns), F.lit(3))
    for batch, i in enumerate((2, 0, 1)):
        for _ in range(2):  # a batch that runs again counts once
            inc.apply(batch, orders=o.filter(part(o) == i), tickets=t.filter(part(t) == i),
                      sessions=w.filter(part(w) == i))
    want = ft.customer_features(s.crm_customers, o, t, w, as_of)
    assert same_rows([tuple(r) for r in inc.features().collect()], [tuple(r) for r in want.collect()], tol=1e-9)


def test_feature_batch_stopped_between_its_tables_counts_once(spark, data_dir, scratch):
    s = Sheets(spark, str(data_dir / "sf0.001"))
    inc = IncrementalFeatures(spark, scratch, s.crm_customers, buckets=4)
    inc.apply(0, orders=s.shop_orders)
    inc.apply(1, orders=s.shop_orders.limit(0), tickets=s.support_tickets)
    inc._merge_state("sessions", ft.activity_features(s.web_sessions.where("customer_id IS NOT NULL")), 2)
    inc.apply(2, tickets=s.support_tickets.limit(0), sessions=s.web_sessions)
    want = ft.customer_features(s.crm_customers, s.shop_orders, s.support_tickets, s.web_sessions)
    assert same_rows([tuple(r) for r in inc.features().collect()], [tuple(r) for r in want.collect()], tol=1e-9)


def test_any_bucket_count_keeps_all_customers_and_small_batches_write_little(spark, data_dir, scratch):
    s = Sheets(spark, str(data_dir / "sf0.001"))
    first, rest = s.shop_orders.where("order_date < '2019-06-01'"), s.shop_orders.where(
        "order_date >= '2019-06-01' or order_date is null")
    IncrementalFeatures(spark, scratch, s.crm_customers, buckets=4).apply(0, orders=first)
    customer = rest.where("customer_id is not null").first().customer_id
    for batch, (buckets, part) in enumerate([(6, rest.where(F.col("customer_id") == customer)),
                                             (64, rest.where(~F.col("customer_id").eqNullSafe(customer)))], 1):
        inc = IncrementalFeatures(spark, scratch, s.crm_customers, buckets=buckets, merge_every=3)
        before = {t: inc.wh._version(t)[1] for t in inc.wh.tables()}
        inc.apply(batch, orders=part)
        if batch == 1:  # one customer changed: nothing else is written
            for table, folders in before.items():
                after = inc.wh._version(table)[1]
                assert folders.items() <= after.items() and set(after) - set(folders) == {"change-1"}
                assert inc.wh.read_batch(table, "change-1").select("customer_id").distinct().count() == 1
    want = ft.customer_features(s.crm_customers, s.shop_orders, s.support_tickets.limit(0), s.web_sessions.limit(0))
    assert same_rows([tuple(r) for r in inc.features().collect()], [tuple(r) for r in want.collect()], tol=1e-9)
