import datetime as dt

import pandas as pd

from helpers import same_rows
from shopsight.plans import features as ft

AS_OF = dt.date(2020, 1, 1)
CUST = "customer_id string, name string, city string, signup_date string, segment string"
ORD = "order_id string, customer_id string, product_id string, order_date date, quantity long, price decimal(18,4)"
TCK = ("ticket_id string, customer_id string, issue_type string, created_at timestamp_ntz, "
       "resolution_hours decimal(18,4), resolution_status string, satisfaction_score decimal(18,4), "
       "agent_id string, channel string")
SES = ("session_id string, customer_id string, activity_timestamp timestamp_ntz, session_duration_sec long, "
       "device_type string, page_view int, add_to_cart int, checkout int, purchase int")


def test_edge_customers(spark):
    from decimal import Decimal
    customers = spark.createDataFrame([
        ("c0", "No Data", "X", None, "Basic"),
        ("c1", "Unrated", "X", None, "Standard"),
        ("c2", "Twice", "Y", None, "Premium"), ("c2", "Twice", "Y", None, "Premium"),
        ("c3", "Old", "Y", None, None), (None, "Nobody", "Z", None, None)], CUST)
    orders = spark.createDataFrame([
        ("o1", "c2", "p", dt.date(2019, 1, 2), 1, Decimal("10.5")),
        ("o2", "c2", "p", dt.date(2019, 6, 1), 1, None),
        ("o3", "c3", "p", AS_OF - dt.timedelta(days=365), 1, Decimal("1")),
        ("o4", None, "p", dt.date(2019, 1, 1), 1, Decimal("5"))], ORD)
    tickets = spark.createDataFrame([("t1", "c1", "x", None, None, "Resolved", None, "a", "Chat")], TCK)
    sessions = spark.createDataFrame([("s1", "c3", None, 1, "Mobile", 1, None, 0, 2)], SES)
    got = {r.customer_id: r for r in ft.customer_features(customers, orders, tickets, sessions, AS_OF).collect()}
    assert len(got) == 5
    c0 = got["c0"]
    assert (c0.total_orders, c0.total_spent, c0.days_since_last_order, c0.avg_satisfaction) == (0, 0.0, 0, 0.0)
    assert c0.last_order_date is None
    assert got["c1"].avg_satisfaction == 3.0 and got["c1"].resolved_tickets == 1
    c2 = got["c2"]
    assert (c2.total_orders, c2.total_spent, c2.avg_order_value) == (4, 21.0, 10.5)
    assert got["c3"].days_since_last_order == 365
    assert (got["c3"].online_purchases, got["c3"].cart_additions, got["c3"].checkouts) == (1, 1, 0)
    assert got[None].total_orders == 0


def test_features_match_pandas_brute_force(spark, sf001):
    got = [tuple(r) for r in ft.features_from_sheets(spark, sf001, AS_OF).collect()]
    c = pd.read_parquet(f"{sf001}/crm_customers.parquet")
    o = pd.read_parquet(f"{sf001}/shop_orders.parquet")
    t = pd.read_parquet(f"{sf001}/support_tickets.parquet")
    s = pd.read_parquet(f"{sf001}/web_sessions.parquet")
    key = ["customer_id", "name", "city", "segment"]
    m = c[key].merge(o[o.customer_id.notna()], on="customer_id", how="left")
    m["price"] = m["price"].astype(float)
    m["od"] = pd.to_datetime(m["order_date"])
    g = m.groupby(key, dropna=False).agg(total_orders=("order_id", "count"), total_spent=("price", "sum"),
                                         avg_order_value=("price", "mean"), last=("od", "max")).reset_index()
    tt = t[t.customer_id.notna()].copy()
    tt["sat"], tt["hrs"] = tt.satisfaction_score.astype(float), tt.resolution_hours.astype(float)
    tg = tt.groupby("customer_id").agg(
        ticket_count=("ticket_id", "count"), avg_satisfaction=("sat", "mean"), avg_resolution_hours=("hrs", "mean"),
        resolved=("resolution_status", lambda x: (x == "Resolved").sum()),
        escalated=("resolution_status", lambda x: (x == "Escalated").sum())).reset_index()
    tg["avg_satisfaction"] = tg["avg_satisfaction"].fillna(3.0)
    tg["avg_resolution_hours"] = tg["avg_resolution_hours"].fillna(0.0)
    ss = s[s.customer_id.notna()].copy()
    for f in ["purchase", "add_to_cart", "checkout"]:
        ss[f] = ss[f].fillna(1) != 0
    sg = ss.groupby("customer_id").agg(total_sessions=("session_id", "count"), p=("purchase", "sum"),
                                       a=("add_to_cart", "sum"), k=("checkout", "sum")).reset_index()
    full = g.merge(tg, on="customer_id", how="left").merge(sg, on="customer_id", how="left")
    want = []
    for r in full.itertuples(index=False):
        last = None if pd.isna(r.last) else r.last.date()
        days = 0 if last is None else (AS_OF - last).days

        def n(v, d=0):
            return d if pd.isna(v) else v
        want.append((r.customer_id, r.name, r.city, r.segment, int(r.total_orders), float(r.total_spent),
                     float(n(r.avg_order_value, 0.0)), last, int(days), int(n(r.ticket_count)),
                     float(n(r.avg_satisfaction)), float(n(r.avg_resolution_hours)), int(n(r.resolved)),
                     int(n(r.escalated)), int(n(r.total_sessions)), int(n(r.p)), int(n(r.a)), int(n(r.k))))
    clean = [tuple(None if (isinstance(v, float) and pd.isna(v)) else v for v in w) for w in want]
    assert same_rows(got, clean, tol=1e-6)


def test_csv_round_trip(spark, sf001, scratch):
    df = ft.features_from_sheets(spark, sf001, AS_OF)
    back = ft.build_customer_features(spark, sf001, scratch, AS_OF)
    assert same_rows([tuple(r) for r in back.collect()], [tuple(r) for r in df.collect()])
    again = ft.build_customer_features(spark, sf001, scratch, AS_OF)
    assert again.count() == df.count()
