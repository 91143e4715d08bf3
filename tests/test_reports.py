import duckdb
import pytest

from helpers import same_rows
from shopsight.plans import reports

SHEETS = ["crm_customers", "catalog_products", "shop_orders", "ad_campaigns", "support_tickets", "web_sessions"]

CASES = [
    (reports.run_revenue_by_category, reports.REVENUE_BY_CATEGORY_SQL),
    (reports.run_revenue_by_city, reports.REVENUE_BY_CITY_SQL),
    (reports.run_marketing_roas, reports.MARKETING_ROAS_SQL),
    (reports.run_support_summary, reports.SUPPORT_SUMMARY_SQL),
    (reports.run_agent_performance, reports.AGENT_PERFORMANCE_SQL),
    (reports.run_campaign_funnel_by_source, reports.CAMPAIGN_FUNNEL_SQL),
    (reports.run_segment_revenue_by_category, reports.SEGMENT_REVENUE_BY_CATEGORY_SQL),
]


def duck(root, sql):
    con = duckdb.connect()
    for name in SHEETS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_report_matches_sql(spark, data_dir, fn, sql, scale):
    root = str(data_dir / scale)
    got = [tuple(r) for r in fn(spark, root).collect()]
    assert same_rows(got, duck(root, sql))


def test_sorted_with_null_first(spark, data_dir):
    got = reports.run_marketing_roas(spark, str(data_dir / "sf0.01")).collect()
    nulls = [r.roas is None for r in got]
    assert nulls == sorted(nulls, reverse=True)
    vals = [r.roas for r in got if r.roas is not None]
    assert vals == sorted(vals, reverse=True)


def test_revenue_by_month_covers_calendar(spark, sf001):
    got = reports.run_revenue_by_month(spark, sf001).collect()
    want = duck(sf001, """SELECT CAST(year(order_date) AS INT), CAST(month(order_date) AS INT),
        CAST(SUM(price) AS DOUBLE), COUNT(*), COUNT(DISTINCT customer_id)
        FROM shop_orders WHERE order_date IS NOT NULL GROUP BY 1, 2""")
    by_month = {(r.year, r.month): (r.revenue, r.orders, r.customers) for r in got}
    for y, m, rev, n, c in want:
        assert same_rows([by_month[(y, m)]], [(rev, n, c)])
    assert {(y, m) for y in range(2015, 2020) for m in range(1, 13)} <= set(by_month)


def test_approx_distinct_within_bounds(spark, sf001):
    got = {r.city: r.customers_estimate for r in reports.run_approx_customers_by_city(spark, sf001).collect()}
    exact = dict((c, n) for c, n in duck(sf001, """SELECT c.city, COUNT(DISTINCT c.customer_id)
        FROM shop_orders o JOIN crm_customers c ON o.customer_id = c.customer_id GROUP BY c.city"""))
    assert set(got) == set(exact)
    for city, n in exact.items():
        assert got[city] == n if n < 100 else abs(got[city] - n) <= 0.05 * n


def test_quantiles_within_rank_error(spark, sf001):
    got = {r.category: r for r in reports.run_order_value_quantiles(spark, sf001).collect()}
    prices = {}
    for cat, p in duck(sf001, """SELECT p.category, CAST(o.price AS DOUBLE) FROM shop_orders o
            JOIN catalog_products p ON o.product_id = p.product_id WHERE o.price IS NOT NULL"""):
        prices.setdefault(cat, []).append(p)
    for cat, values in prices.items():
        values.sort()
        n = len(values)
        assert got[cat].orders == n
        for q, v in ((0.5, got[cat].p50), (0.9, got[cat].p90), (0.99, got[cat].p99)):
            assert v in values
            lo, hi = values.index(v), n - values[::-1].index(v)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n
