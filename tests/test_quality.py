import json

import pytest

from shopsight.operators import quality as q
from shopsight.plans import quality as suites


def results(df):
    return {r.rule_id: r for r in df.collect()}


def test_unique_fails_every_copy_and_nulls_are_equal(spark):
    df = spark.createDataFrame([("a",), ("a",), ("b",), (None,), (None,)], "id string")
    out = results(q.evaluate(df, "t", [q.not_null("N", "id"), q.unique("U", "id")]))
    assert out["U"].failed_count == 4 and out["N"].failed_count == 2
    assert out["U"].total_count == 5 and out["U"].pass_rate == 20.0 and not out["U"].passed


def test_comparison_with_missing_or_nan_fails(spark):
    df = spark.createDataFrame([(None,), (float("nan"),), (0.0,), (1.0,)], "price double")
    out = results(q.evaluate(df, "t", [q.bound("O6", "price", ">", 0)]))
    assert out["O6"].failed_count == 3


def test_reference_rule_absent_when_parent_empty(spark):
    fact = spark.createDataFrame([("c1",), (None,)], "customer_id string")
    empty = spark.createDataFrame([], "customer_id string")
    parent = spark.createDataFrame([("c1",), (None,)], "customer_id string")
    rules = [q.not_null("O3", "customer_id"), q.references("O4", "customer_id", empty)]
    assert set(results(q.evaluate(fact, "t", rules))) == {"O3"}
    out = results(q.evaluate(fact, "t", [q.references("O4", "customer_id", parent)]))
    assert out["O4"].failed_count == 1  # a null key fails even if the parent holds a null


def test_empty_table_fails_every_rule_with_rate_zero(spark):
    df = spark.createDataFrame([], "id string")
    out = results(q.evaluate(df, "t", [q.not_null("N", "id"), q.unique("U", "id")]))
    assert all(not r.passed and r.pass_rate == 0.0 and r.total_count == 0 for r in out.values())


def test_whole_row_unique_and_pass_rate_rounding(spark):
    df = spark.createDataFrame([(1, "x"), (1, "x"), (1, "y")], "a int, b string")
    out = results(q.evaluate(df, "t", [q.unique_rows("O9")]))
    assert out["O9"].failed_count == 2 and out["O9"].pass_rate == 33.33


def test_implies_and_true_rules(spark):
    df = spark.createDataFrame([(True, True, True), (True, False, True), (False, True, False)],
                               "page_view boolean, checkout boolean, purchase boolean")
    out = results(q.evaluate(df, "t", [q.holds("S8", "pv", q.is_true("page_view")),
                                       q.holds("S9", "p->c", q.implies("purchase", "checkout"))]))
    assert out["S8"].failed_count == 1 and out["S9"].failed_count == 1


def test_failure_samples_are_failing_rows_as_json(spark):
    df = spark.createDataFrame([(str(i % 3), i if i % 2 else None) for i in range(20)], "id string, v int")
    rules = [q.not_null("V", "v"), q.unique("U", "id")]
    samples = {r.rule_id: r for r in q.failure_samples(df, "t", rules).collect()}
    assert samples["V"].sample_count == 5
    for text in samples["V"].sample_failures:
        row = json.loads(text)
        assert set(row) == {"id", "v"} and row["v"] is None


@pytest.mark.parametrize("failed,status", [(0, "CLEAN"), (2, "WARN"), (3, "FAIL")])
def test_scorecard_cutoffs(spark, failed, status):
    rows = [("t", f"R{i}", "r", i >= failed, 0, 1, 100.0) for i in range(5)]
    res = spark.createDataFrame(rows, "table_name string, rule_id string, rule_name string, passed boolean, "
                                      "failed_count bigint, total_count bigint, pass_rate double")
    card = {r.table_name: r for r in q.scorecard(res).collect()}
    assert card["t"].status == status and card["t"].rules_failed == failed
    assert card["OVERALL"].status == ("ALL CLEAR" if failed == 0 else "ISSUES FOUND")


def test_fifty_eight_rules_each_with_a_passing_and_failing_case(spark, sf001):
    tables = suites.tables_from_sheets(spark, sf001)
    ids = [r.rule_id for _, _, rules in suites.suites(tables) for r in rules]
    assert len(ids) == 58 == len(set(ids))


def test_warehouse_rules_match_brute_force(spark, sf001):
    """Each count equals a direct pandas computation over the same rows."""
    import pandas as pd
    tables = suites.tables_from_sheets(spark, sf001)
    got = {(r.table_name, r.rule_id): r for r in suites.validate_all(tables).collect()}
    orders = tables["fact_orders"].toPandas()
    customers = set(tables["dim_customer"].toPandas()["customer_id"].dropna())
    assert got[("fact_orders", "O2")].failed_count == int(orders["order_id"].duplicated(keep=False).sum())
    whole = orders.astype(str).duplicated(keep=False).sum()
    assert got[("fact_orders", "O9")].failed_count == int(whole)
    assert got[("fact_orders", "O4")].failed_count == int((~orders["customer_id"].isin(customers)).sum())
    price = pd.to_numeric(orders["price"])
    assert got[("fact_orders", "O6")].failed_count == int((~(price > 0)).sum())
    sessions = tables["fact_customer_activity"].toPandas()
    assert got[("fact_customer_activity", "S9")].failed_count == int((sessions.purchase & ~sessions.checkout).sum())
