"""The rule engine against a direct pandas count on random small tables
with nulls and repeated values."""

import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from shopsight.operators import quality as q

IDS = st.sampled_from(["a", "b", "c", None])
NUMS = st.one_of(st.none(), st.integers(min_value=-2, max_value=3))
ROWS = st.lists(st.tuples(IDS, NUMS, NUMS), min_size=0, max_size=25)
PARENT = st.lists(IDS, min_size=0, max_size=4)


def brute(rows, parent):
    df = pd.DataFrame(rows, columns=["id", "x", "y"])
    parent_ids = {p for p in parent if p is not None}
    out = {
        "N": int(df["id"].isna().sum()),
        "U": int(df["id"].fillna("<null>").duplicated(keep=False).sum()),
        "W": int(df.astype(str).duplicated(keep=False).sum()),
        "B": int(sum(1 for v in df["x"] if v is None or pd.isna(v) or not v > 0)),
        "C": int(sum(1 for a, b in zip(df["x"], df["y"]) if pd.isna(a) or pd.isna(b) or not a <= b)),
    }
    if parent_ids or parent:
        out["R"] = int(sum(1 for v in df["id"] if v is None or v not in parent_ids))
    return out


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ROWS, parent=PARENT)
def test_counts_match_brute_force(spark, rows, parent):
    df = spark.createDataFrame(rows, "id string, x int, y int")
    par = spark.createDataFrame([(p,) for p in parent], "id string")
    rules = [q.not_null("N", "id"), q.unique("U", "id"), q.unique_rows("W"), q.bound("B", "x", ">", 0),
             q.compare("C", "x", "<=", "y"), q.references("R", "id", par)]
    got = {r.rule_id: r for r in q.evaluate(df, "t", rules).collect()}
    want = brute(rows, parent)
    assert {k: got[k].failed_count for k in got} == want
    for r in got.values():
        assert r.total_count == len(rows)
        assert r.passed == (len(rows) > 0 and r.failed_count == 0)
    samples = {s.rule_id: s for s in q.failure_samples(df, "t", rules).collect()}
    for rid, n in want.items():
        if n:
            assert samples[rid].sample_count == min(5, n)
        else:
            assert rid not in samples
