from pyspark.sql import functions as F

from shopsight.operators import keys as key_operators
from shopsight.operators.keys import assign_keys, key_lookup, resolve_key
from shopsight.operators.merge import insert_missing, latest_per_key


def test_keys_distinct_dense_and_stable_under_repartition(spark):
    data = [(f"id{i % 37}", i % 5) for i in range(500)] + [("hot", 1)] * 300 + [(None, None)] * 3
    df = spark.createDataFrame(data, "id string, v int")
    a = {(r.id, r.v, r.k) for r in assign_keys(df, "k").collect()}
    b = {(r.id, r.v, r.k) for r in assign_keys(df.repartition(7), "k").collect()}
    keys = sorted(k for _, _, k in a)
    assert keys == list(range(1, len(data) + 1))
    assert a == b


def test_appended_rows_get_greater_keys(spark):
    df = spark.createDataFrame([("a",), ("b",)], "id string")
    more = assign_keys(spark.createDataFrame([("c",), ("a",)], "id string"), "k", start_after=2)
    assert sorted(r.k for r in more.collect()) == [3, 4]


def test_lookup_takes_greatest_key_and_null_never_matches(spark):
    dim = spark.createDataFrame([("c1", 1), ("c1", 7), (None, 9)], "customer_id string, customer_key long")
    fact = spark.createDataFrame([("c1",), (None,), ("zz",)], "customer_id string")
    got = {r.customer_id: r.customer_key for r in resolve_key(fact, dim, "customer_id", "customer_key").collect()}
    assert got == {"c1": 7, None: None, "zz": None}
    assert key_lookup(dim, "customer_id", "customer_key").count() == 1


def test_insert_missing_keeps_old_and_is_idempotent(spark):
    old = spark.createDataFrame([("a", 1), ("b", 2)], "id string, v int")
    new = spark.createDataFrame([("a", 9), ("c", 3), ("c", 4), (None, 5)], "id string, v int")
    once = insert_missing(old, new, ["id"])
    twice = insert_missing(once, new, ["id"])
    assert sorted(map(tuple, once.collect())) == [("a", 1), ("b", 2), ("c", 3), ("c", 4)]
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))


def test_latest_per_key(spark):
    df = spark.createDataFrame([("s", 1, "x"), ("s", 3, "y"), ("t", 2, "z")], "k string, ts int, v string")
    got = sorted(map(tuple, latest_per_key(df, "k", [F.col("ts")]).collect()))
    assert got == [("s", 3, "y"), ("t", 2, "z")]


def test_lookup_of_many_rows_is_not_sent_to_every_executor(spark, monkeypatch):
    dim = spark.range(100).select(F.concat(F.lit("c"), "id").alias("customer_id"), F.col("id").alias("customer_key"))
    for most, sent in ((100, True), (99, False)):
        monkeypatch.setattr(key_operators, "BROADCAST_ROWS", most)
        joined = dim.select("customer_id").join(key_operators.stored_lookup(dim, "customer_id", "customer_key"), "customer_id", "left")
        assert joined.count() == 100
        assert sent or "BroadcastHashJoin" not in joined._jdf.queryExecution().executedPlan().toString()
