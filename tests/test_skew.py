from pyspark.sql import functions as F

from shopsight.plans.conforming import resolve_activity, resolve_orders
from shopsight.schemas import ORDERS, SESSIONS

SETTINGS = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k", "spark.sql.shuffle.partitions": "16",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5"}  # equal rows compress to little


def test_join_splits_a_customer_with_a_third_of_the_orders(spark):
    n = 60_000  # made-up orders
    customer = F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(F.concat(F.lit("c"), F.col("id") % 2000))
    values = {"order_id": F.col("id").cast("string"), "customer_id": customer, "product_id": F.concat(F.lit("p"), F.col("id") % 500)}
    orders = spark.range(n, numPartitions=16).select(
        *[values.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in ORDERS.fields])
    customers = orders.select("customer_id").distinct().withColumn("customer_key", F.xxhash64("customer_id"))
    products = orders.select("product_id").distinct().withColumn("product_key", F.xxhash64("product_id"))
    before = {k: spark.conf.get(k, None) for k in SETTINGS}
    try:
        for k, v in SETTINGS.items():
            spark.conf.set(k, v)
        resolved = resolve_orders(orders, customers, products)
        rows = resolved.collect()
        plan = resolved._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
    assert "skew=true" in plan
    assert len(rows) == n and all(r["customer_key"] is not None and r["product_key"] is not None for r in rows)


def test_few_device_types_do_not_gather_the_sessions(spark):
    sessions = spark.range(1000).select(*[  # made-up sessions
        (F.concat(F.lit("device"), F.col("id") % 3) if f.name == "device_type" else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in SESSIONS.fields])
    customers = spark.createDataFrame([("c1", 1)], "customer_id string, customer_key long")
    devices = spark.createDataFrame([("device0", 1), ("device0", 4), ("device1", 2), (None, 3)], "device_type string, device_key long")
    before = {k: spark.conf.get(k, None) for k in SETTINGS}
    try:
        for k, v in SETTINGS.items():
            spark.conf.set(k, v)
        resolved = resolve_activity(sessions, customers, devices)
        keys = resolved.groupBy("device_key").count().collect()
        plan = resolved._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
    assert {tuple(r) for r in keys} == {(4, 334), (2, 333), (None, 333)}
    assert "BroadcastHashJoin [device_type" in plan
