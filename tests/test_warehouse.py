import pytest
from pyspark.sql import functions as F

from shopsight.sources.warehouse import Warehouse, list_dirs


def test_append_rerun_writes_batch_once(spark, scratch):
    wh = Warehouse(spark, scratch)
    df = spark.createDataFrame([(1,), (2,)], "x int")
    assert wh.append(df, "t", "b1") == 2
    assert wh.append(df, "t", "b1") == 2
    assert wh.append(df, "t", "b2") == 2
    assert wh.read("t").count() == 4
    assert wh.append(df.limit(0), "t", "b3") == 0


def test_replace_may_read_the_table_it_replaces(spark, scratch):
    wh = Warehouse(spark, scratch)
    wh.replace(spark.createDataFrame([(1,), (2,)], "x int"), "t")
    assert wh.replace(wh.read("t").withColumn("x", F.col("x") * 10), "t") == 2
    assert sorted(r.x for r in wh.read("t").collect()) == [10, 20]
    assert wh.tables() == ["t"]


def test_insert_missing_rerun_changes_nothing(spark, scratch):
    wh = Warehouse(spark, scratch)
    wh.append(spark.createDataFrame([("a", 1)], "k string, v int"), "t", "base")
    new = spark.createDataFrame([("a", 2), ("b", 3)], "k string, v int")
    wh.insert_missing(new, "t", ["k"], "extra")
    wh.insert_missing(new, "t", ["k"], "extra")
    assert sorted(map(tuple, wh.read("t").collect())) == [("a", 1), ("b", 3)]


def test_reload_keeps_the_table_schema(spark, scratch):
    wh = Warehouse(spark, scratch)
    wh.replace(spark.createDataFrame([(1, "a")], "x long, y string"), "t")
    wh.reload(spark.createDataFrame([("b", 2)], "y string, x int"), "t")
    back = wh.read("t")
    assert back.schema.simpleString() == "struct<x:bigint,y:string>" and [tuple(r) for r in back.collect()] == [(2, "b")]


def test_failed_write_leaves_the_old_table(spark, scratch):
    wh = Warehouse(spark, scratch)
    wh.replace(spark.createDataFrame([(1,), (2,)], "x int"), "t")
    broken = wh.read("t").select(F.when(F.col("x") == 2, F.raise_error(F.lit("stop")).cast("int")).otherwise(F.col("x")).alias("x"))
    for write in (lambda: wh.replace(broken, "t"), lambda: wh.append(broken, "t", "b")):
        with pytest.raises(Exception, match="stop"):
            write()
        assert sorted(r.x for r in wh.read("t").collect()) == [1, 2]


def test_empty_rerun_empties_its_batch_and_any_name_works(spark, scratch):
    wh = Warehouse(spark, scratch)
    df = spark.createDataFrame([(1,), (2,)], "x int")
    for name in ("2024-01-01", "17", "a b/c=d"):
        wh.append(df, "t", name)
    assert wh.read("t").count() == 6 and wh.read_except("t", "17").count() == 4
    assert wh.append(df.limit(0), "t", "2024-01-01") == 0 and wh.read("t").count() == 4


def test_small_batches_are_packed_and_stay_separate(spark, scratch):
    wh = Warehouse(spark, scratch, many=6)
    for k in range(17):
        wh.append(spark.createDataFrame([(k,), (k,)], "x int"), "t", f"b'{k}")
    wh.append(spark.createDataFrame([(-3,)], "x int"), "t", "b'3")
    assert wh.remove("t", "b'4") == 2 and wh.remove("t", "b'4") == 0 and wh.remove("t", "unknown") == 0
    want = sorted([-3, *(k for k in range(17) if k not in (3, 4) for _ in range(2))])
    assert sorted(r.x for r in wh.read("t").collect()) == sorted(r.x for r in spark.sql(wh.sql("t")).collect()) == want
    assert len(set(wh._version("t")[1].values())) <= 6
    assert [r.x for r in wh.read_batch("t", "b'5").collect()] == [5, 5]
    assert wh.read_except("t", "b'5").count() == len(want) - 2


def test_expiry_deletes_only_own_replaced_folders(spark, scratch):
    earlier = Warehouse(spark, scratch)
    earlier.replace(spark.createDataFrame([(0,)], "x int"), "t")
    wh = Warehouse(spark, scratch)
    for k in (1, 2, 3):
        reader = wh.read("t")
        wh.replace(spark.createDataFrame([(k,)], "x int"), "t")
    assert wh.expire() == 0 and reader.count() == 1  # readers in progress finish
    assert wh.expire(seconds=0) == 2 and wh.expire(seconds=0) == 0
    assert [r.x for r in wh.read("t").collect()] == [3]
    assert len([d for d in list_dirs(spark, f"{scratch}/t") if d.startswith("data-")]) == 2
