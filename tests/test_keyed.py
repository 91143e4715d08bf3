import random

from shopsight.sources.keyed import KeyedTable
from shopsight.sources.warehouse import Warehouse

SCHEMA = "k string, v int"


def held(table):
    return sorted(map(tuple, table.read().collect()), key=str)


def test_upserts_equal_a_dictionary(spark, scratch):
    rng = random.Random(1)
    wh, want = Warehouse(spark, scratch), {}
    for change in range(9):
        table = KeyedTable(wh, "t", "k", buckets=rng.randint(1, 9), merge_every=3)
        rows = {rng.choice(["a", "b", "c", "d", None, ""]): [change] * rng.randint(1, 2) for _ in range(2)}
        for _ in range(1 + change % 2):  # a change that runs again counts once
            table.upsert(spark.createDataFrame([(k, v) for k, vs in rows.items() for v in vs], SCHEMA), change)
        want |= rows
        assert held(table) == sorted(((k, v) for k, vs in want.items() for v in vs), key=str)
        assert len(table._log()) < 3
    assert sorted(map(str, wh.read("t").collect())) == sorted(map(str, table.read().collect()))
    keys = spark.createDataFrame([("a",), (None,), ("none",)], "k string")
    assert {r.k for r in table.read_keys(keys).collect()} == {"a", None} & set(want)
    assert spark.sql(wh.sql("t")).count() == table.read().count()


def test_change_touches_only_its_keys_files(spark, scratch):
    table = KeyedTable(Warehouse(spark, scratch), "t", "k", buckets=8)
    table.replace(spark.createDataFrame([(str(k), k) for k in range(100)], SCHEMA))
    before = table.warehouse._version("t")[1]
    table.upsert(spark.createDataFrame([("7", -7)], SCHEMA))
    after = table.warehouse._version("t")[1]
    assert before.items() <= after.items() and len(after) == len(before) + 1
    table.merge()
    merged = table.warehouse._version("t")[1]
    assert sum(merged[b] != before[b] for b in before) == 1 and merged.keys() == before.keys()
    assert dict(held(table))["7"] == -7 and len(held(table)) == 100


def test_empty_and_plain_tables_become_keyed(spark, scratch):
    wh = Warehouse(spark, scratch)
    table = KeyedTable(wh, "t", "k")
    table.upsert(spark.createDataFrame([], SCHEMA))
    assert held(table) == []
    table.upsert(spark.createDataFrame([("a", 1)], SCHEMA))
    wh.replace(spark.createDataFrame([("a", 1), ("b", 2)], SCHEMA), "plain")
    plain = KeyedTable(wh, "plain", "k")
    plain.upsert(spark.createDataFrame([("b", 3)], SCHEMA))
    assert held(table) == [("a", 1)] and held(plain) == [("a", 1), ("b", 3)]


def test_new_table_is_written_once(spark, scratch):
    table = KeyedTable(Warehouse(spark, scratch), "t", "k", merge_every=2)
    table.upsert(spark.createDataFrame([], SCHEMA), 0)
    table.upsert(spark.createDataFrame([], SCHEMA), 1)
    assert held(table) == [] and table.warehouse.sql("t")
    other = KeyedTable(Warehouse(spark, scratch), "u", "k")
    other.upsert(spark.createDataFrame([("a", 1), (None, 2)], SCHEMA), 0)
    assert list(other.warehouse._version("u")[1]) == ["change-0"]
    other.upsert(spark.createDataFrame([("a", 3)], SCHEMA), 0)  # runs again
    assert held(other) == [("a", 3)]
