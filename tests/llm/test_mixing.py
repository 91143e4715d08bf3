from pyspark.sql import functions as F

from shopsight.llm import mixing

ROWS = "doc_id long, text string, source string, size string"


def mixed(spark, rows):
    sized, plan = mixing.mix_plan(spark.createDataFrame(rows, ROWS))
    return mixing.with_repeats(sized, plan).withColumn("taken", F.col("size") * F.col("copies")).collect()


def test_targets_follow_weights_up_to_three_times_the_source(spark):
    # 900 + 90 + 10 words; weights 1, 2, 3. c may give 30, b 270; a takes the other 700.
    rows = [(k, "w " * 9, "a", None) for k in range(100)] + [(200 + k, "w " * 9, "b", None) for k in range(10)]
    rows += [(300 + k, "w", "c", None) for k in range(10)]
    got = mixed(spark, rows)
    target = {r["source"]: r["target"] for r in got}
    assert target == {"a": 700.0, "b": 270.0, "c": 30.0}
    taken = {s: sum(r["taken"] for r in got if r["source"] == s) for s in target}
    assert taken["b"] == 270 and taken["c"] == 30 and abs(taken["a"] - 700) <= 9
    assert sorted(map(str, got)) == sorted(map(str, mixed(spark, rows[::-1])))


def test_null_source_null_text_and_repeated_rows(spark):
    rows = [(1, None, None, "x"), (2, "a b c", None, "x"), (2, "a b c", None, "x"), (None, "", "s", None), (4, "d e", "s", None)]
    got = mixed(spark, rows)
    assert len(got) == 5 and sum(r["size"] for r in got) == 6
    assert {r["source"]: r["source_size"] for r in got} == {None: 4, "s": 2}
    assert all(0 <= r["taken"] <= 3 * r["size"] for r in got)


def test_empty_table_and_columns_of_mixed_rows(spark):
    empty = spark.createDataFrame([], ROWS)
    assert mixing.mix_sources(empty).collect() == [] and mixing.mix_sources(empty).columns == empty.columns
    rows = spark.createDataFrame([(1, "a b", "s", "x"), (2, "c d", "t", "y")], ROWS)
    out = mixing.mix_sources(rows)
    assert out.columns == rows.columns and {r["doc_id"] for r in out.collect()} <= {1, 2}
