import datetime as dt

from pyspark.sql import functions as F

from shopsight.functions import columns as C


def test_binary_half_even_rounding(spark):
    df = spark.createDataFrame([(0.125,), (1.015,), (2.675,), (None,)], "x double")
    got = [r[0] for r in df.select(C.round_binary_half_even("x", 2)).collect()]
    assert got == [0.12, 1.01, 2.68, None]


def test_flags_zero_false_other_true_null_configurable(spark):
    df = spark.createDataFrame([(0,), (1,), (2,), (None,)], "f int")
    assert [r[0] for r in df.select(C.flag_is_true("f")).collect()] == [False, True, True, True]
    assert [r[0] for r in df.select(C.flag_is_true("f", False)).collect()] == [False, True, True, False]


def test_date_key(spark):
    df = spark.createDataFrame([(dt.date(2016, 2, 29),), (None,)], "d date")
    assert [r[0] for r in df.select(C.date_key("d")).collect()] == [20160229, None]


def test_date_text_rule(spark):
    values = ["2019-02-28", "2019-02-30", "2018-01-04 00:00:00", "16/10/2012", "", None, "N/A",
              "2019-13-01", "2019-01-01T10:30"]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(C.is_date_text("s")).collect()]
    assert got == [True, False, True, False, False, False, False, False, True]


def test_segment_code_is_exact(spark):
    df = spark.createDataFrame([("Standard",), ("Premium",), ("Basic",), ("Trial",), ("premium",), (None,)],
                               "s string")
    assert [r[0] for r in df.select(C.segment_code("s")).collect()] == [0, 1, 2, 0, 0, 0]


def test_risk_level_bounds(spark):
    df = spark.createDataFrame([(49.9,), (50.0,), (74.9,), (75.0,)], "s double")
    assert [r[0] for r in df.select(C.risk_level("s")).collect()] == [
        "Low Risk", "Medium Risk", "Medium Risk", "High Risk"]


def test_format_number_rounds_exact_binary_value(spark):
    # Python's "{:,.2f}" rounds the exact binary value with halves to even.
    values = [1.015, 2.675, 0.125, 1234567.005, -1234.5]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(F.format_number("x", 2)).collect()]
    assert got == [f"{v:,.2f}" for v in values]


def test_safe_ratio(spark):
    df = spark.createDataFrame([(1, 2), (1, 0), (1, None)], "a long, b long")
    assert [r[0] for r in df.select(C.safe_ratio("a", "b")).collect()] == [0.5, None, None]
