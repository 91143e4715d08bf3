"""Column expressions shared by the jobs. All are built-in Spark functions,
so they stay inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_key(c: str | Column) -> Column:
    """Date or timestamp to its ``yyyyMMdd`` integer."""
    c = col_(c)
    return (F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)).cast("int")


def seconds_of_day(c: str | Column) -> Column:
    """Seconds since midnight of a time, fractions included."""
    c = col_(c)
    return F.hour(c) * 3600 + F.minute(c) * 60 + F.date_part(F.lit("SECOND"), c)


def flag_is_true(c: str | Column, null_as: bool = True) -> Column:
    """An integer funnel flag as a boolean: 0 is false, any other value true,
    and a missing flag becomes ``null_as`` (true by default, as the sheets
    were loaded)."""
    return F.coalesce(col_(c) != 0, F.lit(null_as))


def round_binary_half_even(c: str | Column, places: int) -> Column:
    """Scale the double value by 10^places, round to an integer with halves
    to even, and scale back (0.125 -> 0.12, 1.015 -> 1.01, 2.675 -> 2.68)."""
    scale = float(10 ** places)
    return F.rint(col_(c).cast("double") * F.lit(scale)) / F.lit(scale)


def as_double(c: str | Column) -> Column:
    return col_(c).cast("double")


def count_true(cond: Column) -> Column:
    """Rows where ``cond`` is true; null counts as not true."""
    return F.count_if(F.coalesce(cond, F.lit(False)))


def is_date_text(c: str | Column) -> Column:
    """True for a real calendar date written ``yyyy-MM-dd``, optionally
    followed by a time of day; other forms, empty text and null are false."""
    c = col_(c)
    shape = c.rlike(r"^\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?$")
    real_day = F.try_to_date(F.substring(c, 1, 10), "yyyy-MM-dd").isNotNull()
    time_part = F.substring(c, 12, 100)
    real_time = (F.length(c) <= 10) | F.try_to_timestamp(
        F.concat(F.lit("2000-01-01 "), time_part)).isNotNull()
    return F.coalesce(shape & real_day & real_time, F.lit(False))


def segment_code(c: str | Column = "segment") -> Column:
    """Fixed encoding of the customer segment: Standard 0, Premium 1, Basic 2,
    anything else (other spellings and null included) 0."""
    c = col_(c)
    return (F.when(c == "Standard", 0).when(c == "Premium", 1).when(c == "Basic", 2)
            .otherwise(0).cast("int"))


# Risk tiers and their lower score bounds, highest first.
RISK_TIERS = [("High Risk", 75.0), ("Medium Risk", 50.0), ("Low Risk", None)]


def risk_level(score: str | Column = "churn_risk_score") -> Column:
    """Tier of a (rounded) score: High Risk from 75, Medium Risk from 50,
    else Low Risk."""
    s = col_(score)
    return F.when(s >= 75, "High Risk").when(s >= 50, "Medium Risk").otherwise("Low Risk")


def safe_ratio(num: str | Column, den: str | Column) -> Column:
    """num / den as a double, null when den is 0 or null."""
    return F.try_divide(as_double(num), F.when(col_(den) != 0, as_double(den)))
