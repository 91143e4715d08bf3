"""Demand per product for the coming months.

A forecast is the product's level, its monthly mean over the last year, times the
season of the month: that month's share of the units of up to four whole years. A
product sold for less than a year has no season yet and keeps its level. All sums come
from one aggregation over the orders, so a product that sells most is summed by many
tasks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsight.sources.sheets import Sheets

YEARS = 4
AHEAD = 3  # months


def _months_before(date, first_month: dt.date):
    """How many months ``date`` lies before ``first_month`` (1: the month before)."""
    return (first_month.year - F.year(date)) * 12 + first_month.month - F.month(date)


def _total(columns):
    """Sum of columns, 0 for none."""
    return sum(columns, F.lit(0))


def forecast_demand(orders: DataFrame, first_month: dt.date = dt.date(2020, 1, 1)) -> DataFrame:
    """Units of each product in each of the three months from ``first_month`` on.

    Only orders before it count; months without orders count as 0, null quantities too.
    Forecasts are never negative, even if returns outweigh orders."""
    if first_month.day != 1:
        raise ValueError("first_month must be the first day of a month")
    ago, units = F.col("_ago"), F.coalesce("quantity", F.lit(0))
    known = (orders.where(F.col("product_id").isNotNull() & (F.col("order_date") < F.lit(first_month)))
             .select("product_id", "quantity", _months_before("order_date", first_month).alias("_ago")))

    def summed(condition, name):
        return F.sum(F.when(condition, units).otherwise(0)).alias(name)
    years = [summed((ago > 12 * y) & (ago <= 12 * y + 12), f"_year{y}") for y in range(YEARS)]
    same = [summed(ago == 12 * (y + 1) - m, f"_same{m}_{y}") for m in range(AHEAD) for y in range(YEARS)]
    sums = known.groupBy("product_id").agg(F.max("_ago").alias("_age"), *years, *same)

    def season(month: int):
        def whole(name):  # only years in which the product was sold from the start
            return _total([F.when(F.col("_age") >= 12 * (y + 1), F.col(f"{name}{y}")).otherwise(0) for y in range(YEARS)])
        share = F.when(whole("_year") > 0, whole(f"_same{month}_") / whole("_year")).otherwise(0.0)
        return F.when(F.col("_age") < 12, F.lit(1) / F.col("_age")).otherwise(share)

    months = [F.struct(F.add_months(F.lit(first_month), m).alias("month"),
                       F.greatest(F.col("_year0") * season(m), F.lit(0.0)).cast("double").alias("units")) for m in range(AHEAD)]
    return sums.select("product_id", F.explode(F.array(*months)).alias("_f")).select("product_id", "_f.month", "_f.units")


def forecast_error(orders: DataFrame, next_month: dt.date = dt.date(2020, 1, 1)) -> DataFrame:
    """How far forecasts of the last three known months, made from the months before them, were
    off, beside those that repeat the year before: one row per method with ``units``, what was
    ordered, and ``error``, the sum of all deviations as a share of it."""
    start = dt.date(next_month.year - (next_month.month <= AHEAD), (next_month.month - AHEAD - 1) % 12 + 1, 1)

    def monthly(name: str, shift: int = 0) -> DataFrame:
        month = F.add_months(F.trunc("order_date", "month"), shift)
        return (orders.where("product_id is not null").groupBy("product_id", month.alias("month"))
                .agg(F.sum(F.coalesce("quantity", F.lit(0))).alias(name))
                .where(F.col("month").between(F.lit(start), F.add_months(F.lit(start), AHEAD - 1))))
    both = (forecast_demand(orders, start).withColumnRenamed("units", "_seasonal")
            .join(monthly("_real"), ["product_id", "month"], "full").join(monthly("_repeated", 12), ["product_id", "month"], "left")
            .na.fill(0, ["_seasonal", "_real", "_repeated"]))
    methods = F.explode(F.array(*[F.struct(F.lit(name).alias("method"), F.col(col).cast("double").alias("_guess")) for name, col in
                                  (("seasonal level", "_seasonal"), ("same month a year before", "_repeated"))]))
    return (both.select("_real", methods.alias("_m")).groupBy("_m.method")
            .agg(F.sum("_real").alias("units"), F.sum(F.abs(F.col("_m._guess") - F.col("_real"))).alias("_off"))
            .select("method", "units", F.when(F.col("units") != 0, F.col("_off") / F.col("units")).alias("error")))


def run_forecast_demand(spark: SparkSession, root: str) -> DataFrame:
    return forecast_demand(Sheets(spark, root).shop_orders)
