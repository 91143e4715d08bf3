"""Every version of each customer's details, and the workbook loads between which it was valid.

The history is stored by customer. A new load reads and rewrites only the customers
that it holds: their stored versions stand for the loads that began them, and the
versions are found anew from these and the load's rows. Loads must come in rising order;
one that comes again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopsight.session import scratch_path
from shopsight.sources.keyed import KeyedTable
from shopsight.sources.sheets import read_sheet
from shopsight.sources.warehouse import Warehouse

HISTORY_TABLE = "customer_history"
DETAILS = ["name", "city", "signup_date", "segment"]

# DuckDB statement of the history over all loads.
CUSTOMER_HISTORY_SQL = """
WITH seen AS (SELECT load_no, customer.customer_id AS customer_id, customer.name AS name, customer.city AS city,
                     customer.signup_date AS signup_date, customer.segment AS segment
              FROM workbook_rows WHERE customer.customer_id IS NOT NULL),
     one AS (SELECT * FROM seen QUALIFY row_number() OVER (PARTITION BY customer_id, load_no ORDER BY
                 name NULLS LAST, city NULLS LAST, signup_date NULLS LAST, segment NULLS LAST) = 1),
     started AS (SELECT *, lag(load_no) OVER w IS NULL OR (lag(name) OVER w, lag(city) OVER w, lag(signup_date) OVER w,
                     lag(segment) OVER w) IS DISTINCT FROM (name, city, signup_date, segment) AS is_new
                 FROM one WINDOW w AS (PARTITION BY customer_id ORDER BY load_no))
SELECT customer_id, CAST(row_number() OVER v AS INTEGER) AS version, name, city, signup_date, segment,
       load_no AS valid_from, lead(load_no) OVER v AS valid_to
FROM started WHERE is_new WINDOW v AS (PARTITION BY customer_id ORDER BY load_no)
"""


def customer_versions(rows: DataFrame) -> DataFrame:
    """Versions of the customers in ``rows``, which hold ``load_no`` beside the customer columns.

    If a load holds unlike rows for a customer, the least by its details counts, nulls last. So
    each customer has one row per load at most before they are put in order."""
    ordered = F.struct(*[c for d in DETAILS for c in (F.col(d).isNull().alias(f"no_{d}"), F.col(d))])
    one = (rows.where(F.col("customer_id").isNotNull()).groupBy("customer_id", "load_no")
           .agg(F.min(ordered).alias("_o")).withColumn("_now", F.struct(*[f"_o.{d}" for d in DETAILS])))
    by_load = Window.partitionBy("customer_id").orderBy("load_no")
    started = one.withColumn("_before", F.lag("_now").over(by_load)).where(~F.col("_now").eqNullSafe(F.col("_before")))
    return started.select("customer_id", F.row_number().over(by_load).alias("version"), "_now.*",
                          F.col("load_no").alias("valid_from"), F.lead("load_no").over(by_load).alias("valid_to"))


def extend_history(warehouse: Warehouse, workbook_rows: DataFrame) -> DataFrame:
    """Add the customers of new loads to the stored history and return it."""
    table = KeyedTable(warehouse, HISTORY_TABLE, "customer_id")
    rows = workbook_rows.where("customer.customer_id is not null").select("load_no", "customer.*")
    if not table.exists():
        table.replace(customer_versions(rows))
    else:
        stored = table.read_keys(rows.select("customer_id")).withColumnRenamed("valid_from", "load_no")
        columns = ["load_no", "customer_id", *DETAILS]
        table.upsert(customer_versions(rows.select(columns).unionByName(stored.select(columns))))
    return table.read()


def run_customer_history(spark: SparkSession, root: str) -> DataFrame:
    """Store the history of all workbooks of ``root`` in a new warehouse."""
    return extend_history(Warehouse(spark, scratch_path(spark, "warehouse")), read_sheet(spark, root, "workbook_rows"))
