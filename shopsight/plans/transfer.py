"""Copying and exporting warehouse tables.

Each table is read and written by the executors in parallel; only row counts
come back to the driver.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsight.sources.sheets import CSV_READ, CSV_WRITE
from shopsight.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# The tables a copy carries: loaded dimensions and facts plus the risk table.
COPY_TABLES = ["dim_customer", "dim_product", "dim_campaign", "dim_date", "dim_device",
               "dim_support_agent", "fact_orders", "fact_marketing_perf", "fact_customer_activity",
               "fact_support_tickets", "customer_risk_scores"]
EXPORT_FORMATS = ("parquet", "csv", "json")
# Text formats keep event times to the microsecond, as stored.
TIME_FORMATS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
                "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def _copy_report_sql() -> str:
    from shopsight.plans.loading import LOAD_RAW_SHEETS_SQL
    return f"""
WITH t AS (
  SELECT table_name, rows_written AS rows_copied FROM ({LOAD_RAW_SHEETS_SQL}) l
  UNION ALL
  SELECT 'customer_risk_scores', COUNT(*) FROM (SELECT DISTINCT customer_id, name, city, segment
                                                FROM crm_customers) c)
SELECT table_name, CAST(rows_copied AS BIGINT) AS rows_copied, 'ok' AS status FROM t
UNION ALL SELECT 'TOTAL', CAST(SUM(rows_copied) AS BIGINT), 'ok' FROM t
"""


# DuckDB statement of the copy report of a freshly loaded and scored warehouse.
COPY_WAREHOUSE_SQL = _copy_report_sql()


def copy_warehouse(spark: SparkSession, source: str, target: str,
                   tables: list[str] = COPY_TABLES) -> DataFrame:
    """Copy each table to the target store, replacing it whole; a failure is
    reported and the rest still run. Returns rows copied per table and a
    TOTAL row that is 'ok' only when every table is."""
    src, dst = Warehouse(spark, source), Warehouse(spark, target)
    rows = []
    for table in tables:
        try:
            copied = dst.replace(src.read(table), table, last_key=src.notes(table).get("last_key"))
            rows.append((table, int(copied), "ok"))
        except Exception as exc:  # one failed table must not stop the others
            log.warning("copy of %s failed: %s", table, exc)
            rows.append((table, 0, "failed"))
    total_status = "ok" if all(r[2] == "ok" for r in rows) else "failed"
    rows.append(("TOTAL", sum(r[1] for r in rows), total_status))
    return spark.createDataFrame(rows, "table_name string, rows_copied bigint, status string")


def write_table(df: DataFrame, path: str, fmt: str) -> None:
    if fmt not in EXPORT_FORMATS:
        raise ValueError(f"unsupported format {fmt!r}; use one of {EXPORT_FORMATS}")
    writer = df.write.mode("overwrite").format(fmt)
    if fmt != "parquet":
        writer = writer.options(**TIME_FORMATS)
    if fmt == "csv":
        writer = writer.options(**CSV_WRITE)
    if fmt == "json":
        writer = writer.option("ignoreNullFields", "false")
    writer.save(path)


def read_export(spark: SparkSession, path: str, fmt: str, schema) -> DataFrame:
    reader = spark.read.schema(schema).format(fmt)
    if fmt != "parquet":
        reader = reader.options(**TIME_FORMATS)
    if fmt == "csv":
        reader = reader.options(**CSV_READ)
    return reader.load(path)


def exportable(df: DataFrame, fmt: str) -> DataFrame:
    """CSV holds no nested values: nested columns are written as JSON text."""
    if fmt != "csv":
        return df
    nested = {f.name for f in df.schema.fields if f.dataType.typeName() in ("array", "struct", "map")}
    return df.select(*[F.to_json(c).alias(c) if c in nested else F.col(c) for c in df.columns])


def export_warehouse(spark: SparkSession, warehouse: str, folder: str, fmt: str = "parquet") -> DataFrame:
    """Export every table present in the warehouse to ``folder/<table>`` in
    ``fmt``, replacing what was there; returns the manifest."""
    wh = Warehouse(spark, warehouse)
    rows = []
    for table in wh.tables():
        path = f"{folder.rstrip('/')}/{table}"
        out = exportable(wh.read(table), fmt)
        write_table(out, path, fmt)
        rows.append((table, int(read_export(spark, path, fmt, out.schema).count()), path))
    return spark.createDataFrame(rows, "table_name string, rows_exported bigint, path string")


def _built_warehouse(spark: SparkSession, root: str) -> str:
    """A new warehouse under the shared folder: the sheets loaded, then the
    customers scored with a freshly trained churn model."""
    from shopsight.plans import churn, features, loading
    from shopsight.session import scratch_path
    path = scratch_path(spark, "warehouse")
    loading.load_raw_sheets(spark, root, path).collect()
    churn.score_customers(spark, churn.trained_model_path(spark, root),
                          features.features_from_sheets(spark, root), path,
                          scratch_path(spark, "scored_csv"))
    return path


def run_copy_warehouse(spark: SparkSession, root: str) -> DataFrame:
    from shopsight.session import scratch_path
    return copy_warehouse(spark, _built_warehouse(spark, root), scratch_path(spark, "warehouse_copy"))


def run_export_warehouse(spark: SparkSession, root: str) -> DataFrame:
    from shopsight.plans import conforming
    from shopsight.session import scratch_path
    path = _built_warehouse(spark, root)
    conforming.conform_warehouse(spark, path, root).collect()
    return export_warehouse(spark, path, scratch_path(spark, "export"), "parquet")

