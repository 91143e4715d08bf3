"""Database tables and queries over JDBC.

Reads are split into parallel range scans on a numeric or date column, so a
large table is not pulled through one connection; writes go out from every
partition in batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

WRITE_BATCH = 1000


def read_table(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None,
               partition_column: str | None = None, lower: int | str | None = None,
               upper: int | str | None = None, partitions: int = 8) -> DataFrame:
    """Scan a whole table, in ``partitions`` ranges of ``partition_column``
    between ``lower`` and ``upper`` when given."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", str(lower))
                  .option("upperBound", str(upper)).option("numPartitions", str(partitions)))
    return reader.load()


def read_query(spark: SparkSession, url: str, sql: str, properties: dict[str, str] | None = None) -> DataFrame:
    """The result of a query the database runs."""
    reader = spark.read.format("jdbc").option("url", url).option("query", sql)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def write_table(df: DataFrame, url: str, table: str, mode: str = "append",
                properties: dict[str, str] | None = None, keep_schema: bool = False) -> None:
    """Append to, or overwrite, a database table. ``keep_schema`` overwrites
    by truncating, so the table's own definition stays."""
    writer = (df.write.format("jdbc").mode(mode).option("url", url).option("dbtable", table)
              .option("batchsize", str(WRITE_BATCH)))
    if keep_schema and mode == "overwrite":
        writer = writer.option("truncate", "true")
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.save()
