"""Raw sheets: one dataset per sheet under a root folder, read with its
declared schema (never inferred)."""

from __future__ import annotations

from types import SimpleNamespace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsight.schemas import SHEETS, WORKBOOK_SHEETS

FORMATS = ("parquet", "csv", "json")

# CSV settings under which nulls, empty text, padding, quotes and line breaks come back as
# they were: empty text is written as "", a null as nothing, and a quote inside text is doubled.
CSV_WRITE = {"header": "true", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "escape": '"'}
# The null value is one that no text holds; otherwise empty text would be read as null.
CSV_READ = {**CSV_WRITE, "multiLine": "true", "nullValue": "\u0000null\u0000"}

BATCH_BYTES = 512 << 20  # files that a stream takes in at once

# The six sheets the load job turns into warehouse tables.
LOAD_SHEETS = ["crm_customers", "catalog_products", "shop_orders", "ad_campaigns",
               "web_sessions", "support_tickets"]


def sheet_path(root: str, name: str, fmt: str = "parquet") -> str:
    return f"{root.rstrip('/')}/{name}.{fmt}"


def sheet_files(root: str, name: str, fmt: str = "parquet") -> str:
    """Glob of the files of one sheet, including later arrivals named
    ``<sheet>*.<fmt>`` (what a stream of that sheet reads)."""
    return f"{root.rstrip('/')}/{name}*.{fmt}"


def read_sheet(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one sheet with its declared schema; column pruning and filters
    reach the scan."""
    if fmt not in FORMATS:
        raise ValueError(f"unsupported format {fmt!r}; use one of {FORMATS}")
    reader = spark.read.schema(SHEETS[name]).format(fmt)
    if fmt == "csv":
        reader = reader.options(**CSV_READ)
    return reader.load(sheet_path(root, name, fmt))


def load_raw(spark: SparkSession, root: str, fmt: str = "parquet",
             names: list[str] | None = None) -> dict[str, DataFrame]:
    """All sheets under ``root`` (or ``names``) as lazy DataFrames."""
    return {n: read_sheet(spark, root, n, fmt) for n in (names or LOAD_SHEETS)}


def sheet_stream(spark: SparkSession, source: str, name: str, fmt: str = "parquet", batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Stream of the files of one sheet that match ``source``. A micro-batch takes files of up to
    ``batch_bytes`` together, so the number of batches follows the data and not the number of files."""
    return spark.readStream.schema(SHEETS[name]).format(fmt).option("maxBytesPerTrigger", batch_bytes).load(source)


class Sheets:
    """Lazy access to the sheets under one root folder."""

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet"):
        self.spark, self.root, self.fmt = spark, root, fmt

    def __getattr__(self, name: str) -> DataFrame:
        if name in SHEETS:
            return read_sheet(self.spark, self.root, name, self.fmt)
        raise AttributeError(name)

    def path(self, name: str) -> str:
        return sheet_path(self.root, name, self.fmt)


def workbook_sheets(rows: DataFrame) -> SimpleNamespace:
    """The sheets of workbook rows, by name. Columns beside the sheets' structs stay on each."""
    also = [c for c in rows.columns if c not in WORKBOOK_SHEETS]
    return SimpleNamespace(**{sheet: rows.where(F.col(field).isNotNull()).select(*also, f"{field}.*")
                              for field, sheet in WORKBOOK_SHEETS.items()})
