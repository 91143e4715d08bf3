"""Tables whose rows are replaced by key.

The rows lie in hash buckets of the key. A change writes only the rows of the
changed keys, to a log beside the buckets; readers put both together. Once the log
is ``merge_every`` changes long, the buckets that it touches are written anew and
the log is emptied, in one step. So a small change costs little, and the log that
readers have to merge stays short.

The number of buckets is stored with the table: a later job that names another one
works with the stored number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopsight.sources.warehouse import Warehouse, list_dirs

BUCKET, CHANGE = "_bucket", "_change"
LOG = "change-"


class KeyedTable:
    """Table ``name`` of a warehouse, by its column ``key``."""

    def __init__(self, warehouse: Warehouse, name: str, key: str, buckets: int = 64, merge_every: int = 16):
        self.warehouse, self.name, self.key, self.merge_every = warehouse, name, key, merge_every
        self.buckets = warehouse.notes(name).get("buckets", buckets)

    def exists(self) -> bool:
        return self.warehouse.exists(self.name)

    def bucket(self) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int")

    def replace(self, rows: DataFrame) -> None:
        """Make ``rows`` the whole table. Their keys may be null or repeat."""
        written = self._write_buckets(rows)
        if not written:  # an empty table keeps its columns
            self.warehouse.replace(rows, self.name)
            return
        self.warehouse.publish(self.name, lambda folders: written, key=self.key, buckets=self.buckets)

    def upsert(self, rows: DataFrame, change: int | None = None) -> None:
        """Let ``rows`` replace all rows of their keys. Changes are numbered upwards
        (default: the next number); one that runs again replaces what it wrote."""
        if self.exists() and "key" not in self.warehouse.notes(self.name):
            self.replace(self.warehouse.read(self.name))
            if "key" not in self.warehouse.notes(self.name):  # without rows so far
                self.replace(rows)
                return
        log = self._log()
        if change is None:
            change = self.warehouse.notes(self.name).get("last_change", -1) + 1
        folder = self.warehouse._write(rows.withColumn(CHANGE, F.lit(change).cast("long")).hint("rebalance"), self.name)
        last = max(change, self.warehouse.notes(self.name).get("last_change", -1))
        self.warehouse.publish(self.name, lambda folders: {**folders, f"{LOG}{change}": folder}, last_change=last,
                               key=self.key, buckets=self.buckets)  # a new table begins with its log
        if len({*log, f"{LOG}{change}"}) >= self.merge_every:
            self.merge()

    def merge(self) -> None:
        """Write the buckets that the log touches anew and empty the log."""
        log = self._log()
        if not log:
            return
        touched = [r[0] for r in self.warehouse._read(self.name, log).select(self.bucket()).distinct().collect()]
        if not touched:  # changes without rows may be all that the table has
            return
        written = self._write_buckets(self.read(touched))
        gone = {*map(str, touched), *log}
        self.warehouse.publish(self.name, lambda folders: {**{b: f for b, f in folders.items() if b not in gone}, **written})

    def read(self, buckets: list[int] | None = None) -> DataFrame:
        """The table, or its rows in some buckets."""
        folders, log = self.warehouse._version(self.name)[1], self._log()
        base = {b: f for b, f in folders.items() if b not in log and (buckets is None or b.isdigit() and int(b) in buckets)}
        if not log:
            return self.warehouse._read(self.name, base or folders).where(F.lit(bool(base)))
        changes = self.warehouse._read(self.name, log)
        if buckets is not None:
            changes = changes.where(self.bucket().isin(buckets))
        changed = changes.drop(CHANGE)
        if len(log) > 1:
            latest = F.max(CHANGE).over(Window.partitionBy(self.key))
            changed = changes.withColumn("_latest", latest).where(F.col(CHANGE) == F.col("_latest")).drop(CHANGE, "_latest")
        if not base:
            return changed
        gone = changes.select(F.col(self.key).alias("_key")).distinct()
        return (self.warehouse._read(self.name, base).join(gone, F.col(self.key).eqNullSafe(F.col("_key")), "left_anti")
                .unionByName(changed))

    def read_keys(self, keys: DataFrame) -> DataFrame:
        """The rows of the keys in column ``key`` of ``keys``. Reads only their buckets."""
        seen = keys.select(self.bucket(), F.col(self.key).isNull()).distinct().collect()  # at most one more than buckets
        wanted = keys.select(F.col(self.key).alias("_wanted")).distinct()
        # Plain equality lets the join use rows as they are dealt by key already.
        same = F.col(self.key).eqNullSafe(F.col("_wanted")) if any(r[1] for r in seen) else F.col(self.key) == F.col("_wanted")
        return self.read(sorted({r[0] for r in seen})).join(wanted, same, "left_semi")

    def _log(self) -> dict[str, str]:
        return {b: f for b, f in self.warehouse._version(self.name)[1].items() if b.startswith(LOG)}

    def _write_buckets(self, rows: DataFrame) -> dict[str, str]:
        dealt = rows.withColumn(BUCKET, self.bucket()).hint("rebalance", BUCKET)
        folder = self.warehouse._write(dealt, self.name, by=BUCKET)
        return {d.split("=")[1]: f"{folder}/{d}" for d in list_dirs(self.warehouse.spark, f"{self.warehouse.path(self.name)}/{folder}")
                if d.startswith(f"{BUCKET}=")}
