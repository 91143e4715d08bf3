"""The warehouse: one folder per table under a root path.

A table's rows lie in Parquet folders that are written once and never changed.
A small version file lists the folders that make up the table, one per batch.
Every write first completes a new folder and then adds a new version file, so
readers see the old table or the new one, and a write that fails leaves the old
one as it was. Folders of earlier versions stay for readers that still use them.
A job that writes often calls ``expire`` to delete those that it made and replaced
itself; what earlier jobs left is up to the retention rules of your storage.

Many small batches are packed into one folder that keeps each row's batch, so a
batch can still be read, replaced or removed by itself. A version also carries
notes: small facts about the table, such as the greatest key it ever gave.

* ``append(df, table, batch)`` adds one batch; running a batch again replaces it,
  even by no rows.
* ``append_batches(df, table, batches)`` adds many batches in one go.
* ``replace(df, table)`` swaps the whole table; ``df`` may read that table.
* ``insert_missing(df, table, keys)`` appends only rows whose key is absent.
* ``remove(table, batch)`` takes one batch out again.

``shopsight.sources.keyed.KeyedTable`` replaces rows by key.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WHOLE = ""  # the batch that a replaced table consists of
PACKED = "packed-"  # folders that hold several batches, told apart by this column:
BATCH = "_batch_name"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def move_path(spark: SparkSession, source: str, target: str) -> bool:
    """Rename ``source`` in one step; False if ``target`` exists already."""
    fs, hpath = _fs(spark, source)
    return not path_exists(spark, target) and bool(fs.rename(hpath, _fs(spark, target)[1]))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(hpath) if st.isDirectory())


def list_files(spark: SparkSession, path: str) -> list[tuple[str, int, int]]:
    """Path, length and time of change of every file under ``path``."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    found, files = [], fs.listFiles(hpath, True)
    while files.hasNext():
        f = files.next()
        found.append((f.getPath().toString(), int(f.getLen()), int(f.getModificationTime())))
    return sorted(found)


class Warehouse:
    """Tables stored as versions of Parquet folders under ``root``.

    ``many`` small folders, each below ``small`` bytes, are packed into one."""

    def __init__(self, spark: SparkSession, root: str, many: int = 32, small: int = 64 << 20):
        self.spark = spark
        self.root = root.rstrip("/")
        self.many, self.small = many, small
        self._made: set[str] = set()  # folders that this object wrote
        self._replaced: dict[str, float] = {}  # those no longer in use, and since when

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def _version(self, table: str) -> tuple[int, dict[str, str], dict]:
        """Number of the latest version (0: none), its folder for each batch, and its notes."""
        files = [f for f, _, _ in list_files(self.spark, f"{self.path(table)}/_versions") if f.endswith(".json")]
        if not files:
            return 0, {}, {}
        fs, hpath = _fs(self.spark, files[-1])
        stream = fs.open(hpath)
        try:
            text = self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()
        held = json.loads(text)
        if not isinstance(held.get("folders"), dict):  # written before there were notes
            held = {"folders": held, "notes": {}}
        return int(files[-1].rsplit("/", 1)[1].removesuffix(".json")), held["folders"], held["notes"]

    def publish(self, table: str, change: Callable[[dict[str, str]], dict[str, str]], **notes) -> None:
        """Add a version in one step: the folders that ``change`` makes of the latest ones, and the notes
        of the latest version with ``notes`` set (None: removed)."""
        number, before, noted = self._version(table)
        folders = change(dict(before))
        noted = {k: v for k, v in {**noted, **notes}.items() if v is not None}
        final = f"{self.path(table)}/_versions/{number + 1:010d}.json"
        fs, draft = _fs(self.spark, f"{final}.{uuid.uuid4().hex}")
        stream = fs.create(draft, False)
        stream.write(bytearray(json.dumps({"folders": folders, "notes": noted}).encode()))
        stream.close()
        if path_exists(self.spark, final) or not fs.rename(draft, _fs(self.spark, final)[1]):
            raise RuntimeError(f"another job wrote {table} at the same time; run this one again")
        used = {f.split("/")[0] for f in folders.values()}
        for folder in {f.split("/")[0] for f in before.values()} - used:
            self._replaced[f"{self.path(table)}/{folder}"] = time.time()

    def expire(self, seconds: float = 3600) -> int:
        """Delete the folders that this object wrote and replaced more than ``seconds`` ago. Readers that
        started before have so long to finish. Returns the number of folders deleted."""
        old = [p for p, since in self._replaced.items() if p in self._made and time.time() - since >= seconds]
        for path in old:
            fs, hpath = _fs(self.spark, path)
            fs.delete(hpath, True)
            del self._replaced[path]
        return len(old)

    def _write(self, df: DataFrame, table: str, kind: str = "data-", by: str | None = None) -> str:
        folder = f"{kind}{uuid.uuid4().hex}"
        writer = df.write.partitionBy(by) if by else df.write
        writer.parquet(f"{self.path(table)}/{folder}")
        self._made.add(f"{self.path(table)}/{folder}")
        return folder

    def _read(self, table: str, folders: dict[str, str]) -> DataFrame:
        """The rows of some batches, given with their folders."""
        plain = sorted({f for f in folders.values() if not f.startswith(PACKED)})
        parts = [self.spark.read.parquet(*[f"{self.path(table)}/{f}" for f in plain])] if plain else []
        for folder in sorted(set(folders.values()).difference(plain)):
            held = [b for b, f in folders.items() if f == folder]
            parts.append(self.spark.read.parquet(f"{self.path(table)}/{folder}").where(F.col(BATCH).isin(held)).drop(BATCH))
        return reduce(DataFrame.unionByName, parts)

    def exists(self, table: str) -> bool:
        return self._version(table)[0] > 0

    def tables(self) -> list[str]:
        """Every table present at run time."""
        return [d for d in list_dirs(self.spark, self.root) if self.exists(d)]

    def read(self, table: str) -> DataFrame:
        _, folders, notes = self._version(table)
        if not folders:
            raise AnalysisException(f"no table {table} in {self.root}")
        if "key" in notes:
            from shopsight.sources.keyed import KeyedTable
            return KeyedTable(self, table, notes["key"]).read()
        return self._read(table, folders)

    def sql(self, table: str) -> str:
        """A query over the files of ``table`` as they are now, for views that outlive the session's objects."""
        if "key" in self.notes(table):
            from shopsight.sources.keyed import KeyedTable
            KeyedTable(self, table, self.notes(table)["key"]).merge()
        folders, parts = self._version(table)[1], []
        columns = ", ".join("`" + c.replace("`", "``") + "`" for c in self.read(table).columns)
        for folder in sorted(set(folders.values())):
            source = f"parquet.`{self.path(table)}/{folder}`"
            held = ", ".join("'" + b.replace("\\", "\\\\").replace("'", "\\'") + "'" for b, f in folders.items() if f == folder)
            parts.append(f"SELECT {columns} FROM {source}" + (f" WHERE {BATCH} IN ({held})" if folder.startswith(PACKED) else ""))
        return " UNION ALL ".join(parts)

    def read_or_empty(self, table: str, schema) -> DataFrame:
        return self.read(table) if self.exists(table) else self.spark.createDataFrame([], schema)

    def batches(self, table: str) -> list[str]:
        return sorted(self._version(table)[1])

    def packed_batches(self, table: str) -> set[str]:
        """Batches whose folder holds others too."""
        return {b for b, f in self._version(table)[1].items() if f.startswith(PACKED)}

    def notes(self, table: str) -> dict:
        return self._version(table)[2]

    def append(self, df: DataFrame, table: str, batch: str,
               note: Callable[[DataFrame], dict] = lambda rows: {}) -> int:
        """Write ``df`` as batch ``batch`` of ``table``; running a batch again
        replaces it. ``note`` makes notes of the written rows, which become valid
        together with them. Returns the rows now held by that batch."""
        folder = self._write(df, table)
        written = self._read(table, {batch: folder})
        self.publish(table, lambda folders: {**folders, str(batch): folder}, **note(written))
        rows = written.count()
        self.pack(table)
        return rows

    def append_batches(self, df: DataFrame, table: str, batches: list[str], note: Callable[[DataFrame], dict] = lambda rows: {}) -> dict[str, int]:
        """Write many batches at once, into one folder. Column ``BATCH`` of ``df`` names each row's batch,
        one of ``batches``; those without rows are held too. Otherwise like ``append``. Returns the rows of each batch."""
        folder = self._write(df, table, PACKED)
        written = self.spark.read.parquet(f"{self.path(table)}/{folder}")
        self.publish(table, lambda folders: {**folders, **dict.fromkeys(batches, folder)}, **note(written))
        return dict.fromkeys(batches, 0) | {r[0]: r[1] for r in written.groupBy(BATCH).count().collect()}

    def remove(self, table: str, batch: str, keep: DataFrame | None = None) -> int:
        """Take a batch out of ``table``; one that it doesn't hold changes nothing. Its rows in ``keep``
        stay, as a batch of their own. Returns the rows removed."""
        rows = self.read_batch(table, batch)
        if rows is None:
            return 0
        removed = rows.count()
        if keep is None and len(self.batches(table)) > 1:
            self.publish(table, lambda folders: {b: f for b, f in folders.items() if b != str(batch)})
            return removed
        folder = self._write(rows.limit(0) if keep is None else keep, table)  # a table stays, even without rows
        name = f"kept-{folder}"
        self.publish(table, lambda folders: {**{b: f for b, f in folders.items() if b != str(batch)}, name: folder})
        return removed - self._read(table, {name: folder}).count()

    def pack(self, table: str) -> None:
        """Bring small folders together once there are ``many``. What they hold stays the same."""
        _, folders, notes = self._version(table)
        if len(set(folders.values())) < self.many or "key" in notes:
            return
        sizes = {f: sum(n for _, n, _ in list_files(self.spark, f"{self.path(table)}/{f}")) for f in set(folders.values())}
        small = {b: f for b, f in folders.items() if sizes[f] < self.small}
        if len(set(small.values())) < self.many // 2:
            return
        rows = reduce(DataFrame.unionByName, [self._read(table, {b: f}).withColumn(BATCH, F.lit(b)) for b, f in small.items()])
        packed = self._write(rows.hint("rebalance"), table, PACKED)
        self.publish(table, lambda now: {b: packed if small.get(b) == f else f for b, f in now.items()})

    def replace(self, df: DataFrame, table: str, **notes) -> int:
        """Replace ``table`` whole with the rows of ``df``; returns its rows."""
        folder = self._write(df, table)
        self.publish(table, lambda folders: {WHOLE: folder}, **{"key": None, "buckets": None, **notes})
        return self._read(table, {WHOLE: folder}).count()

    def reload(self, df: DataFrame, table: str) -> int:
        """Replace the rows of ``table`` but keep its schema: ``df`` is
        matched to the existing columns and types by name first."""
        if self.exists(table):
            df = df.to(self.read(table).schema)
        return self.replace(df, table)

    def insert_missing(self, df: DataFrame, table: str, keys: list[str], batch: str) -> int:
        """Append the rows of ``df`` whose key the table lacks; existing rows
        win and a rerun with the same rows adds nothing."""
        from shopsight.operators.merge import rows_with_new_keys
        if self.exists(table):
            df = rows_with_new_keys(self.read_except(table, batch), df, keys)
        return self.append(df, table, batch)

    def read_except(self, table: str, *batches: str) -> DataFrame:
        """The table without ``batches``: what a rerun of them sees."""
        gone = {str(b) for b in batches}
        others = {b: f for b, f in self._version(table)[1].items() if b not in gone}
        return self._read(table, others) if others else self.read(table).limit(0)

    def read_batch(self, table: str, batch: str) -> DataFrame | None:
        """The rows of one batch, or None if the table has no such batch."""
        folder = self._version(table)[1].get(str(batch))
        return self._read(table, {str(batch): folder}) if folder else None

    def read_named(self, table: str, batches: list[str]) -> DataFrame | None:
        """The rows of some batches, with column ``BATCH`` naming each row's. None if the table has none of them."""
        parts, held = [], {b: f for b, f in self._version(table)[1].items() if b in set(batches)}
        for folder in sorted(set(held.values())):
            rows, names = self.spark.read.parquet(f"{self.path(table)}/{folder}"), [b for b, f in held.items() if f == folder]
            parts.append(rows.where(F.col(BATCH).isin(names)) if folder.startswith(PACKED) else rows.withColumn(BATCH, F.lit(names[0])))
        return reduce(DataFrame.unionByName, parts) if parts else None
