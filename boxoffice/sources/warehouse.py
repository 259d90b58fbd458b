"""Stored tables whose changes appear together.

A warehouse folder holds Parquet files under ``data`` and a short list of them for each commit under
``commits``. Tables are divided into parts by a date or a number such as a hash bucket. A commit first
writes the new rows of every table that it changes, then publishes them with one small file that
names the files of each part. Readers see all changes of a commit or none. A job that fails before that
last step leaves every table as it was, and one that is repeated under the same batch name adds nothing.
Parts that a commit doesn't name keep their files.

No file is ever removed here, so readers of older commits aren't disturbed; :meth:`Warehouse.superseded`
lists what a storage rule may delete. One writer at a time is assumed: of two, the later fails.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import uuid
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_NULL_PART = "__HIVE_DEFAULT_PARTITION__"


def storage(spark: SparkSession, path: str):
    """Hadoop path and file system of ``path``."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


@dataclass
class Change:
    """New rows of a table. ``part`` is its column of dates or whole numbers that divides it.

    The parts listed in ``replaces`` hold only the new rows afterwards. Without a list, rows are added.
    Rows are dealt by part before they are written, unless they are ``dealt`` so already.
    """

    rows: DataFrame
    part: str
    replaces: Iterable | None = None
    dealt: bool = False


class Warehouse:
    """The tables stored in one folder, as of its newest commit."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def _commits(self) -> list[str]:
        folder, fs = storage(self.spark, os.path.join(self.path, "commits"))
        names = [s.getPath().getName() for s in fs.listStatus(folder)] if fs.exists(folder) else []
        return sorted(n for n in names if n.endswith(".json") and not n.startswith("."))

    def _content(self, commit: str) -> dict:
        file, fs = storage(self.spark, os.path.join(self.path, "commits", commit))
        stream = fs.open(file)
        try:
            return json.loads(self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def _latest(self) -> dict:
        commits = self._commits()
        return self._content(commits[-1]) if commits else {"tables": {}, "batches": [], "notes": {}}

    def tables(self) -> list[str]:
        return sorted(self._latest()["tables"])

    def note(self, name: str) -> str | None:
        """A value, such as a watermark, that was stored with the data it belongs to."""
        return self._latest()["notes"].get(name)

    def holds(self, batch: str) -> bool:
        return batch in self._latest()["batches"]

    def parts(self, table: str) -> dict[str, list[str]]:
        """Folders of each part of ``table``, by the part's value as text."""
        return self._latest()["tables"].get(table, {"parts": {}})["parts"]

    def read(self, table: str, parts: Iterable | None = None) -> DataFrame | None:
        """Rows of ``table``, or only of some ``parts``; None if it was never written."""
        found = self._latest()["tables"].get(table)
        if found is None:
            return None
        schema = StructType.fromJson(found["schema"])
        wanted = found["parts"] if parts is None else {_text(p) for p in parts} & set(found["parts"])
        folders = [os.path.join(self.path, folder) for p in sorted(wanted) for folder in found["parts"][p]]
        if not folders:
            return self.spark.createDataFrame([], schema)
        rows = self.spark.read.schema(schema).option("basePath", os.path.join(self.path, "data", table)).parquet(*folders)
        return rows.select(*schema.names)

    def commit(self, changes: dict[str, Change], batch: str | None = None, notes: dict[str, str] | None = None) -> bool:
        """Write and publish ``changes`` of tables together, with ``notes``; False if ``batch`` was committed before."""
        before = self._commits()
        state = self._latest()
        if batch is not None and batch in state["batches"]:
            return False
        for table, change in changes.items():
            load = os.path.join("data", table, f"load={uuid.uuid4().hex}")
            rows = change.rows if change.dealt else change.rows.hint("rebalance", change.part)
            rows.write.partitionBy(change.part).parquet(os.path.join(self.path, load))
            parts = dict(state["tables"].get(table, {"parts": {}})["parts"])
            for part in change.replaces or ():
                parts.pop(_text(part), None)
            folder, fs = storage(self.spark, os.path.join(self.path, load))
            for name in (s.getPath().getName() for s in fs.listStatus(folder) if s.isDirectory()):
                part = name.split("=", 1)[1]
                parts[part] = [*parts.get(part, []), os.path.join(load, name)]
            schema = StructType([f for f in change.rows.schema if f.name != change.part] + [change.rows.schema[change.part]])
            state["tables"][table] = {"schema": json.loads(schema.json()), "parts": parts}
        state["notes"] |= notes or {}
        state["batches"] += [batch] if batch is not None else []
        self._publish(state, int(before[-1].split(".")[0]) + 1 if before else 1)
        return True

    def _publish(self, state: dict, number: int) -> None:
        draft, fs = storage(self.spark, os.path.join(self.path, "commits", f".{uuid.uuid4().hex}"))
        target, _ = storage(self.spark, os.path.join(self.path, "commits", f"{number:012d}.json"))
        stream = fs.create(draft, False)
        stream.write(json.dumps(state).encode())
        stream.close()
        if fs.exists(target) or not fs.rename(draft, target):
            raise RuntimeError(f"another job changed {self.path} meanwhile; run this one again")

    def superseded(self, keep: int = 10) -> list[str]:
        """Data folders that none of the last ``keep`` commits reads, those of failed jobs included."""
        used = {folder for commit in self._commits()[-keep:] for table in self._content(commit)["tables"].values()
                for folders in table["parts"].values() for folder in folders}
        pattern, fs = storage(self.spark, os.path.join(self.path, "data", "*", "load=*", "*=*"))
        found = [s.getPath().toString() for s in fs.globStatus(pattern) or []]
        return sorted(f for f in found if os.path.join("data", *f.rsplit("/", 3)[1:]) not in used)


def _text(part) -> str:
    return _NULL_PART if part is None else str(part)


def bucket_of(keys: Iterable[str], buckets: int):
    """Number of the hash bucket of a key."""
    return F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int")


def values_of(rows: DataFrame, part: str) -> list:
    """The distinct parts that ``rows`` fall into: as many as there are dates or buckets."""
    return [r[0] for r in rows.select(part).distinct().collect()]


def replace_dates(store: Warehouse, table: str, rows: DataFrame, date_col: str, dates: Iterable[dt.date]) -> DataFrame:
    """Replace some dates of a stored table with ``rows``' of those dates, all in one commit; returns the whole table.

    A date without new rows is empty afterwards; other dates stay. The table is stored by month, so that many
    dates with few rows don't become many small files.
    """
    dates = sorted({d for d in dates if d is not None})
    if not dates and store.read(table) is not None:
        return store.read(table).drop("month")
    months = sorted({d.replace(day=1) for d in dates})
    fresh = rows.where(F.col(date_col).isin(dates) if dates else F.lit(False)).withColumn("month", F.trunc(date_col, "month"))
    known = store.read(table, months)
    if known is not None:
        fresh = fresh.unionByName(known.where(~F.col(date_col).isin(dates)))
    store.commit({table: Change(fresh, "month", months)})
    return store.read(table).drop("month")


def replace_date_range(store: Warehouse, table: str, rows: DataFrame, date_col: str, start: dt.date, end: dt.date) -> DataFrame:
    """:func:`replace_dates` for all dates from ``start`` to ``end``, both included."""
    return replace_dates(store, table, rows, date_col, [start + dt.timedelta(days=n) for n in range((end - start).days + 1)])
