"""Derived tables written once per input snapshot and shared by the reports that read them.

Typed sales rows are costly to derive from raw JSON and are read by many reports. A derived
table is written under the session's checkpoint root and read back by every later report in any
session sharing that root. Writing it also cuts the lineage of the jobs that read it. Which copy
fits is decided by the input files' paths, sizes and modification times, so a stale table is never
read. A table built by :func:`extended_table` takes in new files without reading the old ones again.
"""

from __future__ import annotations

import hashlib
import os
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from boxoffice.session import checkpoint_root
from boxoffice.sources.warehouse import Change, Warehouse, bucket_of, storage, values_of


#: Raised whenever a rule that a derived table depends on changes, so that old copies aren't read.
RULES_VERSION = 6

_FILE = ["path", "length", "modificationTime"]

#: Landed bytes that a bucket of an extended table is made for, and the least number of buckets.
BUCKET_BYTES = 1 << 28
LEAST_BUCKETS = 16
#: The same for a table whose rows are merged bucket by bucket, so that a task sorts those of a bucket in memory.
MERGED_BUCKET_BYTES = 1 << 25


def input_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Path, length and modification time of every file under ``paths``; no content is read."""
    return spark.read.format("binaryFile").option("recursiveFileLookup", True).load(list(paths)).select(*_FILE)


def input_signature(spark: SparkSession, paths: Sequence[str]) -> str:
    """Hash of the names, sizes and modification times of every file under ``paths``."""
    hashes = [F.sum(F.xxhash64(F.lit(seed), *_FILE).cast("decimal(38,0)")) for seed in (1, 2)]
    found = input_files(spark, paths).agg(F.count("*"), *hashes).first()
    return hashlib.sha256(repr([sorted(paths), *map(str, found)]).encode()).hexdigest()[:24]


def derived_table(spark: SparkSession, name: str, inputs: Sequence[str],
                  build: Callable[[], DataFrame]) -> DataFrame:
    """Read derived table ``name`` for the current input files, building and writing it first
    when no complete copy exists."""
    folder = os.path.join(checkpoint_root(spark), "derived", f"{name}-v{RULES_VERSION}-{input_signature(spark, inputs)}")
    done, fs = storage(spark, os.path.join(folder, "_SUCCESS"))
    if not fs.exists(done):
        build().write.mode("overwrite").parquet(folder)
    return spark.read.parquet(folder)


def extended_table(spark: SparkSession, name: str, source: str, build: Callable[[DataFrame], DataFrame],
                   merge: Callable[[DataFrame], DataFrame], schema: StructType, keys: Sequence[str],
                   by_bucket: bool = False) -> DataFrame:
    """Read derived table ``name`` of the landed table ``source``, first taking in files that it lacks.

    ``build`` derives rows from landed ones (read with ``schema``) and ``merge`` reduces old and new rows with
    equal ``keys``. The table is stored in hash buckets of the keys, and new files rewrite only the buckets that
    their rows fall into. If a file taken in before was changed or removed, all files are read again. The list of
    files is committed with the rows, so readers never see one without the other.

    With ``by_bucket``, ``build`` leaves all merging to ``merge``. That one gets rows dealt by their column ``bucket`` and
    keeps it; if it groups by ``bucket`` and the keys, long rows are moved once for merging and writing.
    """
    key = hashlib.sha256(source.encode()).hexdigest()[:24]
    store = Warehouse(spark, os.path.join(checkpoint_root(spark), "derived", f"{name}-v{RULES_VERSION}-{key}"))
    landed = input_files(spark, [source])
    files, old = store.note("files"), False
    rows = spark.read.schema(schema).parquet(source)
    if files:
        known = spark.read.parquet(files)
        old = known.join(landed, _FILE, "left_anti").isEmpty()
        if old:
            # As many names as one load lands, which the scan of those files holds anyway.
            new = [r["path"] for r in landed.join(known, _FILE, "left_anti").select("path").collect()]
            if not new:
                return store.read(name).drop("bucket")
            rows = spark.read.schema(schema).parquet(*new)
    if old:
        buckets = int(store.note("buckets"))
        derived = _stored(build(rows).withColumn("bucket", bucket_of(keys, buckets)), store.path)
        touched = values_of(derived, "bucket")
        merged = store.read(name, touched).unionByName(derived)
        merged = merge(merged.repartition(buckets, "bucket") if by_bucket else merged.drop("bucket"))
    else:
        size = landed.agg(F.sum("length")).first()[0] or 0
        buckets = max(LEAST_BUCKETS, -(-size // (MERGED_BUCKET_BYTES if by_bucket else BUCKET_BYTES)))
        merged, touched = build(rows), store.parts(name)
        if by_bucket:
            merged = merge(merged.withColumn("bucket", bucket_of(keys, buckets)).repartition(buckets, "bucket"))
    files = os.path.join(store.path, "files", uuid.uuid4().hex)
    landed.write.parquet(files)
    merged = merged if by_bucket else merged.withColumn("bucket", bucket_of(keys, buckets))
    store.commit({name: Change(merged, "bucket", touched, dealt=by_bucket)},
                 notes={"files": files, "buckets": str(buckets)})
    return store.read(name).drop("bucket")


def _stored(rows: DataFrame, folder: str) -> DataFrame:
    path = os.path.join(folder, "taken-in", uuid.uuid4().hex)
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)
