"""Writers of streamed tables, archives, CSV exports and the run log.

Tables are Parquet folders partitioned by a date or batch column. Replacing a date range rewrites
only the partitions it touches, with dynamic partition overwrite: new files are written beside the
table and take the old ones' place when the job commits, so a job may read the table it replaces
partitions of. Every touched partition also gets a tombstone row (all keys NULL, ``_tombstone``
true), so that one left without rows is replaced too; :func:`read_table_rows` drops tombstones.
Rows are rebalanced over tasks before a write, which splits a partition value that holds many rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxoffice.session import scratch_path

TOMBSTONE = "_tombstone"


def table_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p)


def read_table_rows(spark: SparkSession, path: str) -> DataFrame:
    """Rows of a partitioned warehouse table, tombstones removed."""
    df = spark.read.parquet(path)
    if TOMBSTONE in df.columns:
        df = df.filter(~F.coalesce(F.col(TOMBSTONE), F.lit(False))).drop(TOMBSTONE)
    return df


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once under the checkpoint root and read back, for jobs that use it several times."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def replace_partitions(df: DataFrame, path: str, partition_col: str, touched: DataFrame) -> None:
    """Replace the partitions listed in ``touched`` (one column, ``partition_col``) with ``df``'s rows.

    Touched values without rows read back empty. Other partitions are not rewritten. Replaying
    the same call gives the same table.
    """
    rows = df.withColumn(TOMBSTONE, F.lit(False))
    stones = touched.distinct().withColumn(TOMBSTONE, F.lit(True))
    (rows.unionByName(stones, allowMissingColumns=True).hint("rebalance", partition_col)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition_col).parquet(path))


def archive_raw(df: DataFrame, source: str, tab: str, as_of: dt.datetime) -> DataFrame:
    """Each input row as JSON with its origin, SHA-256 hash and ingest time."""
    payload = F.to_json(F.struct(*sorted(df.columns)))
    return df.select(F.lit(source).alias("source"), F.lit(tab).alias("tab"), payload.alias("raw"),
                     F.sha2(payload, 256).alias("row_hash"),
                     F.lit(as_of).cast("timestamp_ntz").alias("ingested_at"))


def export_csv(df: DataFrame, path: str, columns: Sequence[str]) -> None:
    """UTF-8 CSV with a header in the given column order."""
    df.select(*columns).write.mode("overwrite").option("header", True).option("encoding", "UTF-8").csv(path)


RUN_COLUMNS = ("job string, run_id string, started_at timestamp_ntz, finished_at timestamp_ntz, "
               "status string, rows_processed bigint, message string, metrics string")


def log_run(spark: SparkSession, path: str, job: str, run_id: str, started: dt.datetime,
            finished: dt.datetime, status: str, rows: int, message: str, metrics: str) -> None:
    spark.createDataFrame([(job, run_id, started, finished, status, rows, message, metrics)],
                          RUN_COLUMNS).write.mode("append").parquet(path)
