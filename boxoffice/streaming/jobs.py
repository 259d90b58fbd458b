"""Streaming jobs over landed files.

Each job reads a folder of landed Parquet files as a stream and keeps its state in the tables it
writes, so that it survives stops and restarts from its checkpoint. Per-batch writes are
idempotent: a replayed batch id overwrites its own output instead of adding to it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boxoffice.operators import changes as C
from boxoffice.operators import orders as O
from boxoffice.sources import writers as W
from boxoffice.sources.tables import SCHEMAS

INTAKE_KEYS = ["order_id", "event_id", "sale_ts", "revenue"]
INTAKE_COLUMNS = ["order_id", "event_id", "city", "sale_ts", "tickets_sold", "revenue", "currency", "fetched_at"]


def read_stream(spark: SparkSession, path: str, table: str, files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def _new_rows(batch: DataFrame, out_path: str, batch_id: int) -> DataFrame:
    """Sales rows of a batch whose tuple no other batch has emitted, each with its earliest fetch.

    What an earlier attempt at this batch wrote is about to be replaced, so it doesn't count.
    """
    # A landed file is read by few tasks, and typing costs far more than reading: equal documents are
    # reduced first, which also deals them out over all tasks. Typed rows are stored, not derived at each use.
    documents = batch.groupBy("payload").agg(F.min("fetched_at").alias("fetched_at"))
    first = O.landed_sales(documents).groupBy(*INTAKE_KEYS).agg(
        F.min_by(F.struct("city", "tickets_sold", "currency", "fetched_at"), F.col("fetched_at")).alias("r"))
    first = W.staged(first.select(*INTAKE_KEYS, "r.*"), "typed-batch")
    spark = batch.sparkSession
    if W.table_exists(spark, out_path):
        # Only emitted keys that occur in this batch are needed. The batch is small next to the
        # stored table, so adaptive execution broadcasts its keys after measuring them and
        # falls back to a shuffle join when a batch is large.
        seen = spark.read.parquet(out_path).filter(F.col("_batch") != batch_id).select(*INTAKE_KEYS)
        seen = seen.join(first.select(*INTAKE_KEYS), INTAKE_KEYS, "left_semi")
        first = first.join(seen, INTAKE_KEYS, "left_anti")
    return first.select(*INTAKE_COLUMNS)


def stream_order_intake(spark: SparkSession, source: str, out_path: str, checkpoint: str,
                        files_per_batch: int | None = 1) -> None:
    """Continuous intake: each landed row becomes a sales row unless its tuple was seen before.

    Without ``files_per_batch``, all files that landed since the last run make one batch.

    Runs until the files present at start are processed (``availableNow``). Each batch writes
    to its own ``_batch`` partition with overwrite, so a replayed batch replaces itself.
    """
    def per_batch(batch: DataFrame, batch_id: int) -> None:
        new = _new_rows(batch, out_path, batch_id).withColumn("_batch", F.lit(batch_id))
        W.replace_partitions(new, out_path, "_batch",
                             spark.createDataFrame([(batch_id,)], "_batch int"))

    q = (read_stream(spark, source, "order_payloads", files_per_batch).writeStream
         .foreachBatch(per_batch).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()


def read_intake(spark: SparkSession, out_path: str) -> DataFrame:
    return W.read_table_rows(spark, out_path).select(*INTAKE_COLUMNS)


def stream_recent_sales(spark: SparkSession, intake_path: str, out_path: str, checkpoint: str,
                        as_of: dt.date) -> None:
    """Running totals per event and city of sales rows from ``as_of - 14`` days (midnight).

    Totals are kept for each intake batch. New files tell which intake batches were written, and
    the totals of those are computed anew from the stored rows, so an intake batch that is
    written again replaces its totals. :func:`read_recent_sales` adds the batches up.
    """
    since = dt.datetime.combine(as_of - dt.timedelta(days=14), dt.time())
    schema = spark.read.parquet(intake_path).schema

    def per_batch(files: DataFrame, batch_id: int) -> None:
        written = files.select("_batch").distinct()
        rows = W.read_table_rows(spark, intake_path).join(written, "_batch", "left_semi")
        totals = (rows.filter(F.col("sale_ts") >= F.lit(since).cast("timestamp_ntz"))
                  .groupBy("_batch", "event_id", "city").agg(*_totals("sale_ts")))
        W.replace_partitions(totals, out_path, "_batch", written)

    # A listed file may be gone when its intake batch was written again; the new file follows.
    files = spark.readStream.schema(schema).option("ignoreMissingFiles", True).parquet(intake_path)
    q = (files.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()


def _totals(last: str) -> list[Column]:
    return [F.sum("tickets_sold").cast("bigint").alias("tickets_sold"),
            F.sum("revenue").cast("decimal(18,2)").alias("revenue"),
            F.max(last).alias("last_sale_ts")]


def read_recent_sales(spark: SparkSession, out_path: str) -> DataFrame:
    """The totals that :func:`stream_recent_sales` keeps, one row per event and city."""
    return W.read_table_rows(spark, out_path).groupBy("event_id", "city").agg(*_totals("last_sale_ts"))


def stream_changes_to_mart(spark: SparkSession, source: str, log_path: str, mart_path: str,
                           checkpoint: str, files_per_batch: int | None = 1) -> None:
    """Append change rows as they arrive and refresh the mart dates each batch touches.

    The change log is the state: the touched dates are recomputed from every change stored so
    far, so late updates and deletes correct their date however late they come. The batch's
    change rows go to their own ``_batch`` partition with overwrite, and the mart dates are
    replaced whole, so a replayed batch changes nothing.
    """
    def per_batch(batch: DataFrame, batch_id: int) -> None:
        rows = C.orders_to_changes(batch).withColumn("_batch", F.lit(batch_id))
        W.replace_partitions(rows, log_path, "_batch", spark.createDataFrame([(batch_id,)], "_batch int"))
        log = W.read_table_rows(spark, log_path)
        touched = rows.select("event_date").distinct()
        fresh = C.mart_rows(C.live_orders(log.join(touched, "event_date", "left_semi")))
        W.replace_partitions(fresh, mart_path, "event_date", touched)

    q = (read_stream(spark, source, "order_changes", files_per_batch).writeStream
         .foreachBatch(per_batch).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()


def read_mart(spark: SparkSession, mart_path: str) -> DataFrame:
    return W.read_table_rows(spark, mart_path).select(*C.MART_COLUMNS)


def fetch_slices(df: DataFrame, ts_col: str, slices: int) -> list[DataFrame]:
    """The rows of ``df`` in ``slices`` parts of about equal size that follow each other in ``ts_col``.

    The bounds come from approximate quantiles (``slices - 1`` numbers reach the driver).
    """
    millis = C.epoch_millis(F.col(ts_col))
    probs = [i / slices for i in range(1, slices)]
    bounds = df.select(millis.alias("_m")).approxQuantile("_m", probs, 0.001) if slices > 1 else []
    edges = [None, *bounds, None]
    parts = []
    for lo, hi in zip(edges[:-1], edges[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (millis > F.lit(lo))
        if hi is not None:
            cond = cond & (millis <= F.lit(hi))
        parts.append(df.filter(cond))
    return parts


def land_in_order(df: DataFrame, path: str, ts_col: str, slices: int) -> None:
    """Land a small table as one file for each slice in ``ts_col`` order, as a poller would.

    Each file is written by its own job, so file times follow the column's order.
    """
    for part in fetch_slices(df, ts_col, slices):
        part.coalesce(1).write.mode("append").parquet(path)
