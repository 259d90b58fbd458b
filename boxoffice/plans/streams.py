"""Streaming jobs run over a landed copy of the tables, to completion (``availableNow``).

Each job lands the input table in fetch order, slice by slice, in a fresh folder under the session's
checkpoint root. After each slice the stream goes on from its checkpoint and takes in what is new, so
that all tasks share the work of a slice. The final output table is returned.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from boxoffice.plans import defaults as P
from boxoffice.session import scratch_path
from boxoffice.sources.tables import Tables
from boxoffice.streaming import jobs as ST

#: Number of slices in fetch order that the copy lands in.
LANDED_SLICES = 8


def _follow(spark: SparkSession, root: str, table: str, take_in: Callable[[str], None]) -> None:
    """Land ``table`` slice by slice and call ``take_in`` with the folder after each slice."""
    folder = scratch_path(spark, f"landed-{table}")
    for part in ST.fetch_slices(getattr(Tables(spark, root), table), "fetched_at", LANDED_SLICES):
        part.write.mode("append").parquet(folder)
        take_in(folder)


def _intake(spark, root) -> str:
    work = scratch_path(spark, "intake")
    out = os.path.join(work, "sales")
    _follow(spark, root, "order_payloads", lambda src: ST.stream_order_intake(
        spark, src, out, os.path.join(work, "checkpoint"), files_per_batch=None))
    return out


def stream_order_intake(spark: SparkSession, root: str) -> DataFrame:
    return ST.read_intake(spark, _intake(spark, root))


def stream_recent_sales(spark: SparkSession, root: str, as_of=P.AS_OF_DATE) -> DataFrame:
    intake = _intake(spark, root)
    work = scratch_path(spark, "recent")
    out = os.path.join(work, "totals")
    ST.stream_recent_sales(spark, intake, out, os.path.join(work, "checkpoint"), as_of)
    return ST.read_recent_sales(spark, out)


def stream_changes_to_mart(spark: SparkSession, root: str) -> DataFrame:
    work = scratch_path(spark, "cdc")
    _follow(spark, root, "order_changes", lambda src: ST.stream_changes_to_mart(
        spark, src, os.path.join(work, "log"), os.path.join(work, "mart"), os.path.join(work, "checkpoint"), files_per_batch=None))
    return ST.read_mart(spark, os.path.join(work, "mart"))
