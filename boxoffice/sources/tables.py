"""Declared schemas of the landed raw tables and a reader that applies them.

Every table is one Parquet dataset named after the table under a root folder. Schemas are
declared, never inferred, so that a malformed file fails at read time and column pruning
reaches the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_TS = T.TimestampNTZType()

SCHEMAS: dict[str, T.StructType] = {
    "order_payloads": T.StructType([
        T.StructField("fetched_at", _TS), T.StructField("poll_id", T.LongType()),
        T.StructField("payload", T.StringType())]),
    "event_records": T.StructType([
        T.StructField("event_id", T.LongType()), T.StructField("name", T.StringType()),
        T.StructField("city", T.StringType()), T.StructField("start_date", T.StringType()),
        T.StructField("finish_date", T.StringType()),
        T.StructField("shows", T.ArrayType(T.StructType([
            T.StructField("id", T.StringType()), T.StructField("show_id", T.StringType())]))),
        T.StructField("tickets_total", T.StringType()), T.StructField("fetched_at", _TS)]),
    "seat_maps": T.StructType([
        T.StructField("event_id", T.LongType()), T.StructField("show_id", T.LongType()),
        T.StructField("tier", T.IntegerType()), T.StructField("fetched_at", _TS),
        T.StructField("payload", T.StringType())]),
    "order_changes": T.StructType([
        T.StructField("id", T.LongType()), T.StructField("event_id", T.LongType()),
        T.StructField("event_date", T.StringType()), T.StructField("city", T.StringType()),
        T.StructField("tickets_count", T.IntegerType()),
        T.StructField("total_amount", T.DecimalType(18, 2)),
        T.StructField("refund_amount", T.DecimalType(18, 2)),
        T.StructField("currency", T.StringType()), T.StructField("status", T.StringType()),
        T.StructField("updated_at", _TS), T.StructField("fetched_at", _TS)]),
    "ad_catalog": T.StructType([
        T.StructField("ad_id", T.LongType()), T.StructField("campaign_id", T.LongType()),
        T.StructField("campaign_name", T.StringType()), T.StructField("name", T.StringType()),
        T.StructField("link_url", T.StringType()), T.StructField("cities", T.StringType()),
        T.StructField("account", T.StringType()), T.StructField("fetched_at", _TS)]),
    "ad_stats": T.StructType([
        T.StructField("ad_id", T.LongType()), T.StructField("account", T.StringType()),
        T.StructField("fetched_at", _TS),
        T.StructField("stats", T.ArrayType(T.StructType([
            T.StructField("day", T.StringType()), T.StructField("spent", T.StringType()),
            T.StructField("clicks", T.LongType()), T.StructField("impressions", T.LongType())])))]),
    "ad_report_lines": T.StructType([
        T.StructField("report_id", T.LongType()), T.StructField("account", T.StringType()),
        T.StructField("fetched_at", _TS), T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType())]),
    "sheet_rows": T.StructType([
        T.StructField("export_id", T.LongType()), T.StructField("sheet", T.StringType()),
        T.StructField("exported_at", _TS), T.StructField("row_no", T.IntegerType()),
        T.StructField("cells", T.ArrayType(T.StringType()))]),
    "plan_rows": T.StructType([
        T.StructField("file_name", T.StringType()), T.StructField("line_no", T.IntegerType()),
        T.StructField("sales_date", T.StringType()), T.StructField("event_id", T.StringType()),
        T.StructField("city", T.StringType()), T.StructField("plan_tickets", T.StringType()),
        T.StructField("plan_revenue", T.StringType())]),
    "mail_messages": T.StructType([
        T.StructField("message_id", T.StringType()), T.StructField("internal_date", T.StringType()),
        T.StructField("payload", T.StringType())]),
    "job_runs": T.StructType([
        T.StructField("job", T.StringType()), T.StructField("run_id", T.StringType()),
        T.StructField("started_at", _TS), T.StructField("finished_at", _TS),
        T.StructField("status", T.StringType()), T.StructField("rows_processed", T.LongType()),
        T.StructField("message", T.StringType()), T.StructField("metrics", T.StringType())]),
    "city_aliases": T.StructType([
        T.StructField("alias", T.StringType()), T.StructField("city", T.StringType())]),
}


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read landed table ``name`` from ``root`` with its declared schema."""
    path = os.path.join(root, f"{name}.parquet")
    return spark.read.schema(SCHEMAS[name]).parquet(path)


class Tables:
    """Lazy accessor for the landed tables under one root: ``Tables(spark, root).order_payloads``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def path(self, name: str) -> str:
        return os.path.join(self.root, f"{name}.parquet")

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)
