"""Landed ticket-API response pages: one row per record.

A page file holds one JSON response. Records sit in a bare list, under ``data`` or
``results``, or a single record object sits under ``data``. Anything in a record list that is
not a JSON object is dropped. Each file is read whole (a page is bounded by the API's page
size) and files are spread over tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxoffice.functions import jsonvalues as J


def records_sql(doc: str) -> str:
    """``array<variant>`` of the records in a parsed page."""
    data = J.get(doc, "$.data")
    results = J.get(doc, "$.results")
    return (f"coalesce({J.elements(doc)}, {J.elements(data)}, {J.elements(results)}, "
            f"CASE WHEN {J.is_object(data)} THEN array({data}) END, CAST(array() AS ARRAY<VARIANT>))")


def read_api_pages(spark: SparkSession, path: str) -> DataFrame:
    """Rows ``(page, record)``: each JSON-object record of every page under ``path`` as JSON text."""
    pages = (spark.read.text(path, wholetext=True)
             .select(F.col("_metadata.file_path").alias("page"), F.try_parse_json("value").alias("_doc")))
    recs = pages.select("page", F.explode(J.col(records_sql("_doc"))).alias("_rec"))
    return recs.filter(J.col(J.is_object("_rec"))).select("page", F.to_json("_rec").alias("record"))


def pages_to_payloads(records: DataFrame, fetched_at) -> DataFrame:
    """Landed order rows (``fetched_at``, ``poll_id``, ``payload``) from page records of one poll."""
    return records.select(F.lit(fetched_at).cast("timestamp_ntz").alias("fetched_at"),
                          F.lit(None).cast("bigint").alias("poll_id"), F.col("record").alias("payload"))
