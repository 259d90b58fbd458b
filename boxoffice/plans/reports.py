"""Jobs over spreadsheet exports and mailed reports."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxoffice.operators import catalogue as CT
from boxoffice.operators import dimensions as D
from boxoffice.operators import mail as ML
from boxoffice.operators import sales as S
from boxoffice.operators import sheets as SH
from boxoffice.plans import defaults as P
from boxoffice.plans.changes import marts
from boxoffice.plans.orders import sales_rows
from boxoffice.session import checkpoint_root
from boxoffice.sources.derived import extended_table, input_signature
from boxoffice.sources.tables import SCHEMAS, Tables
from boxoffice.sources.warehouse import Warehouse, replace_date_range


def sheet_sales(t: Tables) -> DataFrame:
    """Stored current sales of all landed sheets, shared by all reports; only newly landed exports are merged in."""
    return SH.reported_sales(extended_table(t.spark, "sheet_sales", t.path("sheet_rows"),
                                            lambda rows: SH.newest_sheet_sales(SH.typed_sheet_sales(rows)), SH.newest_sheet_sales,
                                            SCHEMAS["sheet_rows"], SH.SALES_KEYS))


def sheet_events(t: Tables) -> DataFrame:
    """Stored current event rows of all landed sheets, kept like :func:`sheet_sales`."""
    return SH.reported_events(extended_table(t.spark, "sheet_events", t.path("sheet_rows"),
                                             lambda rows: SH.newest_sheet_events(SH.typed_sheet_events(rows)), SH.newest_sheet_events,
                                             SCHEMAS["sheet_rows"], SH.EVENT_KEYS))


def ingest_sheet_sales(spark: SparkSession, root: str) -> DataFrame:
    """Archive newly landed sheet rows and merge their sales into the stored ones; returns all current sales."""
    t = Tables(spark, root)
    extended_table(spark, "archived_sheet_rows", t.path("sheet_rows"), SH.archived_sheet_rows, SH.first_archived, SCHEMAS["sheet_rows"], ["row_hash"])
    return sheet_sales(t)


def ingest_sheet_events_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Merge the events and seat numbers of newly landed sheets into the stored ones; returns all current rows."""
    return sheet_events(Tables(spark, root))


def validate_sheet_contract(spark: SparkSession, root: str) -> DataFrame:
    return SH.validate_sheet_contract(Tables(spark, root).sheet_rows)


def insert_new_sheet_rows(spark: SparkSession, root: str) -> DataFrame:
    """Insert-new-only load of every export against an empty store."""
    stored = spark.createDataFrame([], "dedup_key string")
    return SH.insert_new_sheet_rows(Tables(spark, root).sheet_rows, stored)


def type_sales_feed(spark: SparkSession, root: str) -> DataFrame:
    return SH.type_sales_feed(Tables(spark, root).sheet_rows)


def check_rules(spark: SparkSession, root: str, as_of=P.AS_OF_DATE) -> DataFrame:
    return SH.check_rules(sheet_sales(Tables(spark, root)), as_of)


def sales_breakdown(spark: SparkSession, root: str) -> DataFrame:
    return SH.sales_breakdown(sheet_sales(Tables(spark, root)))


def sales_totals_by_level(spark: SparkSession, root: str) -> DataFrame:
    """Reported sales overall, per currency, per day, and per day and city."""
    return SH.sales_totals_by_level(sheet_sales(Tables(spark, root)))


def merge_event_catalogue(spark: SparkSession, root: str) -> DataFrame:
    """Newest known value of every column of each event, over the ticket API and the sheets.

    Both sources are merged into a stored catalogue, which a repeated run leaves as it is.
    """
    t = Tables(spark, root)
    # Canonical cities depend on the aliases, so each state of these has a catalogue of its own.
    key = input_signature(spark, [t.path("city_aliases")])
    source = hashlib.sha256(root.encode()).hexdigest()[:24]
    store = Warehouse(spark, os.path.join(checkpoint_root(spark), "catalogues", f"{source}-{key}"))
    CT.merge_into(store, CT.record_entries(t.event_records, t.city_aliases))
    CT.merge_into(store, CT.sheet_entries(t.sheet_rows, t.city_aliases))
    return CT.stored_catalogue(store)


def sales_mart_from_reports(spark: SparkSession, root: str, start=P.RANGE_START, end=P.RANGE_END) -> DataFrame:
    """Rebuild a date range of the stored mart of reported sales; returns the range."""
    rows = SH.sales_mart_from_reports(sheet_sales(Tables(spark, root)), start, end)
    mart = replace_date_range(marts(spark, root), "reported_sales_mart", rows, "sales_date", start, end)
    return mart.filter(F.col("sales_date").between(F.lit(start), F.lit(end)))


def extracted_mail_rows(t: Tables) -> DataFrame:
    """Table rows of every mailed report, stored and shared by all reports; only newly landed files are read."""
    return extended_table(t.spark, "mail_table_rows", t.path("mail_messages"), ML.mail_table_rows,
                          lambda rows: rows.dropDuplicates(["message_id", "table_no", "row_no"]), SCHEMAS["mail_messages"], ["message_id"])


def mail_reports(t: Tables) -> DataFrame:
    return ML.ingest_mail_reports(t.mail_messages, extracted_mail_rows(t))


def mail_table_rows(spark: SparkSession, root: str) -> DataFrame:
    return extracted_mail_rows(Tables(spark, root)).drop("internal_date", "message_id")


def ingest_mail_reports(spark: SparkSession, root: str) -> DataFrame:
    return mail_reports(Tables(spark, root))


def combined_sales(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return ML.combined_sales(mail_reports(t), sheet_sales(t))


def unify_event_sales(spark: SparkSession, root: str) -> DataFrame:
    """One sales figure per event: the ticket API's, else the sheets', else the mailed reports'."""
    t = Tables(spark, root)
    return S.unify_event_sales(S.sales_daily(sales_rows(spark, root)), sheet_sales(t),
                               mail_reports(t), D.normalize_events(t.event_records))
