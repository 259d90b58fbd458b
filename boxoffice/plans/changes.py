"""Jobs over the order change log and the sales mart kept from it."""

from __future__ import annotations

import datetime as dt
import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxoffice.operators import changes as C
from boxoffice.plans import defaults as P
from boxoffice.session import checkpoint_root
from boxoffice.sources.tables import Tables
from boxoffice.sources.warehouse import Change, Warehouse, replace_date_range, replace_dates, values_of


def marts(spark: SparkSession, root: str) -> Warehouse:
    """The stored marts of the landed tables under ``root``."""
    return Warehouse(spark, os.path.join(checkpoint_root(spark), "marts", hashlib.sha256(root.encode()).hexdigest()[:24]))


def _changes(spark, root):
    return C.orders_to_changes(Tables(spark, root).order_changes)


def _state(spark, root):
    return C.live_orders(C.orders_to_changes(Tables(spark, root).order_changes, distinct=False))


def sales_mart(spark: SparkSession, root: str) -> DataFrame:
    """The sales mart over all event dates."""
    return C.rebuild_sales_mart(_state(spark, root))


def capture_order_changes(spark: SparkSession, root: str, as_of=P.AS_OF, watermark=None) -> DataFrame:
    """Changes of orders updated in the capture window, also appended to the stored log with the next watermark."""
    return C.store_capture(Tables(spark, root).order_changes, marts(spark, root), as_of, watermark)


def resolve_order_changes(spark: SparkSession, root: str) -> DataFrame:
    return _state(spark, root).select("event_date", "event_id", "city", "order_id", "tickets_sold",
                                      "net_revenue", "currency", "_ver")


def rebuild_sales_mart(spark: SparkSession, root: str, start=P.RANGE_START, end=P.RANGE_END) -> DataFrame:
    """Rebuild a date range of the stored sales mart; returns the range."""
    mart = replace_date_range(marts(spark, root), "sales_mart", C.rebuild_sales_mart(_state(spark, root), start, end), "event_date", start, end)
    return mart.filter(F.col("event_date").between(F.lit(start), F.lit(end)))


def refresh_sales_mart(spark: SparkSession, root: str, as_of=P.AS_OF_DATE, days: int = 3) -> DataFrame:
    """Refresh the stored mart, last built ``days`` days before ``as_of`` from the changes loaded by then.

    Every event date from then on that has changes is rebuilt; all of them appear in one commit.
    """
    changes = C.orders_to_changes(Tables(spark, root).order_changes, distinct=False)
    store, since = marts(spark, root), as_of - dt.timedelta(days=days)
    early = changes.filter(F.col("_loaded_at") < F.lit(dt.datetime.combine(since, dt.time())).cast("timestamp_ntz"))
    stale = C.rebuild_sales_mart(C.live_orders(early)).withColumn("month", F.trunc("event_date", "month"))
    store.commit({"refreshed_sales_mart": Change(stale, "month", store.parts("refreshed_sales_mart"))})
    touched = C.touched_dates(changes, "event_date", since)
    fresh = C.mart_rows(C.live_orders(changes.join(touched, "event_date", "left_semi")))
    return replace_dates(store, "refreshed_sales_mart", fresh, "event_date", values_of(touched, "event_date"))


def reconcile_layers(spark: SparkSession, root: str) -> DataFrame:
    state = _state(spark, root)
    return C.reconcile(state, C.rebuild_sales_mart(state))


def sales_by_city_30d(spark: SparkSession, root: str, as_of=P.AS_OF_DATE) -> DataFrame:
    return C.sales_by_city(_state(spark, root), as_of)


def expire_staging_rows(spark: SparkSession, root: str, as_of=P.AS_OF) -> DataFrame:
    changes = C.orders_to_changes(Tables(spark, root).order_changes, distinct=False)
    return C.expire_rows(changes, "_loaded_at", as_of).select(*C.CHANGE_COLUMNS)


def apply_city_aliases(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return C.city_alias_table(t.order_changes, "city", t.city_aliases)


def bi_sales_daily(spark: SparkSession, root: str) -> DataFrame:
    return C.bi_sales_daily(sales_mart(spark, root), Tables(spark, root).city_aliases)


def event_refunds(spark: SparkSession, root: str) -> DataFrame:
    """Refund rate of every event."""
    return C.event_refunds(Tables(spark, root).order_changes)


def mart_incremental_vs_full(spark: SparkSession, root: str, as_of=P.AS_OF_DATE) -> DataFrame:
    """Event dates on which a daily refreshed sales mart differs from a full rebuild."""
    changes = C.orders_to_changes(Tables(spark, root).order_changes, distinct=False)
    return C.incremental_against_full(changes, as_of)


def backfill_missed_changes(spark: SparkSession, root: str, first_run=P.FIRST_CAPTURE, as_of=P.AS_OF) -> DataFrame:
    """Order changes that arrived after every capture window that would have held them."""
    return C.missed_changes(Tables(spark, root).order_changes, first_run, as_of)
