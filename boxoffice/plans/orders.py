"""Jobs over landed ticket-API orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxoffice.functions.cities import canonicalize_city
from boxoffice.operators import archive as AR
from boxoffice.operators import dimensions as D
from boxoffice.operators import identities as ID
from boxoffice.operators import ingest as I
from boxoffice.operators import orders as O
from boxoffice.operators import sales as S
from boxoffice.operators import sheets as SH
from boxoffice.operators.marketing import plan_vs_fact as _plan_vs_fact
from boxoffice.plans import defaults as P
from boxoffice.plans.changes import marts
from boxoffice.sources.derived import derived_table, extended_table
from boxoffice.sources.tables import SCHEMAS, Tables
from boxoffice.sources.warehouse import Change


def current_copies(spark: SparkSession, root: str) -> DataFrame:
    """Newest typed copy of each paid order, shared by all reports; only newly landed files are typed."""
    return extended_table(spark, "current_order_copies", Tables(spark, root).path("order_payloads"),
                          O.typed_documents, O.current_copies, SCHEMAS["order_payloads"], ["order_id"], by_bucket=True)


def sales_rows(spark: SparkSession, root: str, ver: int = P.RUN_VERSION) -> DataFrame:
    """Current sales rows (one per paid order) read from the shared typed copies."""
    return O.sales_from_copies(current_copies(spark, root), ver)


_current = sales_rows


def ingest_order_payloads(spark: SparkSession, root: str, ver: int = P.RUN_VERSION) -> DataFrame:
    """Current sales rows: one per paid order from its newest landed copy."""
    return _current(spark, root, ver)


def sales_daily(spark: SparkSession, root: str) -> DataFrame:
    return S.sales_daily(_current(spark, root))


def sales_utm_daily(spark: SparkSession, root: str) -> DataFrame:
    return S.sales_utm_daily(_current(spark, root))


def sales_by_channel(spark: SparkSession, root: str) -> DataFrame:
    return S.sales_by_channel(S.sales_utm_daily(_current(spark, root)))


def calendar_daily_sales(spark: SparkSession, root: str) -> DataFrame:
    return S.with_calendar(S.sales_daily(_current(spark, root)))


def filter_sales_period(spark: SparkSession, root: str, period: str = P.PERIOD, as_of=P.AS_OF_DATE) -> DataFrame:
    return S.filter_period(S.sales_daily(_current(spark, root)), "sales_date", period, as_of)


def missing_dates(spark: SparkSession, root: str, start=P.RANGE_START, end=P.RANGE_END) -> DataFrame:
    return S.missing_dates(S.sales_daily(_current(spark, root)), "sales_date", start, end)


def top_events_by_tickets(spark: SparkSession, root: str) -> DataFrame:
    return S.top_events_by_tickets(S.sales_daily(_current(spark, root)))


def newest_orders_page(spark: SparkSession, root: str, limit: int = P.PAGE_LIMIT,
                       offset: int = P.PAGE_OFFSET) -> DataFrame:
    return S.newest_orders_page(_current(spark, root), limit, offset)


def profile_sales(spark: SparkSession, root: str) -> DataFrame:
    return S.profile_sales(_current(spark, root))


def utm_coverage(spark: SparkSession, root: str, as_of=P.AS_OF_DATE) -> DataFrame:
    return S.utm_coverage(_current(spark, root), as_of)


def duplicate_summary(spark: SparkSession, root: str) -> DataFrame:
    return S.duplicate_summary(O.landed_sales(Tables(spark, root).order_payloads))


def duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    return S.duplicate_keys(O.landed_sales(Tables(spark, root).order_payloads))


def order_staging_keys(spark: SparkSession, root: str) -> DataFrame:
    return O.staging_keys(Tables(spark, root).order_payloads)


def paid_orders_in_window(spark: SparkSession, root: str, as_of=P.AS_OF, watermark=None,
                          lookback_hours: int = P.LOOKBACK_HOURS) -> DataFrame:
    return O.paid_orders_in_window(Tables(spark, root).order_payloads, as_of, watermark, lookback_hours)


def ingest_run_counts(spark: SparkSession, root: str) -> DataFrame:
    return I.run_counts(I.run_tables(Tables(spark, root).order_payloads, P.RUN_VERSION))


def order_sale_time(spark: SparkSession, root: str) -> DataFrame:
    return O.order_parts(Tables(spark, root).order_payloads).select("payload", "raw_time", "sale_ts")


def order_event_and_city(spark: SparkSession, root: str) -> DataFrame:
    return O.order_parts(Tables(spark, root).order_payloads).select("payload", "event_id", "city")


def order_basket_totals(spark: SparkSession, root: str) -> DataFrame:
    return O.order_parts(Tables(spark, root).order_payloads).select("payload", "tickets_sold", "revenue")


def order_utm_tags(spark: SparkSession, root: str) -> DataFrame:
    return O.order_parts(Tables(spark, root).order_payloads).select(
        "payload", "utm_source", "utm_medium", "utm_campaign", "utm_content", "utm_term")


def canonical_city_names(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    raw = _current(spark, root).select(F.col("city").alias("raw_city")).filter("raw_city IS NOT NULL").distinct()
    return canonicalize_city(raw, "raw_city", t.city_aliases).select("raw_city", "city")


def normalize_buyers(spark: SparkSession, root: str) -> DataFrame:
    return D.normalize_buyers(Tables(spark, root).order_payloads)


def normalize_price_shades(spark: SparkSession, root: str) -> DataFrame:
    return D.normalize_price_shades(Tables(spark, root).order_payloads)


def normalize_promo_codes(spark: SparkSession, root: str) -> DataFrame:
    return D.normalize_promo_codes(Tables(spark, root).order_payloads)


def normalize_barcodes(spark: SparkSession, root: str) -> DataFrame:
    return D.normalize_barcodes(current_copies(spark, root))


def orders_gross_with_refunds(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return D.orders_with_refunds(current_copies(spark, root), t.event_records)


def mask_order_personal_data(spark: SparkSession, root: str) -> DataFrame:
    return D.mask_personal_data(Tables(spark, root).order_payloads)


def recent_event_totals(spark: SparkSession, root: str, as_of=P.AS_OF_DATE) -> DataFrame:
    t = Tables(spark, root)
    return S.recent_event_totals(S.sales_daily(_current(spark, root)), D.normalize_events(t.event_records), as_of)


def recent_sales_by_event(spark: SparkSession, root: str, as_of=P.AS_OF_DATE) -> DataFrame:
    t = Tables(spark, root)
    return S.recent_sales_by_event(S.sales_daily(_current(spark, root)), D.normalize_events(t.event_records), as_of)


def load_sales_plan(spark: SparkSession, root: str, ver: int = P.RUN_VERSION) -> DataFrame:
    """Store the landed plan as version ``ver`` of the plan table, beside earlier versions; returns this version."""
    store = marts(spark, root)
    store.commit({"sales_plan": Change(SH.load_sales_plan(Tables(spark, root).plan_rows, ver), "_ver", [ver])})
    return store.read("sales_plan", [ver])


def plan_vs_fact(spark: SparkSession, root: str) -> DataFrame:
    """How each event sold against plan per day and city."""
    t = Tables(spark, root)
    return _plan_vs_fact(SH.load_sales_plan(t.plan_rows, P.RUN_VERSION), S.sales_daily(_current(spark, root)))


def forecast_event_sales(spark: SparkSession, root: str, as_of=P.AS_OF_DATE) -> DataFrame:
    """Forecast of the final ticket sales of each coming event."""
    events = D.normalize_events(Tables(spark, root).event_records)
    return S.forecast_event_sales(S.sales_daily(_current(spark, root)), events, as_of)


def promo_code_results(spark: SparkSession, root: str) -> DataFrame:
    """What each promo code brought in, beside orders without one."""
    return S.promo_code_results(current_copies(spark, root), D.normalize_promo_codes(Tables(spark, root).order_payloads))


def client_orders(spark: SparkSession, root: str) -> DataFrame:
    """Current orders with their clients, read from the documents once per landed snapshot and shared."""
    return derived_table(spark, "orders_with_clients", [Tables(spark, root).path("order_payloads")],
                         lambda: ID.orders_with_clients(current_copies(spark, root)))


def buyer_map(spark: SparkSession, root: str) -> DataFrame:
    """Buyer id of every client id, written once per landed snapshot and shared."""
    return derived_table(spark, "buyers_of_clients", [Tables(spark, root).path("order_payloads")],
                         lambda: ID.buyers_of_clients(client_orders(spark, root)))


def buyer_identities(spark: SparkSession, root: str) -> DataFrame:
    """Purchases of each buyer over all client ids that share an e-mail or phone."""
    return ID.buyer_totals(client_orders(spark, root), buyer_map(spark, root))


def buyer_return_rates(spark: SparkSession, root: str) -> DataFrame:
    """How many buyers of each first month came back in later months, and what they spent."""
    return ID.buyer_return_rates(client_orders(spark, root), buyer_map(spark, root))


def sales_restatements(spark: SparkSession, root: str) -> DataFrame:
    """How each day's sales changed after they were first known, as late orders and refunds came in."""
    return S.sales_restatements(O.landed_sales(Tables(spark, root).order_payloads.dropDuplicates()))


def archive_order_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct order document in a uniform, masked form; unreadable ones go to a quarantine table.

    Both tables are stored and take in only newly landed files.
    """
    source, schema = Tables(spark, root).path("order_payloads"), SCHEMAS["order_payloads"]
    # Both tables mostly lack the same files, whose documents are then read once for the two.
    read: dict[tuple[str, ...], DataFrame] = {}

    def documents(landed: DataFrame) -> DataFrame:
        files = tuple(sorted(landed.inputFiles()))
        if files not in read:
            read[files] = AR.read_documents(landed)
        return read[files]

    extended_table(spark, "unreadable_orders", source, lambda rows: AR.unreadable_documents(documents(rows)), lambda rows: rows, schema, ["payload_hash"])
    return extended_table(spark, "archived_orders", source, lambda rows: AR.archived_documents(documents(rows)), AR.merged_archive, schema, ["payload_hash"])
