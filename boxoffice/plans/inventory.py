"""Jobs over event records and seat maps."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from boxoffice.operators import dimensions as D
from boxoffice.operators import inventory as INV
from boxoffice.operators import sales as S
from boxoffice.plans import defaults as P
from boxoffice.plans.orders import current_copies, sales_rows
from boxoffice.plans.reports import sheet_events
from boxoffice.sources.derived import extended_table
from boxoffice.sources.tables import SCHEMAS, Tables


def normalize_events(spark: SparkSession, root: str) -> DataFrame:
    return D.normalize_events(Tables(spark, root).event_records)


def counted_maps(t: Tables) -> DataFrame:
    """Every seat map with its seat counts, stored and shared by all reports; only newly landed files are walked."""
    return extended_table(t.spark, "counted_seat_maps", t.path("seat_maps"), INV.count_seats, lambda rows: rows,
                          SCHEMAS["seat_maps"], ["event_id"])


def count_seats(spark: SparkSession, root: str) -> DataFrame:
    return counted_maps(Tables(spark, root)).select(
        "event_id", "show_id", "tier", "fetched_at", "seats_total", "seats_free")


def ingest_event_inventory(spark: SparkSession, root: str, as_of=P.AS_OF) -> DataFrame:
    t = Tables(spark, root)
    return INV.inventory_snapshot(t.event_records, t.seat_maps, as_of, counted_maps(t))


def inventory_history(spark: SparkSession, root: str) -> DataFrame:
    """Seat counts of every event at each time its seat maps were fetched."""
    t = Tables(spark, root)
    return INV.inventory_history(t.event_records, counted_maps(t))


def sell_through(spark: SparkSession, root: str, as_of=P.AS_OF) -> DataFrame:
    return INV.sell_through(ingest_event_inventory(spark, root, as_of))


def capacity_inventory(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return INV.capacity_inventory(current_copies(spark, root), t.seat_maps, counted_maps(t))


def event_dashboard(spark: SparkSession, root: str, as_of=P.AS_OF_DATE) -> DataFrame:
    t = Tables(spark, root)
    daily = S.sales_daily(sales_rows(spark, root))
    end_of_day = dt.datetime.combine(as_of, dt.time(23, 59, 59, 999999))
    inventory = INV.inventory_snapshot(t.event_records, t.seat_maps, end_of_day, counted_maps(t))
    return INV.event_dashboard(daily, inventory, D.normalize_events(t.event_records), as_of)


def sales_with_inventory(spark: SparkSession, root: str, as_of=P.AS_OF_DATE) -> DataFrame:
    t = Tables(spark, root)
    daily = S.sales_daily(sales_rows(spark, root))
    return INV.sales_with_inventory(daily, sheet_events(t), as_of)
