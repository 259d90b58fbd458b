"""Jobs that keep their results: what a second landing, a repeated run and another version change."""

import datetime as dt
import os
import shutil
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from boxoffice.operators import ads as A
from boxoffice.operators import sheets as SH
from boxoffice.plans import ads, changes, orders, reports
from boxoffice.sources.tables import SCHEMAS, Tables

@pytest.fixture
def root(data_dir):
    """A copy of some tables under a new path, which has no stored results yet."""
    folder = tempfile.mkdtemp(prefix="landed-test-")
    for name in ("ad_stats", "ad_catalog", "city_aliases", "order_changes", "plan_rows"):
        source = os.path.join(data_dir, "sf0.001", f"{name}.parquet")
        (shutil.copytree if os.path.isdir(source) else shutil.copy)(source, os.path.join(folder, f"{name}.parquet"))
    return folder


HEADER = ["date", "event_id", "city", "tickets_sold", "revenue"]


def land(spark, root, name, rows):
    spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.mode("append").parquet(f"{root}/{name}.parquet")


def sheet(export, day, *rows, name="sales", header=HEADER):
    """A made-up export of one sheet."""
    return [(export, name, dt.datetime(2025, 3, day), n, cells) for n, cells in enumerate([header, *rows])]


def values(df):
    return sorted(map(str, df.collect()))


def test_landed_sheets_are_merged_into_stored_sales(spark, monkeypatch):
    root = tempfile.mkdtemp(prefix="sheets-test-")
    land(spark, root, "sheet_rows", sheet(1, 2, ["2025-03-01", "7", "Msk", "2", "200"], ["2025-03-01", "8", "Msk", "1", "50"])
         + sheet(4, 1, ["2025-03-01", "7", "msk", "1", "1"]))
    first = reports.ingest_sheet_sales(spark, root)
    assert [(r["event_id"], r["tickets_sold"]) for r in first.orderBy("event_id").collect()] == [("7", 2), ("8", 1)]

    read = []
    typed = SH.typed_sheet_sales
    monkeypatch.setattr(SH, "typed_sheet_sales", lambda rows: (read.append(rows.count()), typed(rows))[1])
    # A later export corrects one row, an older one that comes late corrects nothing.
    land(spark, root, "sheet_rows", sheet(2, 3, ["2025-03-01", "7", "msk", "5", "500,50"]) + sheet(3, 1, ["2025-03-01", "8", "msk", "9", "9"]))
    for _ in range(2):
        got = reports.ingest_sheet_sales(spark, root)
        assert [(r["event_id"], r["tickets_sold"], r["revenue"]) for r in got.orderBy("event_id").collect()] == [
            ("7", 5, Decimal("500.50")), ("8", 1, Decimal("50.00"))]
    assert read == [4]
    assert values(got) == values(SH.current_sheet_sales(Tables(spark, root).sheet_rows))
    mart = reports.sales_mart_from_reports(spark, root)
    assert values(mart) == values(reports.sales_mart_from_reports(spark, root)) and mart.agg(F.sum("revenue")).first()[0] == 55050


def test_events_keep_the_name_of_one_sheet_and_the_seats_of_another(spark):
    root = tempfile.mkdtemp(prefix="sheets-test-")
    events = ["event_id", "event_name", "event_date", "city", "tickets_total", "tickets_left"]
    land(spark, root, "sheet_rows", sheet(1, 2, ["7", "Gala", "2025-05-01", "msk", "100", "90"], name="events", header=events))
    reports.ingest_sheet_events_inventory(spark, root)
    land(spark, root, "sheet_rows", sheet(2, 3, ["7", "msk", "100", "40"], ["9", "spb", "5", "5"], name="inventory",
                                          header=["event_id", "city", "tickets_total", "tickets_left"]))
    got = reports.ingest_sheet_events_inventory(spark, root)
    assert [tuple(r)[:6] for r in got.orderBy("event_id").collect()] == [
        ("7", "msk", "Gala", dt.date(2025, 5, 1), 100, 40), ("9", "spb", "", None, 5, 5)]


def test_every_plan_version_is_kept(spark, root):
    plans = [orders.load_sales_plan(spark, root, ver) for ver in (1, 2, 2)]
    sizes = [p.count() for p in plans]
    assert sizes[0] and len(set(sizes)) == 1 and plans[2].select("_ver").distinct().first()[0] == 2
    assert changes.marts(spark, root).read("sales_plan").count() == 2 * sizes[0]


def test_captures_are_logged_once_with_their_watermarks(spark, root):
    store = changes.marts(spark, root)
    as_of = dt.datetime(2025, 12, 28, 12)
    for _ in range(2):
        rows = changes.capture_order_changes(spark, root, as_of)
        ad_rows = ads.capture_ad_changes(spark, root, as_of.date())
    assert ad_rows.count() and store.read("ad_changes").count() == ad_rows.count()
    assert store.read("order_changes").count() == rows.count()
    assert store.note("ad_changes watermark") == "2025-12-27" and store.note("order_changes watermark") == "2025-12-28T10:30:00"
    # The next window begins at the watermark, so its first day comes again but is stored once.
    following = ads.capture_ad_changes(spark, root, as_of.date() + dt.timedelta(days=1), dt.date(2025, 12, 27))
    assert following.select("stat_date").distinct().count() == 2
    assert store.read("ad_changes").count() == ad_rows.union(following).distinct().count()


def test_refreshed_ads_mart_has_recent_days_from_all_fetches(spark, root):
    t, as_of = Tables(spark, root), dt.date(2025, 12, 28)
    mart = ads.refresh_ads_mart(spark, root, as_of)
    assert values(mart) == values(ads.refresh_ads_mart(spark, root, as_of))
    recent = F.col("stat_date") >= F.lit(as_of - dt.timedelta(days=3))
    full = A.ad_mart_rows(A.ad_stats_to_changes(t.ad_stats, t.ad_catalog), t.city_aliases)
    assert full.where(recent).count() and values(mart.where(recent)) == values(full.where(recent))
    # A month that is rebuilt leaves the other months of the stored mart alone.
    year = ads.ads_mart(spark, root)
    december = ads.ads_mart(spark, root, dt.date(2025, 12, 1), dt.date(2025, 12, 31))
    assert december.count() and values(december) == values(year.where(F.month("stat_date") == 12))
    assert changes.marts(spark, root).read("ads_mart").count() == year.count()
