"""The merged event catalogue and totals at several levels on small made-up rows."""

import datetime as dt
import os
import random
import tempfile
from decimal import Decimal

from boxoffice.operators import catalogue as C
from boxoffice.operators.sheets import sales_totals_by_level
from boxoffice.plans import reports
from boxoffice.sources.tables import SCHEMAS
from boxoffice.sources.warehouse import Warehouse

DAY = dt.datetime(2025, 3, 1)


def _sources(spark):
    records = [(1, " Gala ", "Msk", "2025-04-01", "", [], "100", DAY), (1, None, "-", "x", "02.04.2025", [], "many", DAY + dt.timedelta(days=2)),
               (2, "A", None, None, None, [], None, DAY), (2, "B", None, None, None, [], None, DAY), (None, "C", None, None, None, [], None, DAY)]
    sheets = [(7, "events", DAY, 0, ["Event_ID ", "event_name", "event_date", "city", "tickets_total"]),
              (7, "events", DAY, 1, ["2", "Z", "5.4.2025", "spb", "0"]), (7, "events", DAY, 2, [" 3 ", "-", "", "...", "1 200,9"]),
              (8, "inventory", DAY + dt.timedelta(days=1), 0, ["event_id", "city", "tickets_total"]),
              (8, "inventory", DAY + dt.timedelta(days=1), 1, ["1", "Питер", "-"]), (8, "inventory", DAY + dt.timedelta(days=1), 2, ["", "x", "5"])]
    aliases = spark.createDataFrame([("msk", "москва"), ("spb", "питер")], SCHEMAS["city_aliases"])
    return (C.record_entries(spark.createDataFrame(records, SCHEMAS["event_records"]), aliases),
            C.sheet_entries(spark.createDataFrame(sheets, "export_id long, sheet string, exported_at timestamp_ntz, row_no int, cells array<string>"), aliases))


def test_catalogue_keeps_the_newest_known_values_in_any_order(spark):
    batches = _sources(spark)
    day = dt.timedelta(days=1)
    want = {("1", "Gala", "питер", dt.date(2025, 4, 1), dt.date(2025, 4, 2), 100, DAY + 2 * day),
            ("2", "B", "питер", dt.date(2025, 4, 5), None, 0, DAY), ("3", None, None, None, None, 1200, DAY)}
    for seed in range(2):
        store = Warehouse(spark, os.path.join(tempfile.mkdtemp(prefix="catalogue-test-"), "wh"))
        for batch in random.Random(seed).sample(batches * 2, 4):
            C.merge_into(store, batch)
        got = C.stored_catalogue(store)
        assert got.columns == ["event_id", "event_name", "city", "start_date", "end_date", "tickets_total", "last_seen"]
        assert {tuple(r) for r in got.collect()} == want and got.count() == 3


def test_totals_add_up_at_every_level(spark):
    d1, d2 = dt.date(2025, 1, 1), dt.date(2025, 1, 2)
    rows = [(d1, "a", "RUB", "1", 2, 10, 1), (d1, "b", "RUB", "1", 1, 5, 0), (d2, "a", "USD", "2", 4, 7, 7)]
    schema = "sales_date date, city string, currency string, event_id string, tickets_sold bigint, revenue decimal(18,2), refunds decimal(18,2)"
    sales = spark.createDataFrame([(*r[:5], Decimal(r[5]), Decimal(r[6])) for r in rows], schema)
    got = {tuple(r) for r in sales_totals_by_level(sales).collect()}
    assert got == {("all", None, None, None, 3, 7, 22, 14, 2), ("currency", None, None, "RUB", 2, 3, 15, 14, 1), ("currency", None, None, "USD", 1, 4, 7, 0, 1),
                   ("day", d1, None, None, 2, 3, 15, 14, 1), ("day", d2, None, None, 1, 4, 7, 0, 1), ("day_city", d1, "a", None, 1, 2, 10, 9, 1),
                   ("day_city", d1, "b", None, 1, 1, 5, 5, 1), ("day_city", d2, "a", None, 1, 4, 7, 0, 1)}
    assert [tuple(r) for r in sales_totals_by_level(sales.limit(0)).collect()] == [("all", None, None, None, 0, 0, 0, 0, 0)]


def test_stored_catalogue_is_the_same_after_a_second_run(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    first, again = (sorted(map(str, reports.merge_event_catalogue(spark, root).collect())) for _ in range(2))
    assert first == again and first
