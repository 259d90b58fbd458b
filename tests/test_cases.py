"""Worked cases of the cleaning, order, version, mart and join rules on rows built here."""

import datetime as dt
import json
from decimal import Decimal

from pyspark.sql import functions as F

from boxoffice.functions.numbers import clean_number, to_kopecks
from boxoffice.functions.times import clean_date, local_time
from boxoffice.operators import ads as A
from boxoffice.operators import changes as C
from boxoffice.operators import dimensions as D
from boxoffice.operators import inventory as INV
from boxoffice.operators import marketing as M
from boxoffice.operators import orders as O


def _payloads(spark, docs, fetched=dt.datetime(2025, 3, 1, 12)):
    rows = [(fetched, i, d if isinstance(d, str) else json.dumps(d)) for i, d in enumerate(docs)]
    return spark.createDataFrame(rows, "fetched_at timestamp_ntz, poll_id bigint, payload string")


def test_basket_totals_skip_refunds_and_count_zero_quantity_as_one(spark):
    doc = {"id": 1, "payed": 1, "payed_at": "2025-03-01T10:00:00Z", "event_id": 5,
           "baskets": [{"price": 100, "quantity": 2}, {"price": 50, "status": "refund"},
                       {"price": 30, "quantity": 0}, "not an item"]}
    row = O.current_sales(_payloads(spark, [doc]), 1).collect()[0]
    assert row["tickets_sold"] == 3 and row["revenue"] == Decimal("230.00")


def test_last_non_blank_tag_wins_and_lists_are_ignored(spark):
    doc = {"id": 2, "paid": "true", "created_at": "2025-03-01 10:00:00", "show_id": "7",
           "utm_source": "a", "utm": {"utm_source": "b"}, "analytics": {"utm_source": "  "},
           "utm_params": ["utm_source=list"], "baskets": []}
    row = O.current_sales(_payloads(spark, [doc]), 1).collect()[0]
    assert row["utm_source"] == "b" and row["event_id"] == "7"


def test_unpaid_broken_and_incomplete_orders_are_dropped(spark):
    docs = [{"id": 3, "payed": 0, "payed_at": "2025-03-01", "event_id": 1},
            {"id": 4, "payed": 0, "paid": 1, "payed_at": "2025-03-01", "event_id": 1},
            {"id": 7, "payed": "0", "paid": 1, "payed_at": "2025-03-01", "event_id": 1},
            {"payed": 1, "payed_at": "2025-03-01", "event_id": 1},
            {"id": 6, "payed": 1, "payed_at": "soon", "event_id": 1},
            "[1, 2]", "{broken"]
    ids = {r["order_id"] for r in O.current_sales(_payloads(spark, docs), 1).collect()}
    assert ids == {"4"}


def test_times_without_offset_are_utc_and_offsets_convert(spark):
    df = spark.createDataFrame([("2025-01-01 22:30:00",), ("2025-01-02T01:30:00+03:00",),
                                ("02.01.2025 01:30",), ("31.02.2025",), ("",)], "t string")
    got = [r[0] for r in df.select(local_time(F.col("t"))).collect()]
    assert got[:2] == [dt.datetime(2025, 1, 2, 1, 30)] * 2
    assert got[2] == dt.datetime(2025, 1, 2, 4, 30) and got[3] is None and got[4] is None


def test_dates_numbers_and_kopecks(spark):
    df = spark.createDataFrame([("03/04/2025", "1 234,50", "19.99"), ("04/13/2025", "-", "0.01"),
                                ("31.02.2025", "x", "1")], "d string, n string, m string")
    rows = df.select(clean_date(F.col("d")), clean_number(F.col("n")),
                     to_kopecks(F.col("m").cast("decimal(18,2)"))).collect()
    assert rows[0][0] == dt.date(2025, 4, 3) and rows[1][0] == dt.date(2025, 4, 13) and rows[2][0] is None
    assert [r[1] for r in rows] == [Decimal("1234.50"), Decimal("0.00"), Decimal("0.00")]
    assert [r[2] for r in rows] == [1999, 1, 100]


def test_utm_content_decoding(spark):
    aliases = spark.createDataFrame([("msk", "москва")], "alias string, city string")
    df = spark.createDataFrame([("MSK_05_10",), ("msk_32_10",), ("banner",), (" Тверь_01_12 ",)], "c string")
    rows = {r["c"]: r for r in A.decode_utm_content(df, "c", aliases).collect()}
    assert (rows["MSK_05_10"]["utm_city"], rows["MSK_05_10"]["utm_day"], rows["MSK_05_10"]["utm_month"]) == ("москва", 5, 10)
    assert rows["msk_32_10"]["valid"] is False and rows["banner"]["utm_city"] == ""
    assert rows[" Тверь_01_12 "]["utm_city"] == "тверь"


def _changes(spark, rows):
    schema = ("id bigint, event_id bigint, event_date string, city string, tickets_count int, "
              "total_amount decimal(18,2), refund_amount decimal(18,2), currency string, status string, "
              "updated_at timestamp_ntz, fetched_at timestamp_ntz")
    return spark.createDataFrame(rows, schema)


def _ch(i, status, refund, minute, amount="100.00", date="2025-05-01"):
    t = dt.datetime(2025, 4, 1, 10, minute)
    return (i, 1, date, " Msk ", 1, Decimal(amount), None if refund is None else Decimal(refund), None, status, t, t)


def test_change_log_delete_removes_and_later_upsert_restores(spark):
    rows = [_ch(1, "paid", None, 0), _ch(1, "cancelled", "100.00", 1),
            _ch(2, "paid", None, 0), _ch(2, "cancelled", "100.00", 1), _ch(2, "paid", "0", 2, "70.00"),
            _ch(2, "paid", "0", 2, "70.00")]
    live = C.live_orders(C.orders_to_changes(_changes(spark, rows))).collect()
    assert [(r["order_id"], r["net_revenue"], r["city"]) for r in live] == [("2", Decimal("70.00"), "msk")]


def test_refresh_empties_a_fully_deleted_day_and_keeps_the_rest(spark):
    rows = [_ch(1, "paid", None, 0, date="2025-05-01"), _ch(2, "paid", None, 0, date="2025-05-02"),
            _ch(1, "cancelled", "100.00", 5, date="2025-05-01")]
    changes = C.orders_to_changes(_changes(spark, rows))
    old = C.rebuild_sales_mart(C.live_orders(changes.filter(F.col("_op") == "UPSERT")))
    assert old.count() == 2
    fresh = C.refresh_sales_mart(changes, old, dt.date(2025, 5, 2), days=3)
    assert [r["event_date"] for r in fresh.collect()] == [dt.date(2025, 5, 2)]
    assert fresh.collect()[0]["net_revenue"] == 10000


def test_spend_is_not_repeated_per_event_of_a_city(spark):
    mart = spark.createDataFrame([(dt.date(2025, 5, 1), "msk", "e1", 1, 1000, 0, 1000, 1),
                                  (dt.date(2025, 5, 1), "msk", "e2", 1, 3000, 0, 3000, 1)],
                                 "event_date date, city string, event_id string, tickets_sold bigint, revenue bigint, "
                                 "refunds_amount bigint, net_revenue bigint, _ver bigint")
    ads = spark.createDataFrame([(dt.date(2025, 5, 1), "msk", 10, 4, 100)],
                                "stat_date date, city string, impressions bigint, clicks bigint, spend bigint")
    row = M.roi_by_city(mart, ads).collect()[0]
    assert row["spend"] == 100 and row["roas"] == 40.0 and row["cpt"] == 50.0


def test_plan_only_and_fact_only_rows_keep_their_keys(spark):
    plan = spark.createDataFrame([(dt.date(2025, 5, 1), "e1", "msk", 10, Decimal("100.00"))],
                                 "sales_date date, event_id string, city string, plan_tickets bigint, plan_revenue decimal(18,2)")
    fact = spark.createDataFrame([(dt.date(2025, 5, 2), "e2", "spb", 3, Decimal("30.00"))],
                                 "sales_date date, event_id string, city string, tickets_sold bigint, revenue decimal(18,2)")
    rows = {r["event_id"]: r for r in M.plan_vs_fact(plan, fact).collect()}
    assert rows["e1"]["diff_tickets"] == -10 and rows["e1"]["rel_tickets"] == -1.0
    assert rows["e2"]["diff_tickets"] == 3 and rows["e2"]["rel_tickets"] is None


def test_inventory_uses_first_tier_with_seats_and_sold_out_leaves_zero(spark):
    ts = dt.datetime(2025, 5, 1)
    maps = spark.createDataFrame([
        (1, None, 1, ts, '{"zones":[{"seats":[{"seat_id":"a","available":true},{"seat_id":"b","available":false}]}]}'),
        (2, None, 1, ts, "{}"), (2, 20, 4, ts, '{"seats":[{"seat_id":"p","admission":1}]}'),
        (3, None, 1, ts, '{"seats":[{"seat_id":"x","available":false}]}')],
        "event_id bigint, show_id bigint, tier int, fetched_at timestamp_ntz, payload string")
    events = spark.createDataFrame([], "event_id bigint, name string, city string, start_date string, "
                                   "finish_date string, shows array<struct<id:string,show_id:string>>, "
                                   "tickets_total string, fetched_at timestamp_ntz")
    inv = {r["event_id"]: (r["tickets_total"], r["tickets_left"])
           for r in INV.inventory_snapshot(events, maps, ts).collect()}
    assert inv == {1: (2, 1), 2: (1, 1), 3: (1, 0)}


def test_masking_keeps_structure_and_is_stable(spark):
    doc = {"client": {"email": "someone@example.test", "details": {"name": "Анна", "phone": 79001234567}},
           "items": [{"event_name": "Long Event Name"}], "id": 5}
    once = json.loads(D.mask_json_text(json.dumps(doc)))
    assert once["client"]["email"] == "so***st" and once["client"]["details"]["name"] == "***"
    assert once["client"]["details"]["phone"] == "***" and once["items"][0]["event_name"] == "Lo***me"
    assert once["id"] == 5
    assert D.mask_json_text(D.mask_json_text(json.dumps({"email": "abcdefgh"}))) == D.mask_json_text(json.dumps({"email": "abcdefgh"}))


def test_old_paid_order_is_outside_the_window(spark):
    docs = [{"id": 1, "payed": 1, "payed_at": "2025-01-01T00:00:00Z", "event_id": 1},
            {"id": 2, "payed": 1, "payed_at": "2025-03-01T08:00:00Z", "event_id": 1},
            {"id": 3, "payed": 1, "payed_at": "garbage", "event_id": 1},
            {"id": 4, "payed": 1, "event_id": 1, "created_at": "2025-03-01T09:00:00Z"}]
    df = O.paid_orders_in_window(_payloads(spark, docs), dt.datetime(2025, 3, 1, 12), dt.datetime(2025, 2, 1), 24)
    ids = sorted(json.loads(r["payload"])["id"] for r in df.collect())
    assert ids == [2, 3]


def test_dataset_slices_use_default_aggregations(spark):
    from boxoffice.operators import bi as B
    roi = spark.createDataFrame([(dt.date(2025, 5, 1), "msk", 1, Decimal("10.00"), 5, 2, Decimal("4.00"), 2.5, 2.0, 4.0, 7),
                                 (dt.date(2025, 5, 9), "msk", 3, Decimal("30.00"), 5, 0, Decimal("0.00"), 0.0, None, 0.0, 8),
                                 (dt.date(2025, 6, 1), "spb", 1, Decimal("1.00"), 0, 0, Decimal("0.00"), 0.0, None, 0.0, None)],
                                "d date, city string, tickets_sold bigint, net_revenue decimal(18,2), impressions bigint, "
                                "clicks bigint, spend decimal(18,2), roas double, cpc double, cpt double, loaded_ver bigint")
    rows = {(r["month"], r["city"]): r for r in B.roi_by_month(roi).collect()}
    may = rows[(dt.date(2025, 5, 1), "msk")]
    assert may["tickets_sold"] == 4 and may["net_revenue"] == Decimal("40.00")
    assert may["roas"] == 1.25 and may["cpc"] == 2.0
    assert set(B.DATASETS) >= {"roi_daily", "plan_vs_fact", "sales_daily", "vk_ads_daily"}
