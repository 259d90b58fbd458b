"""Reports on small hand-made rows."""

import datetime as dt
import json
from decimal import Decimal

from boxoffice.functions.cities import apply_city_aliases
from boxoffice.operators import dimensions as D
from boxoffice.operators import marketing as M
from boxoffice.operators import orders as O
from boxoffice.operators import sales as S
from boxoffice.sources.tables import SCHEMAS

NOON = dt.datetime(2025, 3, 10, 12)


def _orders(spark, *orders):
    """Made-up ticket orders as landed payloads."""
    rows = [(NOON, n, json.dumps({"id": n, "payed": 1, "payed_at": "2025-03-09T12:00:00+03:00", "event_id": 9, "city": "Msk", **o})) for n, o in enumerate(orders, 1)]
    return spark.createDataFrame(rows, SCHEMAS["order_payloads"])


def test_last_item_and_later_order_name_a_barcode(spark):
    orders = _orders(spark, {"baskets": [{"barcode": "a", "status": "Paid"}, {"barcode": "a", "status": "used"}, {"barcode": "b"}]},
                     {"baskets": [{"barcode": "b", "is_refund": True, "show_id": 4}, {"barcode": " "}]})
    got = {tuple(r) for r in D.normalize_barcodes(O.current_copies_of(orders)).collect()}
    assert got == {("a", "1", "9", None, "used"), ("b", "2", "9", "4", "refund")}


def test_sales_by_tag_and_channel(spark):
    basket = [{"price": 10, "quantity": 2}]
    sales = O.current_sales(_orders(spark, {"baskets": basket, "utm_source": "vk"}, {"baskets": basket, "utm_source": "vk", "utm_term": "t"},
                                    {"baskets": basket}), 1)
    utm = S.sales_utm_daily(sales)
    day = dt.date(2025, 3, 9)
    assert {(r["sales_date"], r["utm_source"], r["utm_term"], r["tickets_sold"], r["revenue"]) for r in utm.collect()} == {
        (day, "vk", "", 2, Decimal(20)), (day, "vk", "t", 2, Decimal(20)), (day, "", "", 2, Decimal(20))}
    assert {r["utm_group"] for r in S.sales_by_channel(utm).collect()} == {"vk", "unknown"}
    summary, = S.duplicate_summary(sales.union(sales.limit(1))).collect()
    assert (summary["total_rows"], summary["distinct_keys"], summary["surplus"]) == (4, 3, 1)


def test_campaigns_share_their_citys_revenue(spark):
    day = NOON.date()
    facts = spark.createDataFrame([(day, 1, "msk", 100, 10, Decimal(50)), (day, 1, "msk", 100, 0, Decimal(50)), (day, 2, None, 5, 0, Decimal(0)),
                                   (day - dt.timedelta(days=90), 1, "msk", 9, 9, Decimal(9))],
                                  "stat_date date, campaign_id long, utm_city string, impressions long, clicks long, spend decimal(18,2)")
    sales = spark.createDataFrame([(NOON, "msk_1_1", Decimal(150)), (NOON, "msk_1_1", Decimal(50)), (NOON, "msk_2_2", Decimal(100)), (NOON, "x", Decimal(7))],
                                  "sale_ts timestamp_ntz, utm_content string, revenue decimal(18,2)")
    tags = spark.createDataFrame([("msk_1_1", "msk", True), ("msk_2_2", "msk", True), ("x", "msk", False)], "utm_content string, utm_city string, valid boolean")
    first, second = M.campaign_performance(facts, sales, tags, day).collect()
    assert (first["campaign_id"], first["city"], first["spend"], first["city_revenue"], float(first["romi"])) == (1, "msk", 100, 300, 3.0)
    assert (float(first["ctr"]), float(first["cpc"])) == (0.05, 10.0)
    assert (second["city"], second["city_revenue"], second["romi"]) == ("unknown", 0, None)


def test_aliases_that_differ_in_case_join_once(spark):
    aliases = spark.createDataFrame([("MSK", "москва"), ("msk", "москва")], SCHEMAS["city_aliases"])
    rows = spark.createDataFrame([("Msk", 5), ("x", 1)], "raw string, n int")
    assert {(r["city"], r["n"]) for r in apply_city_aliases(rows, "raw", aliases).collect()} == {("москва", 5), ("x", 1)}
    assert apply_city_aliases(rows, "raw", aliases).count() == 2
