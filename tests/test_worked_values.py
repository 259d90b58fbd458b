"""Expected values written by hand for rules that were easy to get wrong."""

import base64
import datetime as dt
import json
from decimal import Decimal

from pyspark.sql import functions as F

from boxoffice.functions.htmltables import html_tables
from boxoffice.functions.links import link_tag
from boxoffice.functions.numbers import clean_report_number
from boxoffice.operators import bi
from boxoffice.operators.cityguess import infer_ad_city
from boxoffice.operators.inventory import count_seats
from boxoffice.operators.mail import message_tables
from boxoffice.sources.tables import SCHEMAS
from boxoffice.streaming import jobs


def test_amounts_with_currency_text(spark):
    want = {"1 500,50 руб.": "1500.50", "руб. 12": "12.00", "-7,5 р.": "-7.50", "300": "300.00", "руб.": "0.00", "": "0.00", "€1 000": "1000.00"}
    rows = spark.createDataFrame([(t,) for t in want], "t string").select("t", clean_report_number(F.col("t")).alias("n")).collect()
    assert {r["t"]: r["n"] for r in rows} == {t: Decimal(n) for t, n in want.items()}


def test_long_link_tag_comes_whole(spark):
    value = "x" * 1_100_000
    row = spark.createDataFrame([(f"http://a.test/?utm_term={value}",)], "u string").select(link_tag(F.col("u"), "utm_term").alias("v")).first()
    assert row["v"] == value


def test_nested_mail_tables_keep_their_own_rows():
    inner = "<table><tr><td>a</td></tr><tr><td>b</td></tr></table>"
    raw = f"<table><tr><td>{inner}</td></tr><tr><td>outer</td></tr></table>"
    assert html_tables(raw) == [[[""], ["outer"]], [["a"], ["b"]]]


def test_cut_off_mail_body_is_skipped():
    good = base64.urlsafe_b64encode(b"a;b\n1;2\n").decode().rstrip("=")
    part = lambda data: {"mimeType": "text/csv", "body": {"data": data}}
    assert message_tables({"parts": [part("AAAAA"), part(good)]}) == [[["a", "b"], ["1", "2"]]]


def test_deep_seat_map_is_counted(spark):
    node = {"seat_id": 1, "available": True}
    for _ in range(50):
        node = {"data": {"zones": [node]}}
    maps = [json.dumps(node), None, "not json", json.dumps({"offers": [{"seat_id": 1}], "seats": {"a": {"id": 2, "available": "0"}}})]
    rows = count_seats(spark.createDataFrame([(m,) for m in maps], "payload string")).collect()
    assert [(r["seats_total"], r["seats_free"]) for r in rows] == [(1, 1), (0, 0), (0, 0), (1, 0)]


def test_last_measure_is_that_of_the_latest_date(spark):
    rows = spark.createDataFrame([(dt.date(2025, 1, 1), "red"), (dt.date(2025, 1, 2), "green")], "d date, colour string")
    assert rows.agg(bi._agg("colour", "LAST", "d")).first()["colour"] == "green"


def test_city_is_guessed_from_known_names_only(spark):
    aliases = spark.createDataFrame([("nnov", "нижний новгород"), ("msk", "москва")], "alias string, city string")
    ads = spark.createDataFrame(
        [(1, "маркетинг акция", None, None, None, ""), (2, "Афиша Нижний Новгород", None, None, "msk", ""), (3, "афиша", "Москва, май", None, None, None)],
        "ad_id long, name string, campaign_name string, utm_term string, utm_campaign string, utm_content string")
    stats = spark.createDataFrame([], SCHEMAS["ad_stats"])
    assert {r["ad_id"]: r["city"] for r in infer_ad_city(ads, stats, aliases).collect()} == {1: "", 2: "москва", 3: "москва"}


def test_replayed_intake_batch_keeps_its_rows(spark, tmp_path):
    order = {"id": 1, "payed": 1, "payed_at": "2025-05-01T10:00:00Z", "event_id": 5, "baskets": [{"price": 100, "quantity": 1}]}
    row = (dt.datetime(2025, 5, 1, 12), 1, json.dumps(order))
    batch = spark.createDataFrame([row], SCHEMAS["order_payloads"])
    out = str(tmp_path / "intake")
    new = jobs._new_rows(batch, out, 0)
    assert new.count() == 1
    new.withColumn("_batch", F.lit(0)).write.partitionBy("_batch").parquet(out)
    assert jobs._new_rows(batch, out, 0).count() == 1  # the same batch again
    assert jobs._new_rows(batch, out, 1).count() == 0  # a later poll of the same order
