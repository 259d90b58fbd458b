"""Mailed reports, ad statistics and sheet exports on rows built here."""

import base64
import datetime as dt
import json
from decimal import Decimal

from boxoffice.operators import ads as A
from boxoffice.operators import mail as ML
from boxoffice.operators import sheets as SH


def _b64(data: bytes) -> str:
    return base64.urlsafe_b64encode(data).decode().rstrip("=")


def _messages(spark):
    # Made-up mailed reports for the test: an HTML body in a nested part, a CP1251 CSV
    # attachment with ';', and a message without a Message-ID header.
    html = ("<html><body><p>Hi</p><table><tr><th>Дата</th><th>Событие</th><th>Город</th><th>Билетов</th>"
            "<th>Выручка</th><th>Возвраты</th><th>Валюта</th></tr>"
            "<tr><td>05.03.2025</td><td>Show A</td><td> Msk </td><td>3</td><td>1 500,50 ₽</td><td></td><td></td></tr>"
            "<tr><td>bad</td><td>Show B</td><td>msk</td><td>1</td><td>10</td><td>0</td><td>RUB</td></tr>"
            "</table></body></html>").encode()
    csv_text = "date;event;city;tickets_sold;revenue;refunds;currency\r\n2025-03-05;Show A;msk;5;2500,00;100;RUB\r\n"
    m1 = {"mimeType": "multipart/mixed", "headers": [{"name": "Message-Id", "value": "<a@test>"}],
          "parts": [{"mimeType": "multipart/alternative",
                     "parts": [{"mimeType": "text/plain", "body": {"data": _b64(b"hello")}},
                               {"mimeType": "text/html", "body": {"data": _b64(html)}}]}]}
    m2 = {"mimeType": "multipart/mixed", "headers": [{"name": "Subject", "value": "x"}],
          "parts": [{"mimeType": "text/csv", "filename": "r.csv", "body": {"data": _b64(csv_text.encode("cp1251"))}}]}
    rows = [("mbox1", "1741168800000", json.dumps(m1)), ("mbox2", "1741255200000", json.dumps(m2)),
            ("mbox2", "1741255200000", json.dumps(m2))]
    return spark.createDataFrame(rows, "message_id string, internal_date string, payload string")


def test_mail_rows_and_typed_reports(spark):
    msgs = _messages(spark)
    rows = ML.mail_table_rows(msgs).collect()
    assert {r["msg_id"] for r in rows} == {"<a@test>", "mbox2"}
    assert len(rows) == 3
    assert [r for r in rows if r["msg_id"] == "mbox2"][0]["cells"]["city"] == "msk"
    got = ML.ingest_mail_reports(msgs).collect()
    assert len(got) == 1  # the newer CSV report replaces the HTML row of the same key
    r = got[0]
    assert (r["event_date"], r["city"], r["event_name"], r["tickets_sold"]) == (dt.date(2025, 3, 5), "msk", "Show A", 5)
    assert r["revenue"] == Decimal("2500.00") and r["refunds"] == Decimal("100.00")
    assert r["received_at"] == dt.datetime(2025, 3, 6, 13, 0)


def test_one_ad_two_days_with_names_cost_and_tags(spark):
    ts = dt.datetime(2025, 3, 10, 9)
    stats = spark.createDataFrame(
        [(7, "acc", ts, [("2025-03-01", "100.50", 10, 1000), ("02.03.2025", "", None, 500)])],
        "ad_id bigint, account string, fetched_at timestamp_ntz, "
        "stats array<struct<day:string,spent:string,clicks:bigint,impressions:bigint>>")
    catalog = spark.createDataFrame(
        [(7, 70, "Campaign", "Ad", "https://x.test/e?utm_source=vk&utm_content=MSK_05_03&utm_term=%20a+b", "", "acc", ts)],
        "ad_id bigint, campaign_id bigint, campaign_name string, name string, link_url string, cities string, "
        "account string, fetched_at timestamp_ntz")
    aliases = spark.createDataFrame([("msk", "москва")], "alias string, city string")
    rows = sorted(A.ingest_vk_stats(stats, catalog, aliases).collect(), key=lambda r: r["stat_date"])
    assert [r["stat_date"] for r in rows] == [dt.date(2025, 3, 1), dt.date(2025, 3, 2)]
    assert [r["spend"] for r in rows] == [Decimal("100.50"), Decimal("0.00")] and rows[1]["clicks"] == 0
    assert {(r["ad_name"], r["campaign_name"], r["campaign_id"], r["utm_term"], r["utm_city"]) for r in rows} == {
        ("Ad", "Campaign", 70, "a b", "москва")}


def test_sheet_events_take_counts_from_newest_export_and_names_from_events(spark):
    schema = "export_id bigint, sheet string, exported_at timestamp_ntz, row_no int, cells array<string>"
    t1, t2 = dt.datetime(2025, 1, 1), dt.datetime(2025, 2, 1)
    rows = [(1, "events", t1, 0, [" EVENT_ID ", "event_name", "event_date", "City", "tickets_total", "tickets_left"]),
            (1, "events", t1, 1, ["10", " Gala ", "05.03.2025", " MSK ", "1 000", "200"]),
            (2, "inventory", t2, 0, ["event_id", "city", "tickets_total"]),
            (2, "inventory", t2, 1, ["10", "msk", "900"]),
            (2, "inventory", t2, 2, ["", "msk", "5"])]
    got = SH.current_sheet_events(spark.createDataFrame(rows, schema)).collect()
    assert len(got) == 1
    r = got[0]
    assert (r["event_name"], r["event_date"], r["tickets_total"], r["tickets_left"]) == ("Gala", dt.date(2025, 3, 5), 900, 0)
