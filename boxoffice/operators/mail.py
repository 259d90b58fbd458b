"""Mailed sales reports: tables from HTML bodies and CSV attachments, then typed sales.

A message is a JSON MIME tree with URL-safe base64 bodies. Decoding bodies and reading HTML
tables or CSV text is per-message work with no Spark built-in equivalent, so a small Python
function runs inside each task over Arrow batches of messages (``mapInPandas``); the messages
are independent, so nothing is shuffled. Header mapping, typing and the newest-report choice
are plain Spark expressions and aggregates.
"""

from __future__ import annotations

import base64
import csv
import io
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from boxoffice.functions.htmltables import html_tables
from boxoffice.functions.jsontext import read_json
from boxoffice.functions.keys import sha256_key
from boxoffice.functions.numbers import MONEY, clean_report_number
from boxoffice.functions.text import blank, lower_strip, strip
from boxoffice.functions.times import clean_date, utc_millis_to_local
from boxoffice.operators.versions import latest_rows

EXTRACTED = T.StructType([
    T.StructField("message_id", T.StringType()), T.StructField("msg_id", T.StringType()),
    T.StructField("internal_date", T.StringType()), T.StructField("table_no", T.IntegerType()),
    T.StructField("row_no", T.IntegerType()),
    T.StructField("cells", T.MapType(T.StringType(), T.StringType()))])


def _decode(data: str) -> bytes:
    return base64.urlsafe_b64decode(data + "=" * (-len(data) % 4))


def csv_table(raw: bytes) -> list[list[str]] | None:
    """First reading of ``;`` then ``,`` in UTF-8, then both in CP1251, whose header has more
    than one field and whose rows all have the header's field count. Cells may have any length, and lines may
    end with CR, LF or both."""
    csv.field_size_limit(max(csv.field_size_limit(), len(raw)))
    for encoding in ("utf-8", "cp1251"):
        try:
            text = raw.decode(encoding)
        except UnicodeDecodeError:
            continue
        for sep in (";", ","):
            try:
                rows = [r for r in csv.reader(io.StringIO(text, newline=""), delimiter=sep) if r]
            except csv.Error:
                continue
            if rows and len(rows[0]) > 1 and all(len(r) == len(rows[0]) for r in rows):
                return rows
    return None


def _leaf_parts(part: dict):
    waiting = [part]
    while waiting:
        part = waiting.pop()
        if isinstance(part.get("parts"), list) and part["parts"]:
            waiting += [p for p in reversed(part["parts"]) if isinstance(p, dict)]
        else:
            yield part


def _part_tables(part: dict) -> list[list[list[str]]]:
    data = (part.get("body") or {}).get("data")
    if not data:
        return []
    try:
        raw = _decode(data)
    except ValueError:  # a body cut off in transit holds no readable table
        return []
    mime = (part.get("mimeType") or "").lower()
    name = (part.get("filename") or "").lower()
    if mime == "text/csv" or name.endswith(".csv"):
        t = csv_table(raw)
        return [t] if t else []
    if mime == "text/html":
        return html_tables(raw.decode("utf-8", errors="replace"))
    return []


def message_tables(payload: dict) -> list[list[list[str]]]:
    """Tables of every leaf part in order; the top-level body when no part gives any."""
    found = []
    if isinstance(payload.get("parts"), list) and payload["parts"]:
        for part in _leaf_parts(payload):
            found.extend(_part_tables(part))
    if not found:
        found = _part_tables(payload)
    return found


def _extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        out = []
        for mid, idate, text in zip(pdf["message_id"], pdf["internal_date"], pdf["payload"]):
            try:
                payload = read_json(text)
            except (TypeError, ValueError):
                continue
            if not isinstance(payload, dict):
                continue
            headers = {str(h.get("name", "")).lower(): h.get("value")
                       for h in payload.get("headers") or [] if isinstance(h, dict)}
            msg_id = headers.get("message-id") or mid
            for t_no, table in enumerate(message_tables(payload)):
                header = table[0]
                for r_no, row in enumerate(table[1:], start=1):
                    cells = {h: (row[i].strip() if i < len(row) else "") for i, h in enumerate(header)}
                    out.append((mid, msg_id, idate, t_no, r_no, cells))
        yield pd.DataFrame(out, columns=[f.name for f in EXTRACTED.fields])


def mail_table_rows(messages: DataFrame) -> DataFrame:
    """Every data row of every table of every distinct message, as header-to-cell maps."""
    distinct = messages.dropDuplicates(["message_id"])
    rows = distinct.mapInPandas(_extract, EXTRACTED)
    return rows.select("msg_id", utc_millis_to_local(F.col("internal_date")).alias("received_at"),
                       "table_no", "row_no", "cells", "internal_date", "message_id")


#: Header synonyms of the mailed reports, compared without case and non-alphanumerics.
HEADER_SYNONYMS = {
    "date": ["date", "дата", "event_date", "дата события"],
    "event_name": ["event", "событие", "название события"],
    "city": ["city", "город"],
    "tickets_sold": ["tickets_sold", "продано билетов", "билетов"],
    "revenue": ["revenue", "выручка", "сумма", "сумма продажи"],
    "refunds": ["refunds", "возвраты", "refund"],
    "currency": ["currency", "валюта"],
}


def _norm(s: str) -> str:
    return "".join(ch for ch in s.lower() if ch.isalnum())


def _header_value(target: str) -> Column:
    def norm_col(k):
        return F.regexp_replace(F.lower(k), r"[^\p{L}\p{Nd}]", "")
    entries = F.map_entries(F.col("cells"))
    picks = [F.try_element_at(F.filter(entries, lambda e: norm_col(e["key"]) == F.lit(_norm(syn))), F.lit(1))["value"]
             for syn in HEADER_SYNONYMS[target]]
    return F.coalesce(*picks)


def ingest_mail_reports(messages: DataFrame, table_rows: DataFrame | None = None) -> DataFrame:
    """Latest mailed sales per event date, city and event name; the newest message wins.

    ``table_rows`` may hold :func:`mail_table_rows` already extracted from ``messages``.
    """
    rows = mail_table_rows(messages) if table_rows is None else table_rows
    cur = strip(_header_value("currency"))
    typed = rows.select(
        "msg_id", "received_at", "internal_date", "table_no", "row_no",
        clean_date(_header_value("date"), ("yyyy-MM-dd", "d.M.yyyy", "d/M/yyyy")).alias("event_date"),
        lower_strip(_header_value("city")).alias("city"),
        F.coalesce(strip(_header_value("event_name")), F.lit("")).alias("event_name"),
        clean_report_number(F.coalesce(_header_value("tickets_sold"), F.lit("")), as_integer=True).alias("tickets_sold"),
        clean_report_number(F.coalesce(_header_value("revenue"), F.lit(""))).alias("revenue"),
        clean_report_number(F.coalesce(_header_value("refunds"), F.lit(""))).alias("refunds"),
        F.substring(F.when(blank(cur), F.lit("RUB")).otherwise(cur), 1, 8).alias("currency"))
    typed = typed.filter(F.col("event_date").isNotNull() & ~blank(F.col("city")))
    order = [F.col("internal_date").try_cast("bigint"), "table_no", "row_no"]
    distinct = dedupe_by_content(typed, order)
    latest = latest_rows(distinct, ["event_date", "city", "event_name"], order)
    return latest.select("event_date", "city", "event_name", "tickets_sold", "revenue", "refunds",
                         "currency", "msg_id", "received_at")


def dedupe_by_content(rows: DataFrame, order) -> DataFrame:
    """Keep the last of identical report rows.

    Identity is the date, lower-cased event name and city, the three measures and the
    currency, hashed into one key; the last copy by ``order`` is kept.
    """
    key = sha256_key(F.col("event_date"), F.lower("event_name"), F.lower("city"), F.col("tickets_sold"),
                     F.col("revenue"), F.col("refunds"), F.col("currency"))
    keyed = rows.withColumn("_content_key", key)
    return latest_rows(keyed, ["_content_key"], order).drop("_content_key")


def combined_sales(mail: DataFrame, sheet: DataFrame) -> DataFrame:
    """Mailed and sheet-reported sales stacked in one shape with net revenue."""
    cols = ["source", "event_date", "city", "event_name", "tickets_sold", "revenue", "refunds",
            "net_revenue", "currency"]
    m = mail.select(F.lit("mail").alias("source"), "event_date", F.lower("city").alias("city"), "event_name",
                    "tickets_sold", "revenue", "refunds",
                    (F.col("revenue") - F.col("refunds")).cast(MONEY).alias("net_revenue"), "currency")
    s = sheet.select(F.lit("sheet").alias("source"), F.col("sales_date").alias("event_date"),
                     F.lower("city").alias("city"), "event_name", "tickets_sold", "revenue", "refunds",
                     (F.col("revenue") - F.col("refunds")).cast(MONEY).alias("net_revenue"), "currency")
    return m.select(*cols).unionByName(s.select(*cols))
