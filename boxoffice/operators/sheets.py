"""Spreadsheet exports and plan files: typing, validation, merges and reports.

Sheet rows arrive as arrays of cells with a header row (``row_no`` 0) per export. The header
is joined to its rows by export id and each named column is read by its position in that
header, so exports with reordered or missing columns type correctly.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boxoffice.functions.keys import sha256_key
from boxoffice.functions.numbers import MONEY, clean_number, to_kopecks
from boxoffice.functions.text import blank, lower_strip, strip
from boxoffice.functions.times import clean_date, strict_iso_date
from boxoffice.operators.versions import insert_new_only, latest_rows

SALES_REQUIRED = ["date", "event_id", "city", "tickets_sold", "revenue"]


def with_header(rows: DataFrame, sheet: str | list[str]) -> DataFrame:
    """Data rows of the named sheet(s) with their export's header (trimmed, lower-cased)."""
    sheets = [sheet] if isinstance(sheet, str) else sheet
    rows = rows.filter(F.col("sheet").isin(sheets))
    header = rows.filter(F.col("row_no") == 0).select(
        "export_id", F.transform("cells", lambda c: F.lower(strip(c))).alias("header"))
    data = rows.filter(F.col("row_no") > 0)
    return data.join(header, "export_id", "inner")


def cell(name: str) -> Column:
    """The cell under header ``name``; '' when the row is shorter, NULL when there is no such column."""
    pos = F.array_position(F.col("header"), name)
    return F.when(pos > 0, F.coalesce(F.try_element_at(F.col("cells"), pos.cast("int")), F.lit("")))


def has_columns(names) -> Column:
    ok = F.lit(True)
    for n in names:
        ok = ok & F.array_contains(F.col("header"), n)
    return ok


def typed_sheet_sales(rows: DataFrame) -> DataFrame:
    """Typed rows of the sales sheets, before one row per key is kept.

    Exports missing a required column are refused whole; rows without event, city or a
    readable date are dropped. ``dedup_key`` hashes the raw date, event and city cells.
    """
    df = with_header(rows, "sales").filter(has_columns(SALES_REQUIRED))
    cur = F.upper(strip(cell("currency")))
    out = df.select(
        "export_id", "row_no", "exported_at",
        clean_date(cell("date")).alias("sales_date"),
        strip(cell("event_id")).alias("event_id"),
        lower_strip(cell("city")).alias("city"),
        F.coalesce(strip(cell("event_name")), F.lit("")).alias("event_name"),
        clean_number(cell("tickets_sold"), as_integer=True).alias("tickets_sold"),
        clean_number(cell("revenue")).alias("revenue"),
        clean_number(F.coalesce(cell("refunds"), F.lit(""))).alias("refunds"),
        F.when(blank(cur), F.lit("RUB")).otherwise(cur).alias("currency"),
        sha256_key(cell("date"), cell("event_id"), cell("city")).alias("dedup_key"))
    return out.filter(~blank(F.col("event_id")) & ~blank(F.col("city")) & F.col("sales_date").isNotNull())


SALES_KEYS = ["sales_date", "event_id", "city"]
EVENT_KEYS = ["event_id", "city", "sheet"]
#: What decides between rows of one key: the export's time, then its id, then the later row.
EXPORT_ORDER = ["exported_at", "export_id", "row_no"]


def newest_sheet_sales(typed: DataFrame) -> DataFrame:
    """The newest export's row per date, event and city. Merging results again, in any order, gives the same rows."""
    return latest_rows(typed, SALES_KEYS, EXPORT_ORDER)


def reported_sales(newest: DataFrame) -> DataFrame:
    """Columns of the current reported sales."""
    return newest.select("sales_date", "event_id", "city", "event_name", "tickets_sold", "revenue",
                         "refunds", "currency", "exported_at", "dedup_key")


def current_sheet_sales(rows: DataFrame) -> DataFrame:
    """Current reported sales: per date, event and city the newest export's row wins."""
    return reported_sales(newest_sheet_sales(typed_sheet_sales(rows)))


def typed_sheet_events(rows: DataFrame) -> DataFrame:
    """Typed rows of the events and inventory sheets; rows without event or city are dropped."""
    df = with_header(rows, ["events", "inventory"])
    typed = df.select(
        "sheet", "export_id", "row_no", "exported_at",
        strip(cell("event_id")).alias("event_id"), lower_strip(cell("city")).alias("city"),
        F.coalesce(strip(cell("event_name")), F.lit("")).alias("event_name"),
        clean_date(F.coalesce(cell("event_date"), F.lit(""))).alias("event_date"),
        clean_number(F.coalesce(cell("tickets_total"), F.lit("")), as_integer=True).alias("tickets_total"),
        clean_number(F.coalesce(cell("tickets_left"), F.lit("")), as_integer=True).alias("tickets_left"))
    return typed.filter(~blank(F.col("event_id")) & ~blank(F.col("city")))


def newest_sheet_events(typed: DataFrame) -> DataFrame:
    """The newest row per event, city and sheet. Merging results again, in any order, gives the same rows."""
    return latest_rows(typed, EVENT_KEYS, EXPORT_ORDER)


def reported_events(newest: DataFrame) -> DataFrame:
    """One row per event and city: seat numbers of the newest row, name and date of the newest one in the events sheet."""
    order, is_event = F.struct(*EXPORT_ORDER), F.col("sheet") == "events"
    rows = newest.groupBy("event_id", "city").agg(
        F.max_by(F.struct("tickets_total", "tickets_left", "exported_at"), order).alias("seats"),
        F.max_by(F.struct("event_name", "event_date"), F.when(is_event, order)).alias("event"))
    return rows.select("event_id", "city", F.coalesce("event.event_name", F.lit("")).alias("event_name"), "event.event_date",
                       "seats.tickets_total", "seats.tickets_left", "seats.exported_at")


def current_sheet_events(rows: DataFrame) -> DataFrame:
    """Current event rows per event and city from the events and inventory sheets."""
    return reported_events(newest_sheet_events(typed_sheet_events(rows)))


def archived_sheet_rows(rows: DataFrame) -> DataFrame:
    """Every raw sheet row as JSON with its sheet, SHA-256 hash and the time it was taken in."""
    raw = F.to_json(F.struct("cells", "export_id", "exported_at", "row_no", "sheet"))
    return first_archived(rows.select("sheet", raw.alias("raw"), F.sha2(raw, 256).alias("row_hash"),
                                      F.current_timestamp().cast("timestamp_ntz").alias("ingested_at")))


def first_archived(rows: DataFrame) -> DataFrame:
    """One row per archived text, with the earliest time it was taken in."""
    return rows.groupBy("sheet", "raw", "row_hash").agg(F.min("ingested_at").alias("ingested_at"))


def insert_new_sheet_rows(rows: DataFrame, stored_keys: DataFrame) -> DataFrame:
    """Typed sales rows whose key is not stored yet, the first of each key in the batch."""
    batch = typed_sheet_sales(rows).select("dedup_key", "sales_date", "event_id", "city", "tickets_sold",
                                           "revenue", "export_id", "row_no", "exported_at")
    new = insert_new_only(stored_keys, batch, "dedup_key", ["exported_at", "export_id", "row_no"])
    return new.drop("exported_at")


def type_sales_feed(rows: DataFrame) -> DataFrame:
    """Strict typing of an aggregated sales feed: a row failing any cast is dropped."""
    df = with_header(rows, "sales")
    number = r"^-?[0-9]+(\.[0-9]+)?$"
    refunds = F.coalesce(cell("refunds"), F.lit(""))
    cur = strip(cell("currency"))
    out = df.select(
        "export_id", "row_no", strict_iso_date(cell("date")).alias("event_date"),
        strip(cell("event_id")).alias("event_id"),
        F.coalesce(strip(cell("event_name")), F.lit("")).alias("event_name"),
        lower_strip(cell("city")).alias("city"),
        F.when(cell("tickets_sold").rlike(r"^-?[0-9]+$"), cell("tickets_sold").try_cast("bigint")).alias("tickets_sold"),
        F.when(cell("revenue").rlike(number), cell("revenue").try_cast("decimal(38,6)").cast(MONEY)).alias("revenue"),
        F.when(refunds == "", F.lit(0).cast(MONEY))
        .when(refunds.rlike(number), refunds.try_cast("decimal(38,6)").cast(MONEY)).alias("refunds"),
        F.when(blank(cur), F.lit("RUB")).otherwise(cur).alias("currency"))
    ok = F.lit(True)
    for c in ["event_date", "tickets_sold", "revenue", "refunds"]:
        ok = ok & F.col(c).isNotNull()
    return out.filter(ok)


#: Column contracts of the three sheets: (name, type, required), in header order.
SHEET_CONTRACTS = {
    "events": [("event_id", "int", True), ("event_name", "string", False), ("event_date", "date", False),
               ("city", "string", True), ("tickets_total", "int", False), ("tickets_left", "int", False)],
    "inventory": [("event_id", "int", True), ("city", "string", True), ("tickets_total", "int", False),
                  ("tickets_left", "int", False)],
    "sales": [("date", "date", True), ("event_id", "int", True), ("event_name", "string", False),
              ("city", "string", True), ("tickets_sold", "int", False), ("revenue", "number", False),
              ("refunds", "number", False), ("currency", "string", False)],
}


def _type_ok(v: Column, kind: str) -> Column:
    if kind == "int":
        return v.rlike(r"^[0-9]+$")
    if kind == "number":
        return v.rlike(r"^-?[0-9]+(\.[0-9]+)?$")
    if kind == "date":
        return strict_iso_date(v).isNotNull()
    return F.lit(True)


def validate_sheet_contract(rows: DataFrame, contracts=SHEET_CONTRACTS) -> DataFrame:
    """One row per violation over the whole table: header order, blank required cells, types.

    Data cells are checked at their contract position; a blank cell passes the type check.
    """
    out = None
    for sheet, columns in contracts.items():
        names = [c for c, _, _ in columns]
        srows = rows.filter(F.col("sheet") == sheet)
        hdr = srows.filter(F.col("row_no") == 0).select(
            "export_id", F.transform("cells", lambda c: F.lower(strip(c))).alias("header"))
        bad_header = hdr.filter(F.col("header") != F.array(*[F.lit(n) for n in names])).select(
            "export_id", F.lit(sheet).alias("sheet"), F.lit(0).alias("row_no"), F.lit("").alias("column"),
            F.lit("header").alias("kind"), F.array_join("header", ",").alias("value"))
        data = srows.filter(F.col("row_no") > 0)
        checks = []
        for i, (name, kind, required) in enumerate(columns):
            v = F.coalesce(F.try_element_at("cells", F.lit(i + 1)), F.lit(""))
            if required:
                checks.append(F.when(blank(v), F.struct(F.lit(name).alias("column"), F.lit("required").alias("kind"),
                                                        v.alias("value"))))
            if kind != "string":
                checks.append(F.when(~blank(v) & ~_type_ok(strip(v), kind),
                                     F.struct(F.lit(name).alias("column"), F.lit("type").alias("kind"),
                                              v.alias("value"))))
        viol = data.select("export_id", "row_no", F.explode(F.filter(F.array(*checks), lambda x: x.isNotNull())).alias("v"))
        cell_rows = viol.select("export_id", F.lit(sheet).alias("sheet"), "row_no", "v.column", "v.kind", "v.value")
        part = bad_header.unionByName(cell_rows)
        out = part if out is None else out.unionByName(part)
    return out


def load_sales_plan(plan_rows: DataFrame, ver: int) -> DataFrame:
    """Current plan per date, city and event: the last row by file name, then line number."""
    d = strip(F.col("sales_date"))
    rows = plan_rows.filter(~blank(F.col("sales_date")))
    tickets = strip(F.col("plan_tickets"))
    revenue = strip(F.col("plan_revenue"))
    typed = rows.select(
        "file_name", "line_no", strict_iso_date(d).alias("sales_date"),
        strip(F.col("event_id")).alias("event_id"), lower_strip(F.col("city")).alias("city"),
        F.coalesce(F.when(tickets.rlike(r"^[+-]?[0-9]+$"), tickets.try_cast("bigint")), F.lit(0).cast("bigint"))
        .alias("plan_tickets"),
        F.coalesce(revenue.try_cast("decimal(38,6)").cast(MONEY), F.lit(0).cast(MONEY)).alias("plan_revenue"))
    typed = typed.filter(F.col("sales_date").isNotNull())
    latest = latest_rows(typed, ["sales_date", "city", "event_id"], ["file_name", "line_no"])
    return latest.select("sales_date", "event_id", "city", "plan_tickets", "plan_revenue",
                         F.lit(ver).cast("bigint").alias("_ver"))


def check_rules(sales: DataFrame, as_of: dt.date) -> DataFrame:
    """Count of violating rows per rule, zero counts included."""
    rules = {
        "blank_key": blank(F.col("event_id")) | blank(F.col("city")),
        "nonpositive_tickets": F.col("tickets_sold") <= 0,
        "nonpositive_revenue": F.col("revenue") <= 0,
        "epoch_date": F.col("sales_date") == F.lit(dt.date(1970, 1, 1)),
        "future_date": F.col("sales_date") > F.lit(as_of),
        "tickets_over_10000": F.col("tickets_sold") > 10000,
        "revenue_over_1000000": F.col("revenue") > 1000000,
        "refunds_over_revenue": F.col("refunds") > F.col("revenue"),
    }
    counts = sales.agg(*[F.count_if(F.coalesce(c, F.lit(False))).alias(n) for n, c in rules.items()])
    return counts.unpivot([], list(rules), "rule", "violations")


def sales_breakdown(sales: DataFrame) -> DataFrame:
    """Per sales date and city: rows, tickets, gross and net revenue and distinct events."""
    return sales.groupBy("sales_date", "city").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("tickets_sold").cast("bigint").alias("tickets_sold"),
        F.sum("revenue").cast(MONEY).alias("gross_revenue"),
        F.sum(F.col("revenue") - F.col("refunds")).cast(MONEY).alias("net_revenue"),
        F.count_distinct("event_id").alias("events"))


def sales_totals_by_level(sales: DataFrame) -> DataFrame:
    """Reported sales overall, per currency, per day, and per day and city, from one pass.

    Of ``sales_date``, ``city`` and ``currency``, those that a ``level`` doesn't group by are NULL. ``events`` counts the
    distinct events of each group exactly, so it doesn't add up between levels. Amounts in different currencies
    are added as they are. Without sales there is still the row ``all``, with zeros.
    """
    levels = {"all": [], "currency": ["currency"], "day": ["sales_date"], "day_city": ["sales_date", "city"]}
    keys = ["sales_date", "city", "currency"]
    # A row without values keeps the level "all" alive; other groups that hold only it are dropped.
    rows = sales.select(*keys, "event_id", "tickets_sold", "revenue", "refunds", F.lit(1).alias("n"))
    empty = sales.sparkSession.range(1).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in rows.schema[:-1]], F.lit(0).alias("n"))
    totals = rows.unionByName(empty).groupingSets([[F.col(c) for c in level] for level in levels.values()], *map(F.col, keys)).agg(
        F.grouping_id().alias("grouped"), F.sum("n").cast("bigint").alias("rows"),
        F.coalesce(F.sum("tickets_sold"), F.lit(0)).cast("bigint").alias("tickets_sold"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast(MONEY).alias("gross_revenue"),
        F.coalesce(F.sum(F.col("revenue") - F.col("refunds")), F.lit(0)).cast(MONEY).alias("net_revenue"),
        F.count_distinct("event_id").alias("events"))
    # The grouping number has a bit for each key that the level leaves out, the first key's highest.
    names = {sum(4 >> i for i, k in enumerate(keys) if k not in level): name for name, level in levels.items()}
    level = F.create_map(*[F.lit(x) for pair in names.items() for x in pair])[F.col("grouped").cast("int")]
    return totals.select(level.alias("level"), *keys, "rows", "tickets_sold", "gross_revenue", "net_revenue", "events").where(
        "rows > 0 or level = 'all'")


def sales_mart_from_reports(sales: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Per sale date, city and event over ``[start, end]``: tickets and kopeck amounts."""
    rows = sales.filter(F.col("sales_date").between(F.lit(start), F.lit(end)))
    agg = rows.groupBy("sales_date", "city", "event_id").agg(
        F.max_by("event_name", F.struct("exported_at", "event_name")).alias("event_name"),
        F.sum("tickets_sold").cast("bigint").alias("tickets_sold"),
        F.sum("revenue").alias("_rev"), F.sum("refunds").alias("_ref"))
    return agg.select("sales_date", "city", "event_id", "event_name", "tickets_sold",
                      to_kopecks(F.col("_rev")).alias("revenue"), to_kopecks(F.col("_ref")).alias("refunds_amount"),
                      to_kopecks(F.col("_rev") - F.col("_ref")).alias("net_revenue"))
