"""Event catalogue merged from the ticket API and spreadsheets, column by column.

Every source row gives versioned values: a value with the time it was seen and its source. The catalogue
keeps the greatest version of each, so batches may arrive late, out of order or twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boxoffice.functions.cities import canonicalize_city
from boxoffice.functions.numbers import read_number
from boxoffice.functions.text import strip
from boxoffice.functions.times import clean_date, event_date_text
from boxoffice.operators.sheets import cell, with_header
from boxoffice.operators.versions import field_values, field_versions, merge_fields
from boxoffice.sources.warehouse import Change, Warehouse, bucket_of, values_of

COLUMNS = ["event_name", "city", "start_date", "end_date", "tickets_total", "last_seen"]
#: Hash buckets of the stored catalogue.
BUCKETS = 16


def _known(text: Column) -> Column:
    """Trimmed text, NULL where it says nothing."""
    text = strip(text)
    return F.when((text != "") & (text != "-"), text)


def _entries(rows: DataFrame, aliases: DataFrame, source: int) -> DataFrame:
    rows = canonicalize_city(rows.where(F.col("event_id").isNotNull()), "raw_city", aliases)
    rows = rows.withColumns({"city": _known(F.col("city")), "last_seen": F.col("seen_at")})
    # At one time, a source with a greater number goes before others, then the greatest value.
    return merge_fields(field_versions(rows, ["event_id"], ["seen_at", F.lit(source)], COLUMNS), ["event_id"])


def record_entries(records: DataFrame, aliases: DataFrame) -> DataFrame:
    """Versioned values of the ticket API's event records."""
    total = strip(F.col("tickets_total"))
    rows = records.select(
        _known(F.col("event_id").cast("string")).alias("event_id"), _known(F.col("name")).alias("event_name"), _known(F.col("city")).alias("raw_city"),
        event_date_text(F.col("start_date")).alias("start_date"), event_date_text(F.col("finish_date")).alias("end_date"),
        F.when(total.rlike(r"^[+-]?[0-9]+$"), total.try_cast("bigint")).alias("tickets_total"), F.col("fetched_at").alias("seen_at"))
    return _entries(rows, aliases, 1)


def sheet_entries(sheet_rows: DataFrame, aliases: DataFrame) -> DataFrame:
    """Versioned values of the sheets ``events`` and ``inventory``; their event date is a start date."""
    rows = with_header(sheet_rows, ["events", "inventory"]).select(
        _known(cell("event_id")).alias("event_id"), _known(cell("event_name")).alias("event_name"), _known(cell("city")).alias("raw_city"),
        clean_date(F.coalesce(cell("event_date"), F.lit(""))).alias("start_date"), F.lit(None).cast("date").alias("end_date"),
        read_number(cell("tickets_total")).try_cast("bigint").alias("tickets_total"), F.col("exported_at").alias("seen_at"))
    return _entries(rows, aliases, 0)


def merge_into(store: Warehouse, entries: DataFrame) -> None:
    """Merge a batch of entries into the stored catalogue; only the buckets of its events are rewritten."""
    entries = entries.withColumn("bucket", bucket_of(["event_id"], BUCKETS))
    buckets = values_of(entries, "bucket")
    known = store.read("event_catalogue", buckets)
    merged = entries if known is None else merge_fields(known.unionByName(entries), ["event_id", "bucket"])
    store.commit({"event_catalogue": Change(merged, "bucket", buckets)})


def stored_catalogue(store: Warehouse) -> DataFrame:
    """One row per event with the newest known value of every column."""
    return field_values(store.read("event_catalogue").drop("bucket"), ["event_id"])
