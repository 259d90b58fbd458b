"""One order ingest run: landed payloads to staging, current sales, daily facts and archive.

The run types its payloads once and fans them out to its tables, which change in one commit. It counts
what each table receives and logs one row with status, times and counts, also when it fails. A dry run
computes the same counts and writes nothing to the warehouse. Counts are one-row aggregates; only those
numbers reach the driver.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import time
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxoffice.functions.links import UTM_TAGS
from boxoffice.functions.numbers import MONEY
from boxoffice.operators import orders as O
from boxoffice.operators.dimensions import mask_personal_data
from boxoffice.operators.sales import DAILY_KEYS, sales_daily, sales_utm_daily
from boxoffice.operators.versions import latest_rows
from boxoffice.sources import writers as W
from boxoffice.sources.warehouse import Change, Warehouse, bucket_of, values_of

#: Hash buckets of the stored sales table.
BUCKETS = 64


def run_tables(payloads: DataFrame, ver: int) -> dict[str, DataFrame]:
    """What one run brings: staging copies, current sales and both daily facts of its orders."""
    landed = W.staged(O.landed_sales(payloads.dropDuplicates()), "landed-sales")
    # Three tables come from the current sales, which are chosen by moving every document.
    sales = W.staged(O.sales_from_copies(O.current_copies(landed), ver), "current-sales")
    return {"staging": landed.withColumn("_dedup_key", O.staging_key(landed)), "sales": sales,
            "sales_daily": sales_daily(sales), "sales_utm_daily": sales_utm_daily(sales)}


def run_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows per written table, as one small DataFrame (table_name, rows)."""
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def merged_sales(sales: DataFrame, warehouse: Warehouse) -> dict[str, Change]:
    """Changes that a run's sales rows make to the stored sales and to both daily facts.

    Stored sales hold one row per order, in hash buckets of the order id; the later fetch of an order wins.
    Only the buckets of the run's orders are read and rewritten. The facts change by what those orders
    add, less what they had added before, so no other order of a day is read. A fact row counts its orders
    and goes when none is left.
    """
    batch = W.staged(sales.withColumn("bucket", bucket_of(["order_id"], BUCKETS)), "batch-sales")
    touched = values_of(batch, "bucket")
    stored = warehouse.read("sales", touched)
    old = batch.limit(0) if stored is None else stored
    merged = W.staged(latest_rows(old.unionByName(batch), ["order_id"], ["fetched_at", "_ver"]), "merged-sales")
    changes = {"sales": Change(merged, "bucket", touched)}

    ids = batch.select("order_id").distinct()
    signed = (old.join(ids, "order_id", "left_semi").withColumn("orders", F.lit(-1))
              .unionByName(merged.join(ids, "order_id", "left_semi").withColumn("orders", F.lit(1))))
    signed = signed.withColumns({"sales_date": F.to_date("sale_ts"), "tickets_sold": F.col("tickets_sold") * F.col("orders"),
                                 "revenue": F.col("revenue") * F.col("orders"), **{t: F.coalesce(t, F.lit("")) for t in UTM_TAGS}})
    for name, keys in (("sales_daily", DAILY_KEYS), ("sales_utm_daily", [*DAILY_KEYS, *UTM_TAGS])):
        added = W.staged(_summed(signed, keys), name)
        days = values_of(added, "sales_date")
        known = warehouse.read(name, days)
        fact = added if known is None else _summed(known.unionByName(added), keys)
        changes[name] = Change(fact.where("orders > 0"), "sales_date", days)
    return changes


def _summed(rows: DataFrame, keys: list[str]) -> DataFrame:
    return rows.groupBy(*keys).agg(F.sum("tickets_sold").cast("bigint").alias("tickets_sold"), F.sum("revenue").cast(MONEY).alias("revenue"),
                                   F.sum("orders").cast("bigint").alias("orders"))


def _changes(tables: dict[str, DataFrame], payloads: DataFrame, warehouse: Warehouse, as_of: dt.datetime, ver: int) -> dict[str, Change]:
    staging = tables["staging"].drop("payload").withColumns({"sales_date": F.to_date("sale_ts"), "_ver": F.lit(ver).cast("bigint")})
    archive = W.archive_raw(mask_personal_data(payloads.select("payload")), "ticket_api", "orders", as_of)
    return {**merged_sales(tables["sales"], warehouse), "order_staging": Change(staging, "sales_date"),
            "raw_archive": Change(archive.withColumn("ingested_on", F.to_date("ingested_at")), "ingested_on")}


def run_ingest(payloads: DataFrame, warehouse: str, as_of: dt.datetime, ver: int,
               dry_run: bool = False) -> DataFrame:
    """Load one batch of landed orders into ``warehouse`` and log the run; returns the counts.

    All tables change in one commit, named after ``ver``: a run that fails changes none of them, and one
    that is repeated with the same ``ver`` changes nothing more.
    """
    spark = payloads.sparkSession
    store = Warehouse(spark, warehouse)
    started = dt.datetime.now()
    run_id = str(uuid.uuid4())
    t0 = time.monotonic()

    def log(status: str, rows: dict[str, int], message: str) -> None:
        if not dry_run:
            metrics = {"duration": round(time.monotonic() - t0, 3), "rows": rows}
            W.log_run(spark, os.path.join(warehouse, "job_runs"), "ticket_api", run_id, started,
                      dt.datetime.now(), status, rows.get("sales", 0), message, json.dumps(metrics))

    try:
        tables = run_tables(payloads, ver)
        counts = run_counts(tables)
        rows = {r["table_name"]: r["rows"] for r in counts.collect()}
        if not dry_run and not store.holds(f"ticket_api {ver}"):
            store.commit(_changes(tables, payloads, store, as_of, ver), f"ticket_api {ver}")
    except Exception as exc:  # the run is logged as failed, then the error propagates
        log("error", {}, str(exc))
        raise
    log("ok", rows, "")
    return counts
