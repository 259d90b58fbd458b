"""Streaming jobs against their batch equivalents; writers' replay safety."""

import datetime as dt
import json
import os
import tempfile
from collections import Counter

from pyspark.sql import functions as F

from boxoffice.operators import changes as C
from boxoffice.operators import ingest as I
from boxoffice.operators import inventory as INV
from boxoffice.operators import orders as O
from boxoffice.sources import writers as W
from boxoffice.sources.tables import Tables
from boxoffice.sources.warehouse import Warehouse
from boxoffice.streaming import jobs as ST
from tests.compare import norm


def _rows(df, cols):
    return Counter(tuple(norm(r[c]) for c in cols) for r in df.collect())


def test_change_stream_equals_full_rebuild_and_survives_restart(spark, data_dir):
    t = Tables(spark, os.path.join(data_dir, "sf0.001"))
    work = tempfile.mkdtemp(prefix="cdc-test-")
    src = os.path.join(work, "landed")
    ST.land_in_order(t.order_changes, src, "fetched_at", 4)
    log, mart, ckpt = (os.path.join(work, n) for n in ("log", "mart", "ckpt"))
    ST.stream_changes_to_mart(spark, src, log, mart, ckpt)
    first = _rows(ST.read_mart(spark, mart), C.MART_COLUMNS)
    ST.stream_changes_to_mart(spark, src, log, mart, ckpt)  # restart: nothing new, nothing repeated
    again = _rows(ST.read_mart(spark, mart), C.MART_COLUMNS)
    want = _rows(C.rebuild_sales_mart(C.live_orders(C.orders_to_changes(t.order_changes))), C.MART_COLUMNS)
    assert first == want and again == want


def test_order_intake_emits_each_sales_row_once_with_earliest_fetch(spark, data_dir):
    t = Tables(spark, os.path.join(data_dir, "sf0.001"))
    work = tempfile.mkdtemp(prefix="intake-test-")
    src = os.path.join(work, "landed")
    ST.land_in_order(t.order_payloads, src, "fetched_at", 4)
    out, ckpt = os.path.join(work, "out"), os.path.join(work, "ckpt")
    ST.stream_order_intake(spark, src, out, ckpt)
    ST.stream_order_intake(spark, src, out, ckpt)
    got = ST.read_intake(spark, out)
    landed = O.landed_sales(t.order_payloads)
    want = landed.groupBy(*ST.INTAKE_KEYS).agg(F.min("fetched_at").alias("fetched_at"))
    cols = [*ST.INTAKE_KEYS, "fetched_at"]
    assert _rows(got, cols) == _rows(want, cols)


def test_slices_follow_each_other_and_hold_every_row_once(spark):
    start = dt.datetime(2025, 1, 1)
    rows = spark.createDataFrame([(n, start + dt.timedelta(minutes=n // 3)) for n in range(100)], "n int, at timestamp_ntz").repartition(5)
    slices = [sorted(r["n"] for r in part.collect()) for part in ST.fetch_slices(rows, "at", 4)]
    assert [n for part in slices for n in part] == list(range(100)) and all(slices)
    assert ST.fetch_slices(rows, "at", 4)[0].rdd.getNumPartitions() > 1


def test_dry_run_counts_and_writes_nothing(spark, data_dir):
    t = Tables(spark, os.path.join(data_dir, "sf0.001"))
    warehouse = os.path.join(tempfile.mkdtemp(prefix="wh-test-"), "wh")
    counts = {r["table_name"]: r["rows"] for r in I.run_ingest(t.order_payloads, warehouse,
                                                               dt.datetime(2025, 6, 1), 1, dry_run=True).collect()}
    assert not os.path.exists(warehouse)
    assert counts["sales"] == O.current_sales(t.order_payloads, 1).count()
    I.run_ingest(t.order_payloads, warehouse, dt.datetime(2025, 6, 1), 1)
    runs = spark.read.parquet(os.path.join(warehouse, "job_runs")).collect()
    assert len(runs) == 1 and runs[0]["status"] == "ok"
    daily = Warehouse(spark, warehouse).read("sales_daily")
    assert daily.count() == counts["sales_daily"]


def _walk(node, seen, out):
    if isinstance(node, list):
        for x in node:
            _walk(x, seen, out)
        return
    if not isinstance(node, dict):
        return
    if any(k in node for k in ("seat_id", "available", "admission")):
        sid = node.get("seat_id", node.get("id"))
        sid = None if sid is None else str(sid)
        free = any(node.get(k) in (True, 1, "1", "true", "True") and node.get(k) is not False
                   for k in ("available", "admission", "is_free"))
        if sid is None or sid not in seen:
            if sid is not None:
                seen.add(sid)
            out.append(free)
    zones = node.get("zones")
    if isinstance(zones, list):
        _walk(zones, seen, out)
    seats = node.get("seats")
    if isinstance(seats, list):
        _walk(seats, seen, out)
    elif isinstance(seats, dict):
        _walk(list(seats.values()), seen, out)
    offers = node.get("offers")
    if isinstance(offers, dict):
        _walk(list(offers.values()), seen, out)
    if isinstance(node.get("data"), (dict, list)):
        _walk(node["data"], seen, out)


def test_seat_counts_match_a_recursive_walk(spark, data_dir):
    for sub in ("sf0.01", "odd"):
        maps = Tables(spark, os.path.join(data_dir, sub)).seat_maps
        got = [(r["payload"], r["seats_total"], r["seats_free"]) for r in INV.count_seats(maps).collect()]
        for payload, total, free in got:
            try:
                doc = json.loads(payload)
            except (TypeError, ValueError):
                assert (total, free) == (0, 0)
                continue
            out = []
            _walk(doc, set(), out)
            assert (total, free) == (len(out), sum(out)), payload[:200]
