"""Seat maps and inventory: seat counts, per-event snapshots and sell-through.

Seat maps nest seats under ``zones``, ``seats``, ``offers`` and ``data`` to any depth. Each map is
parsed once and walked by a small Python function over Arrow batches.
"""

from __future__ import annotations

import datetime as dt

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boxoffice.functions import jsonvalues as J
from boxoffice.functions.jsontext import plain_number, read_json, write_json
from boxoffice.functions.text import blank, lower_strip, strip
from boxoffice.operators import orders as O
from boxoffice.operators.dimensions import normalize_events
from boxoffice.operators.versions import latest_rows

_FREE = (True, 1, "1", "true", "True")


def seat_counts(payload: str | None) -> tuple[int, int]:
    """Seats and free seats of one map, walked in document order with a stack of its own."""
    try:
        waiting = [read_json(payload or "null", plain_number)]
    except ValueError:
        return 0, 0
    seen: set[str] = set()
    total = free = 0
    while waiting:
        node = waiting.pop()
        if isinstance(node, list):
            waiting += reversed(node)
        if not isinstance(node, dict):
            continue
        if not {"seat_id", "available", "admission"}.isdisjoint(node):
            seat = node.get("seat_id") if node.get("seat_id") is not None else node.get("id")
            name = seat if isinstance(seat, str) or seat is None else write_json(seat)
            if name is None or name not in seen:
                total += 1
                free += any(node.get(k) in _FREE for k in ("available", "admission", "is_free"))
            seen.add(name)
        zones, seats, offers, data = map(node.get, ("zones", "seats", "offers", "data"))
        below = [data if isinstance(data, (list, dict)) else None,
                 list(offers.values()) if isinstance(offers, dict) else None,
                 list(seats.values()) if isinstance(seats, dict) else seats,
                 zones if isinstance(zones, list) else None]
        waiting += [part for part in below if isinstance(part, (list, dict))]
    return total, free


def count_seats(maps: DataFrame, payload: str = "payload") -> DataFrame:
    """Adds ``seats_total`` and ``seats_free`` for each seat-map payload, however deep it nests.

    A list walks each element; an object is a seat when it has ``seat_id``, ``available`` or
    ``admission``, and its ``zones`` (a list), ``seats`` (a list or an object's values), ``offers``
    (an object's values) and ``data`` are walked, in that order. The first occurrence of a seat id
    counts; seats without an id all count. A seat is free when ``available``, ``admission`` or
    ``is_free`` is true, 1, "1", "true" or "True". An empty or unreadable payload has no seats.
    """
    @F.pandas_udf("seats_total bigint, seats_free bigint")
    def counted(payloads: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([seat_counts(p) for p in payloads], columns=["seats_total", "seats_free"])

    rows = maps.withColumn("_counted", counted(F.col(payload)))
    return rows.select(*maps.columns, "_counted.seats_total", "_counted.seats_free")


def latest_seat_maps(maps: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """The newest map per event, show and tier (ties: greatest payload), fetched by ``as_of``."""
    rows = maps if as_of is None else maps.filter(F.col("fetched_at") <= F.lit(as_of).cast("timestamp_ntz"))
    return latest_rows(rows.withColumn("_show_key", F.coalesce(F.col("show_id"), F.lit(-1))),
                       ["event_id", "_show_key", "tier"], ["fetched_at", "payload"]).drop("_show_key")


def event_seat_totals(counted: DataFrame) -> DataFrame:
    """Per event, the first tier (1 event map, 2 shows, 3 partner map, 4 partner shows) with seats."""
    per_tier = counted.groupBy("event_id", "tier").agg(F.sum("seats_total").alias("t"),
                                                       F.sum("seats_free").alias("f"))
    with_seats = per_tier.filter(F.col("t") > 0)
    best = with_seats.groupBy("event_id").agg(F.min_by(F.struct("t", "f"), F.col("tier")).alias("b"))
    return best.select("event_id", F.col("b.t").cast("bigint").alias("tickets_total"),
                       F.col("b.f").cast("bigint").alias("tickets_left"))


def inventory_snapshot(records: DataFrame, maps: DataFrame, as_of: dt.datetime,
                       counted_maps: DataFrame | None = None) -> DataFrame:
    """Per event known by ``as_of``: name, city and seats total and left from its first tier.

    ``counted_maps`` may hold every map already counted (:func:`count_seats` over ``maps``),
    so that repeated snapshots do not walk the same payloads again.
    """
    ts = F.lit(as_of).cast("timestamp_ntz")
    events = normalize_events(records.filter(F.col("fetched_at") <= ts)).select("event_id", "event_name", "city")
    if counted_maps is None:
        counted = count_seats(latest_seat_maps(maps, as_of))
    else:
        counted = latest_seat_maps(counted_maps, as_of)
    seats = event_seat_totals(counted)
    ids = events.select("event_id").unionByName(counted.select("event_id")).distinct()
    out = ids.join(events, "event_id", "left").join(seats, "event_id", "left")
    return out.select(ts.alias("snapshot_ts"), "event_id", "event_name", "city", "tickets_total", "tickets_left")


def sell_through(inventory: DataFrame) -> DataFrame:
    """Sold seats, percent sold (two decimals, half up) and a band for events with seats."""
    rows = inventory.filter(F.col("tickets_total") > 0)
    sold = (F.col("tickets_total") - F.col("tickets_left")).cast("bigint")
    pct = F.round(sold.cast("decimal(38,6)") * 100 / F.col("tickets_total"), 2).cast("decimal(18,2)")
    band = F.when(F.col("pct_sold") > 80, "high").when(F.col("pct_sold") >= 50, "medium").otherwise("low")
    return (rows.select("event_id", "event_name", "city", "tickets_total", "tickets_left",
                        sold.alias("tickets_sold"), pct.alias("pct_sold"))
            .withColumn("band", band))


def capacity_inventory(current: DataFrame, maps: DataFrame, counted_maps: DataFrame | None = None) -> DataFrame:
    """Seats total and free over the distinct shows with live items in current orders.

    ``current`` is :func:`boxoffice.operators.orders.current_copies`. Each show counts its
    newest show map (tier 2); shows without one add nothing.
    """
    df = O.with_document(current.select("payload"))
    items = df.select(J.col(O.object_items_sql()).alias("_items"))
    live = items.select(F.explode(F.expr(f"filter(_items, it -> NOT {O._is_dead('it')})")).alias("it"))
    shows = live.select(J.col(f"try_cast({J.id_text(J.get('it', '$.show_id'))} AS BIGINT)").alias("show_id"))
    shows = shows.filter(F.col("show_id").isNotNull()).distinct()
    source = maps if counted_maps is None else counted_maps
    show_maps = latest_seat_maps(source.filter(F.col("tier") == 2)).join(shows, "show_id", "left_semi")
    counted = count_seats(show_maps) if counted_maps is None else show_maps
    return counted.groupBy("event_id").agg(F.sum("seats_total").cast("bigint").alias("tickets_total"),
                                           F.sum("seats_free").cast("bigint").alias("tickets_left"))


def event_dashboard(daily: DataFrame, inventory: DataFrame, events: DataFrame, as_of: dt.date) -> DataFrame:
    """Each event and city with sales from ``as_of - 14``: the day's and the period's sales,
    the latest seat counts and a name (inventory, then dimension, else ``Unknown Event``)."""
    recent = daily.filter(F.col("sales_date") >= F.lit(as_of - dt.timedelta(days=14)))
    on_day = F.col("sales_date") == F.lit(as_of)
    per = recent.groupBy("event_id", "city").agg(
        F.coalesce(F.sum(F.when(on_day, F.col("tickets_sold"))), F.lit(0)).cast("bigint").alias("day_tickets"),
        F.coalesce(F.sum(F.when(on_day, F.col("revenue"))), F.lit(0)).cast("decimal(18,2)").alias("day_revenue"),
        F.sum("tickets_sold").cast("bigint").alias("period_tickets"),
        F.sum("revenue").cast("decimal(18,2)").alias("period_revenue"))
    inv = inventory.select(F.col("event_id").cast("string").alias("event_id"),
                           F.col("event_name").alias("_inv_name"), "tickets_total", "tickets_left")
    dim = events.select(F.col("event_id").cast("string").alias("event_id"), F.col("event_name").alias("_dim_name"))
    j = per.join(inv, "event_id", "left").join(dim, "event_id", "left")
    name = (F.when(~blank(F.col("_inv_name")), F.col("_inv_name"))
            .when(~blank(F.col("_dim_name")), F.col("_dim_name")).otherwise(F.lit("Unknown Event")))
    out = j.select("event_id", "city", name.alias("event_name"), "day_tickets", "day_revenue",
                   "period_tickets", "period_revenue", "tickets_total", "tickets_left")
    return out.orderBy(F.desc("day_revenue"), F.desc("period_revenue"), "event_id", "city")


def sales_with_inventory(daily: DataFrame, sheet_inventory: DataFrame, as_of: dt.date) -> DataFrame:
    """Daily sales from ``as_of - 14`` with the sheet's seat counts and event name."""
    recent = daily.filter(F.col("sales_date") >= F.lit(as_of - dt.timedelta(days=14)))
    inv = sheet_inventory.select("event_id", F.col("city").alias("_inv_city"), "event_name",
                                 "tickets_total", "tickets_left")
    j = recent.join(inv, (recent["event_id"] == inv["event_id"])
                    & (F.lower(F.trim(recent["city"])) == inv["_inv_city"]), "left")
    return j.select("sales_date", recent["event_id"], "city", "event_name", "tickets_sold", "revenue",
                    "tickets_total", "tickets_left")


def inventory_history(records: DataFrame, counted_maps: DataFrame) -> DataFrame:
    """Every event's seat counts at each time one of its seat maps was fetched.

    A map counts until a newer one of the same event, show and tier replaces it, so each fetch
    adds its difference from the map it replaces, and running sums give the counts of each tier at
    every time without comparing snapshots with maps. The first tier with seats decides. Names
    come from the newest event record known by then. ``sold_since_last`` is the drop in free seats.
    """
    show = F.coalesce("show_id", F.lit(-1)).alias("show")
    maps = counted_maps.groupBy("event_id", show, "tier", "fetched_at").agg(
        F.max(F.struct("payload", "seats_total", "seats_free")).alias("m"))
    replaced = Window.partitionBy("event_id", "show", "tier").orderBy("fetched_at")
    more = [(F.col(f"m.{c}") - F.coalesce(F.lag(f"m.{c}").over(replaced), F.lit(0))).alias(c)
            for c in ("seats_total", "seats_free")]
    changes = maps.select("event_id", "tier", "fetched_at", *more)
    tiers = (1, 2, 3, 4)
    fetches = changes.groupBy("event_id", "fetched_at").agg(*[
        F.sum(F.when(F.col("tier") == t, F.col(c)).otherwise(0)).alias(f"{c}_{t}")
        for t in tiers for c in ("seats_total", "seats_free")], F.lit(True).alias("snapshot"))
    known = records.filter(F.col("event_id").isNotNull()).groupBy("event_id", "fetched_at").agg(
        F.max(F.struct("fetched_at", "name", "city")).alias("record"))

    so_far = Window.partitionBy("event_id").orderBy("fetched_at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    timeline = fetches.unionByName(known, allowMissingColumns=True)
    seats = F.coalesce(*[F.when(F.sum(f"seats_total_{t}").over(so_far) > 0, F.struct(
        F.sum(f"seats_total_{t}").over(so_far).alias("total"), F.sum(f"seats_free_{t}").over(so_far).alias("left")))
        for t in tiers])
    rows = timeline.select("event_id", F.col("fetched_at").alias("snapshot_ts"), "snapshot", seats.alias("seats"),
                           F.max("record").over(so_far).alias("record")).filter("snapshot")
    name = F.when(F.col("record").isNotNull(), F.coalesce(strip(F.col("record.name")), F.lit("")))
    city = F.when(F.col("record").isNotNull(), F.coalesce(lower_strip(F.col("record.city")), F.lit("")))
    in_order = Window.partitionBy("event_id").orderBy("snapshot_ts")
    out = rows.select("event_id", "snapshot_ts", name.alias("event_name"), city.alias("city"),
                      F.col("seats.total").alias("tickets_total"), F.col("seats.left").alias("tickets_left"))
    return out.withColumns({"sold_since_last": F.lag("tickets_left").over(in_order) - F.col("tickets_left"),
                            "is_latest": F.lead("snapshot_ts").over(in_order).isNull()})
