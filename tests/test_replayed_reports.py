"""Reports that state many runs or snapshots at once, against the runs played one by one."""

import datetime as dt
import json
import os
import random
import tempfile
from decimal import Decimal

from boxoffice.operators import bi as B
from boxoffice.operators import changes as C
from boxoffice.operators import cityguess as G
from boxoffice.operators import ingest as I
from boxoffice.operators import inventory as INV
from boxoffice.operators import sales as S
from boxoffice.sources import writers as W
from boxoffice.sources.tables import SCHEMAS
from boxoffice.sources.warehouse import Warehouse
from boxoffice.streaming import jobs as ST

START = dt.datetime(2025, 3, 1)


def _changed_orders(spark, count=300, seed=5):
    """Made-up order changes: few orders, many states, some fetched days late, some repeated."""
    draw = random.Random(seed)
    rows = []
    for _ in range(count):
        updated = START + dt.timedelta(minutes=draw.randrange(0, 6 * 24 * 60))
        late = draw.choice([1, 20, 50, 70, 110, 3000, 9000])
        rows.append((draw.randrange(40), draw.choice([1, 2, None]), str((START + dt.timedelta(days=draw.randrange(9))).date()),
                     draw.choice(["Msk", None]), draw.randrange(1, 5), Decimal(draw.randrange(1, 9) * 100),
                     draw.choice([None, Decimal(100)]), "RUB", draw.choice(["paid", "cancelled"]),
                     updated, updated + dt.timedelta(minutes=late)))
    return spark.createDataFrame(rows + rows[:10], SCHEMAS["order_changes"]), rows


def test_missed_changes_are_those_that_no_played_run_loads(spark):
    changed, rows = _changed_orders(spark)
    first, interval = START + dt.timedelta(days=1), dt.timedelta(minutes=10)
    as_of = first + dt.timedelta(days=3, minutes=4)
    loaded, watermark, run = set(), None, first
    while run <= as_of:
        start, end, following = C.capture_window(run, watermark)
        loaded |= {r for r in rows if start <= r[9] < end and r[10] <= run}
        watermark, run = following, run + interval
    want = {r for r in rows if r not in loaded and r[10] <= as_of and r[9] < end}
    got = C.missed_changes(changed, first, as_of, interval)
    expected = C.orders_to_changes(spark.createDataFrame(list(want), SCHEMAS["order_changes"])).select(*C.CHANGE_COLUMNS)
    assert loaded and want
    assert sorted(map(str, got.collect())) == sorted(map(str, expected.collect()))
    log = os.path.join(tempfile.mkdtemp(prefix="log-test-"), "log")
    for _ in range(2):
        C.append_changes(got, Warehouse(spark, log), "missed")
    C.append_changes(got, Warehouse(spark, log), "missed again")
    assert Warehouse(spark, log).read("order_changes").count() == expected.count()


def test_incremental_mart_equals_refreshes_played_day_by_day(spark):
    changed, _ = _changed_orders(spark, count=120)
    changes = C.orders_to_changes(changed, distinct=False).cache()
    last = START.date() + dt.timedelta(days=9)
    mart: dict[dt.date, list] = {}
    for day in (START.date() + dt.timedelta(days=n) for n in range(10)):
        until = changes.where(f"to_date(_loaded_at) <= date'{day}'")
        fresh: dict[dt.date, list] = {}
        for row in C.mart_rows(C.live_orders(until)).collect():
            fresh.setdefault(row["event_date"], []).append(row)
        touched = {r[0] for r in until.select("event_date").distinct().collect()}
        for date in touched:
            if date >= day - dt.timedelta(days=3):
                mart[date] = fresh.get(date, [])
    got = {r["event_date"]: r for r in C.incremental_against_full(changes, last).collect()}
    assert {d: (r["incremental_rows"], r["incremental_net"]) for d, r in got.items() if r["incremental_rows"]} == {
        d: (len(rows), sum(r["net_revenue"] for r in rows)) for d, rows in mart.items() if rows}
    assert sum(r["full_rows"] for r in got.values()) == len([r for rows in fresh.values() for r in rows])
    for date, row in got.items():
        mine, full = set(mart.get(date, [])), set(fresh.get(date, []))
        assert row["differing_rows"] == len({(r["city"], r["event_id"]) for r in mine ^ full})
        assert row["same"] == (mine == full)


def test_refund_rate_takes_the_latest_state_of_each_order(spark):
    t = [START + dt.timedelta(hours=h) for h in range(3)]
    rows = [(1, 7, "2025-03-05", "msk", 1, Decimal(100), None, "RUB", "paid", t[0], t[0]),
            (1, 7, "2025-03-05", "msk", 1, Decimal(100), Decimal(40), "RUB", "cancelled", t[1], t[1]),
            (2, 7, "2025-03-05", "msk", 1, Decimal(100), None, "RUB", "paid", t[0], t[0]),
            (3, None, "2025-03-05", "msk", 1, Decimal(0), None, "RUB", "paid", t[0], t[0])]
    got = C.event_refunds(spark.createDataFrame(rows, SCHEMAS["order_changes"])).collect()
    assert {tuple(r) for r in got} == {("7", 2, 1, Decimal("200.00"), Decimal("40.00"), 20.0),
                                       (None, 1, 0, Decimal("0.00"), Decimal("0.00"), None)}


def test_inventory_history_equals_a_snapshot_at_each_fetch(spark):
    draw = random.Random(2)
    times = [START + dt.timedelta(hours=h) for h in range(8)]
    maps = []
    for _ in range(40):
        tier = draw.choice([1, 2, 2, 3])
        seats = [{"seat_id": n, "available": draw.random() < 0.5} for n in range(draw.choice([0, 0, 3, 5]))]
        maps.append((draw.choice([1, 2]), None if tier in (1, 3) else draw.choice([10, 11]), tier,
                     draw.choice(times), json.dumps({"seats": seats})))
    records = [(1, " A ", "Msk", None, None, None, None, times[2]), (1, "B", None, None, None, None, None, times[5]),
               (2, None, "spb", None, None, None, None, times[0])]
    maps = spark.createDataFrame(maps + maps[:3], SCHEMAS["seat_maps"])
    records = spark.createDataFrame(records, SCHEMAS["event_records"])
    counted = INV.count_seats(maps).cache()
    columns = ["event_id", "event_name", "city", "tickets_total", "tickets_left"]
    got = INV.inventory_history(records, counted).collect()
    assert len(got) == maps.select("event_id", "fetched_at").distinct().count()
    assert sum(r["is_latest"] for r in got) == 2
    for at in {r["snapshot_ts"] for r in got}:
        then = {r["event_id"]: tuple(r[c] for c in columns) for r in INV.inventory_snapshot(records, maps, at, counted).collect()}
        for row in (r for r in got if r["snapshot_ts"] == at):
            assert tuple(row[c] for c in columns) == then[row["event_id"]]


def test_forecast_divides_by_the_share_sold_that_early(spark):
    day = dt.date(2025, 3, 20)
    daily = [(dt.date(2025, 3, 1), "1", "a", 3), (dt.date(2025, 3, 9), "1", "a", 5), (dt.date(2025, 3, 11), "1", "a", 2),
             (dt.date(2025, 3, 19), "2", "a", 6), (dt.date(2025, 3, 21), "2", "a", 50)]
    daily = spark.createDataFrame(daily, "sales_date date, event_id string, city string, tickets_sold bigint")
    events = [(1, dt.date(2025, 3, 10)), (2, dt.date(2025, 3, 25)), (3, dt.date(2025, 3, 21)), (4, None), (5, dt.date(2025, 6, 1))]
    got = S.forecast_event_sales(daily, spark.createDataFrame(events, "event_id bigint, start_date date"), day).collect()
    assert {r["event_id"]: (r["days_left"], r["tickets_sold"], r["pace"], r["forecast"]) for r in got} == {
        2: (5, 6, 0.3, 20.0), 3: (1, 0, 0.8, 0.0), 5: (73, 0, 0.0, None)}


def test_promo_codes_count_uses_outside_their_dates(spark):
    def order(code):
        return json.dumps({"id": 1, "promo_code": code})
    rows = [(order({"id": 5}), START, 2, Decimal(10)), (order({"id": 5}), START - dt.timedelta(days=9), 1, Decimal(20)),
            (order(None), START, 1, Decimal(7)), (order({"id": " "}), START, 1, Decimal(8))]
    orders = spark.createDataFrame(rows, "payload string, sale_ts timestamp_ntz, tickets_sold bigint, revenue decimal(18,2)")
    codes = spark.createDataFrame([("5", "TEN", "percent", Decimal(10), START.date(), None)],
                                  "promo_id string, code string, discount_type string, discount_value decimal(18,2), valid_from date, valid_to date")
    got = S.promo_code_results(orders, codes).collect()
    assert {tuple(r) for r in got} == {("5", "TEN", "percent", Decimal("10.00"), 2, 3, Decimal("30.00"), 15.0, 1),
                                       ("", None, None, None, 2, 2, Decimal("15.00"), 7.5, 0)}


def test_a_text_names_the_leftmost_then_longest_city(spark):
    aliases = spark.createDataFrame([("spb", "питер"), ("new york", "нью-йорк"), ("new", "новый"), ("(x) z", "икс"), (" ", "пусто")],
                                    "alias string, city string")
    want = {"go NEW YORK spb": "нью-йорк", "newer spb": "питер", "spb-2": None, "spb_2": "питер", "Питер!": "питер",
            "a (X) z": "икс", "": None, "(x) zz new": "новый", "нью-йорк": "нью-йорк"}
    got = G.named_cities(spark.createDataFrame([(t,) for t in want], "text string"), aliases)
    assert {r["text"]: r["city"] for r in got.collect()} == {t: c for t, c in want.items() if c}


def _payloads(spark, *orders):
    """Made-up ticket orders: (id, sale day, price, hour of the fetch)."""
    rows = [(START + dt.timedelta(hours=h), h, json.dumps({
        "id": i, "payed": 1, "payed_at": f"2025-03-0{day}T12:00:00", "event_id": 9, "city": "msk",
        "baskets": [{"price": price, "quantity": 1}]})) for i, day, price, h in orders]
    return spark.createDataFrame(rows, SCHEMAS["order_payloads"])


def test_ingest_runs_add_up_and_a_moved_order_leaves_its_day(spark):
    warehouse = os.path.join(tempfile.mkdtemp(prefix="runs-test-"), "wh")
    runs = [_payloads(spark, (1, 1, 10, 0), (4, 3, 5, 0)), _payloads(spark, (2, 1, 20, 1)), _payloads(spark, (4, 1, 5, 2), (2, 1, 99, 0))]
    for ver, payloads in enumerate(runs, 1):
        I.run_ingest(payloads, warehouse, START, ver)
    days = Warehouse(spark, warehouse).read("sales_daily").collect()
    assert [(r["sales_date"], r["tickets_sold"], r["revenue"]) for r in days] == [(dt.date(2025, 3, 1), 3, Decimal("35.00"))]


def test_recent_totals_stay_when_an_intake_batch_is_written_again(spark):
    work = tempfile.mkdtemp(prefix="recent-test-")
    source, intake, out, marks = (os.path.join(work, n) for n in ("in", "intake", "out", "marks"))
    _payloads(spark, (1, 1, 10, 0), (2, 2, 20, 1)).coalesce(1).write.parquet(source)
    ST.stream_order_intake(spark, source, intake, os.path.join(work, "intake-marks"))
    for _ in range(2):
        ST.stream_recent_sales(spark, intake, out, marks, dt.date(2025, 3, 5))
        totals = ST.read_recent_sales(spark, out).collect()
        assert [(r["event_id"], r["tickets_sold"], r["revenue"]) for r in totals] == [("9", 2, Decimal("30.00"))]
        rows = W.staged(W.read_table_rows(spark, intake), "again")
        W.replace_partitions(rows, intake, "_batch", rows.select("_batch"))


def test_monthly_freshness_looks_at_each_last_day(spark):
    def loads(*times):
        return spark.createDataFrame([(dt.datetime(*t),) for t in times], "t timestamp_ntz")
    sales = loads((2025, 1, 5, 1), (2025, 2, 28, 0), (2025, 2, 28, 3), (2025, 4, 20, 1))
    ads = loads((2025, 2, 1, 7, 30), (2025, 4, 10))
    got = B.freshness_by_month(sales, ads, dt.date(2025, 4, 10))
    want = {(dt.date(2025, 2, 28), 0, 26 * 24 + 17), (dt.date(2025, 3, 31), 30 * 24 + 21, 57 * 24 + 17),
            (dt.date(2025, 4, 10), 40 * 24 + 21, 0)}
    assert {tuple(r) for r in got.collect()} == want
    values = {(r["month"].month, r["measure"]): r["value"] for r in B.monthly_measures(got, B.OPS_FRESHNESS).collect()}
    assert values[2, "hours_sales"] == 0.0 and values[4, "hours_ads"] == 0.0 and len(values) == 6
