"""Returning buyers and restated sales, compared with plain recounts of small made-up orders."""

import datetime as dt
import random
from decimal import Decimal

from boxoffice.operators import identities as ID
from boxoffice.operators import sales as S


def test_buyers_return_in_later_months(spark):
    orders = [("a", "2024-12-31T23:00", 1), ("b", "2025-01-05T10:00", 2), ("b", "2025-01-06T10:00", 1), ("c", "2024-12-01T00:00", 1),
              ("c", "2025-03-31T10:00", 4), ("d", "2025-01-31T10:00", 1)]
    rows = [(c, dt.datetime.fromisoformat(t), n, Decimal(10 * n)) for c, t, n in orders]
    got = ID.buyer_return_rates(
        spark.createDataFrame(rows, "client_id string, sale_ts timestamp_ntz, tickets_sold long, revenue decimal(18,2)"),
        spark.createDataFrame([("a", "a"), ("b", "a"), ("c", "c"), ("d", "d")], "client_id string, buyer_id string"))
    december, january = dt.date(2024, 12, 1), dt.date(2025, 1, 1)
    assert sorted(map(tuple, got.collect())) == [
        (december, 0, 2, 2, 2, 2, Decimal("20.00"), 1.0), (december, 1, 2, 1, 2, 3, Decimal("30.00"), 0.5),
        (december, 3, 2, 1, 1, 4, Decimal("40.00"), 0.5), (january, 0, 1, 1, 1, 1, Decimal("10.00"), 1.0)]


def test_restated_sales_equal_a_recount_of_every_day(spark):
    draw, first = random.Random(5), dt.datetime(2025, 3, 1)
    copies = []
    for n in range(150):  # copies of 25 orders, many fetched at one time, which move between days
        sale = first + dt.timedelta(days=draw.randrange(4), hours=draw.randrange(24))
        fetched = first + dt.timedelta(days=draw.randrange(9), hours=draw.choice([0, 12]))
        copies.append((str(draw.randrange(25)), sale, draw.randrange(3), Decimal(draw.randrange(3) * 50), fetched, f"copy {n}"))
    copies += copies[:20] + [("1", first, 9, Decimal(9), None, "never fetched")]
    want, last = [], {}
    for day in range(10):
        end, newest = first + dt.timedelta(days=day + 1), {}
        for c in copies:
            if c[4] and c[4] < end and (c[0] not in newest or newest[c[0]][4:] < c[4:]):
                newest[c[0]] = c
        known = {d: (0, 0, 0) for d in last}
        for _, sale, tickets, revenue, *_ in newest.values():
            a, b, c = known.get(sale.date(), (0, 0, 0))
            known[sale.date()] = (a + 1, b + tickets, c + revenue)
        for date, figures in known.items():
            old = last.get(date, (0, 0, 0))
            if figures != old:
                on = end.date() - dt.timedelta(days=1)
                want.append((date, on, (on - date).days, *figures, figures[1] - old[1], figures[2] - old[2]))
        last = known
    got = S.sales_restatements(spark.createDataFrame(
        copies, "order_id string, sale_ts timestamp_ntz, tickets_sold long, revenue decimal(18,2), fetched_at timestamp_ntz, payload string")).collect()
    assert len(want) > 15 and sorted(tuple(r)[:-1] for r in got) == sorted(want)
    newest_days = {d: max(w[1] for w in want if w[0] == d) for d in last}
    assert {(r["sales_date"], r["known_on"]) for r in got if r["is_latest"]} == set(newest_days.items())
