"""Buyers joined over shared contacts, and events whose sales several sources report."""

import datetime as dt
import json
import os
import random
from decimal import Decimal

from boxoffice.operators import identities as ID
from boxoffice.operators import orders as O
from boxoffice.operators import sales as S
from boxoffice.operators.components import connected_components
from boxoffice.plans import orders as orders_jobs


def test_components_of_text_nodes_equal_a_plain_search(spark):
    draw = random.Random(3)
    links = [(str(draw.randrange(200)), str(draw.randrange(200))) for _ in range(130)]
    links += [(f"chain{n:02}", f"chain{n + 1:02}") for n in range(40)] + [("hub", f"spoke{n}") for n in range(50)]
    links += [("alone", "alone"), (None, "1"), links[0]]
    near: dict[str, set] = {}
    for a, b in links:
        if a is not None and a != b:
            near.setdefault(a, set()).add(b)
            near.setdefault(b, set()).add(a)
    want = {}
    for node in sorted(near):
        found = [node]
        while found:
            at = found.pop()
            if at not in want:
                want[at] = node
                found += near[at]
    got = connected_components(spark.createDataFrame(links, "a string, b string")).collect()
    assert len(got) == len(want) and dict(map(tuple, got)) == want


def _order(number, client, day=1, price=100):
    """A made-up paid order."""
    return {"id": number, "payed": 1, "payed_at": f"2025-03-{day:02}T09:00:00Z", "event_id": 1,
            "client": client, "baskets": [{"price": price}]}


def test_client_ids_join_over_a_chain_of_contacts(spark):
    # All people and contacts here are made up for the test.
    docs = [
        _order(1, {"id": 30, "email": " Ann@x.test ", "phone": "+7 (900) 1"}, day=5),
        _order(2, {"id": 4, "email": "ann@X.test"}, day=2, price=50),
        _order(3, {"id": "200", "details": {"phone": "79001"}}, day=9),
        _order(4, {"id": 200, "email": ""}, day=3),
        _order(5, {"id": 5, "email": "", "phone": "n/a"}),
        _order(6, {"id": 6, "phone": "-"}),
        _order(7, {"email": "ann@x.test"}),
        _order(8, None),
    ]
    landed = spark.createDataFrame([(dt.datetime(2025, 4, 1), n, json.dumps(d)) for n, d in enumerate(docs)],
                                   "fetched_at timestamp_ntz, poll_id bigint, payload string")
    orders = ID.orders_with_clients(O.current_copies_of(landed))
    buyers = ID.buyers_of_clients(orders)
    assert {r["client_id"]: r["buyer_id"] for r in buyers.collect()} == {
        "30": "200", "4": "200", "200": "200", "5": "5", "6": "6"}
    rows = {r["buyer_id"]: tuple(r)[1:] for r in ID.buyer_totals(orders, buyers).collect()}
    noon = lambda day: dt.datetime(2025, 3, day, 12)
    assert rows == {"200": (3, 4, 4, Decimal("350.00"), noon(2), noon(9)),
                    "5": (1, 1, 1, Decimal("100.00"), noon(1), noon(1)),
                    "6": (1, 1, 1, Decimal("100.00"), noon(1), noon(1))}


def test_the_first_source_that_has_an_event_gives_its_sales(spark):
    day, other = dt.date(2025, 5, 1), dt.date(2025, 5, 2)
    at = lambda hour: dt.datetime(2025, 5, 3, hour)
    money = "revenue decimal(18,2), refunds decimal(18,2)"
    daily = spark.createDataFrame([(day, "1", "a", 2, Decimal(20)), (other, "1", "b", 3, Decimal(30))],
                                  "sales_date date, event_id string, city string, tickets_sold bigint, revenue decimal(18,2)")
    sheet = spark.createDataFrame([("1", 9, Decimal(90), Decimal(0)), ("2", 4, Decimal(40), Decimal(5))],
                                  f"event_id string, tickets_sold bigint, {money}")
    mail = spark.createDataFrame(
        [(day, " GALA ", at(1), 7, Decimal(70), Decimal(0)), (day, "gala", at(2), 5, Decimal(50), Decimal(1)),
         (day, "Gala", at(2), 5, Decimal(50), Decimal(9)), (day, "twice", at(1), 1, Decimal(1), Decimal(0)),
         (day, "", at(1), 1, Decimal(1), Decimal(0)), (other, "gala", at(3), 1, Decimal(1), Decimal(0))],
        f"event_date date, event_name string, received_at timestamp_ntz, tickets_sold bigint, {money}")
    events = spark.createDataFrame([(3, "Gala", day), (4, "Twice", day), (5, "twice", day), (6, "", day), (7, "Gala", None)],
                                   "event_id bigint, event_name string, start_date date")
    rows = {r["event_id"]: tuple(r)[1:] for r in S.unify_event_sales(daily, sheet, mail, events).collect()}
    assert rows == {
        "1": (5, Decimal(50), 9, Decimal(90), None, None, "api", 5, Decimal(50)),
        "2": (None, None, 4, Decimal(35), None, None, "sheet", 4, Decimal(35)),
        "3": (None, None, None, None, 5, Decimal(49), "mail", 5, Decimal(49))}


def test_buyer_reports_read_the_documents_once(spark, data_dir):
    for report in (orders_jobs.buyer_identities, orders_jobs.buyer_return_rates):
        plan = report(spark, os.path.join(data_dir, "sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
        assert "parse" not in plan.lower() and "payload" not in plan
