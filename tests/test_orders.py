"""Order typing against a row-at-a-time statement of the same rules."""

import datetime as dt
import os
import re
import tempfile

import pytest

from boxoffice.functions import jsonvalues as J
from boxoffice.operators import ingest as I
from boxoffice.operators import orders as O
from boxoffice.operators import sales as S
from boxoffice.operators.versions import latest_rows
from boxoffice.plans.orders import current_copies
from boxoffice.sources.tables import SCHEMAS, Tables
from boxoffice.sources.warehouse import bucket_of


def test_daily_totals_equal_order_totals(spark, data_dir):
    t = Tables(spark, os.path.join(data_dir, "sf0.001"))
    sales = O.current_sales(t.order_payloads, 1)
    daily = S.sales_daily(sales)
    a = sales.agg({"tickets_sold": "sum", "revenue": "sum"}).collect()[0]
    b = daily.agg({"tickets_sold": "sum", "revenue": "sum"}).collect()[0]
    assert a[0] == b[0] and a[1] == b[1]


def test_each_document_is_parsed_once(spark, data_dir):
    payloads = Tables(spark, os.path.join(data_dir, "sf0.001")).order_payloads
    for rows in (O.landed_sales(payloads.dropDuplicates()), O.current_copies_of(payloads)):
        plan = rows._jdf.queryExecution().optimizedPlan().toString()
        assert plan.lower().count("parse_json") + plan.count("parseJson") == 1


def test_newest_rows_move_the_text_that_decides_ties_once(spark):
    rows = spark.createDataFrame([("a", 1, "x", 5), ("a", 2, "x", 6), ("a", 2, "y", 7), ("b", 1, None, None)], "k string, at int, text string, n int")
    newest = latest_rows(rows, ["k"], ["at", "text"])
    assert sorted(map(tuple, newest.collect())) == [("a", 2, "y", 7), ("b", 1, None, None)]
    aggregate = re.search(r"Aggregate .*", newest._jdf.queryExecution().optimizedPlan().toString())[0]
    assert len(re.findall(r"\btext#\d+", aggregate.split("AS _row")[0])) == 1


def test_items_are_the_first_present_list(spark):
    texts = ['{"baskets": [], "items": [{"price": 2}]}', '{"baskets": [null, 3, {"price": 1}], "items": [{}]}', '{"baskets": "no list", "items": [{}]}',
             '{"baskets": 0, "order_items": [{"price": "4", "count": true}, {"price": 9, "status": "refund"}]}', '{}']
    payloads = spark.createDataFrame([(n, t) for n, t in enumerate(texts)], "n int, payload string")
    rows = O._typed_orders(O.with_document(payloads), ["n"]).collect()
    assert {r["n"]: (r["tickets_sold"], int(r["revenue"])) for r in rows} == {0: (1, 2), 1: (1, 1), 2: (0, 0), 3: (1, 4), 4: (0, 0)}


def test_objects_are_told_from_other_values_without_writing_them(spark):
    texts = ['{}', '{"a": 1}', '{"id": [2]}', '[{}]', '[]', 'null', '1', '"{"', 'true', None]
    objects = J.is_object("try_parse_json(t)")
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", J.col(objects).alias("is_object")).collect()
    assert [r["is_object"] for r in rows] == [True] * 3 + [False] * 7
    assert "to_json" not in objects


def test_run_counts_choose_current_sales_once(spark):
    order = '{"id": %d, "paid": 1, "event_id": 5, "paid_at": "2025-01-0%dT10:00:00Z", "items": [{"price": 2}]}'  # made up for the test
    rows = [(dt.datetime(2025, 1, 9, hour), hour, order % (n, n + hour)) for n in (1, 2) for hour in (1, 2)]
    tables = I.run_tables(spark.createDataFrame(rows + rows[:1], SCHEMAS["order_payloads"]), 1)
    for name in ("sales", "sales_daily", "sales_utm_daily"):
        assert "payload" not in tables[name]._jdf.queryExecution().optimizedPlan().toString()
    assert {r["table_name"]: r["rows"] for r in I.run_counts(tables).collect()} == {"staging": 4, "sales": 2, "sales_daily": 2, "sales_utm_daily": 2}


def test_stored_orders_move_their_documents_once_after_typing(spark):
    order = '{"id": %d, "paid": 1, "event_id": 5, "paid_at": "2025-01-0%dT10:00:00Z", "items": [{"price": 2}]}'  # made up for the test
    hours = [dt.datetime(2025, 1, 9, hour) for hour in (1, 2, 3)]
    source = tempfile.mkdtemp(prefix="landed-test-")

    def land(*rows):
        spark.createDataFrame(rows, SCHEMAS["order_payloads"]).coalesce(1).write.mode("append").parquet(source + "/order_payloads.parquet")
        return {(r["order_id"], r["sale_ts"].day, r["fetched_at"].hour) for r in current_copies(spark, source).collect()}

    # Of two copies fetched at once, the greater text counts.
    assert land(*[(hours[0], 1, order % (1, day)) for day in (1, 3, 2)], (hours[1], 2, order % (2, 1)), (hours[0], 1, order % (2, 1))) == {("1", 3, 1), ("2", 1, 2)}
    assert land((hours[2], 3, order % (1, 1)), (hours[0], 1, order % (2, 9)), (hours[2], 3, order % (3, 1))) == {("1", 1, 3), ("2", 1, 2), ("3", 1, 3)}

    typed = O.typed_documents(spark.read.schema(SCHEMAS["order_payloads"]).parquet(source + "/order_payloads.parquet"))
    newest = O.current_copies(typed.withColumn("bucket", bucket_of(["order_id"], 4)).repartition(4, "bucket"))
    plan = newest.sortWithinPartitions("bucket")._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"\bExchange ", plan)) == 2
