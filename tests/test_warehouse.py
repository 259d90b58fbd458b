"""Commits of stored tables: what they rewrite, what readers see, and what a failure leaves."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from boxoffice.operators import changes as C
from boxoffice.sources.derived import extended_table
from boxoffice.sources.tables import SCHEMAS
from boxoffice.sources.warehouse import Change, Warehouse, replace_date_range, values_of


@pytest.fixture
def store(spark):
    return Warehouse(spark, os.path.join(tempfile.mkdtemp(prefix="warehouse-test-"), "wh"))


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


def test_replaced_dates_hold_only_new_rows_and_others_stay(spark, store):
    d1, d2, d3 = dt.date(2025, 5, 30), dt.date(2025, 5, 31), dt.date(2025, 6, 1)
    schema = "d date, k string, v bigint"
    assert store.read("mart") is None
    replace_date_range(store, "mart", spark.createDataFrame([(d1, "a", 1), (d2, "b", 2), (d3, "c", 3)], schema), "d", d1, d3)
    before, june = store.read("mart").drop("month"), store.parts("mart")["2025-06-01"]
    new = spark.createDataFrame([(d1, "a", 10), (d3, "x", 9)], schema)
    for _ in range(2):
        mart = replace_date_range(store, "mart", new, "d", d1, d2)
        assert rows_of(mart) == [(d1, "a", 10), (d3, "c", 3)]
    # A reader that had begun still sees the old rows, and the untouched month keeps its files.
    assert rows_of(before) == [(d1, "a", 1), (d2, "b", 2), (d3, "c", 3)]
    assert store.parts("mart")["2025-06-01"] == june
    assert store.superseded(10) == [] and len(store.superseded(1)) == 2


def test_a_load_rewrites_only_its_buckets(spark, monkeypatch):
    source = tempfile.mkdtemp(prefix="landed-test-")
    stores = []
    commit = Warehouse.commit
    monkeypatch.setattr(Warehouse, "commit", lambda self, *a, **k: (stores.append(self), commit(self, *a, **k))[1])

    def table():
        return extended_table(spark, "newest", source, lambda r: r, lambda r: r.groupBy("key").agg(F.max("n").alias("n")), schema, ["key"])

    rows = spark.range(200).select(F.col("id").cast("string").alias("key"), F.lit(1).alias("n"))
    schema = rows.schema
    rows.coalesce(1).write.mode("append").parquet(source)
    assert table().count() == 200
    before = stores[0].parts("newest")
    spark.createDataFrame([("7", 5), ("8", 6)], schema).coalesce(1).write.mode("append").parquet(source)
    assert {r["key"]: r["n"] for r in table().where("n > 1").collect()} == {"7": 5, "8": 6} and table().count() == 200
    after = stores[0].parts("newest")
    assert len(before) == 16 and 1 <= sum(after[b] != before[b] for b in before) <= 2


def test_a_failed_commit_changes_no_table_and_a_repeated_one_adds_nothing(spark, store, monkeypatch):
    rows = spark.createDataFrame([(1, "a")], "part int, k string")
    store.commit({"x": Change(rows, "part")}, "first", {"mark": "1"})
    with monkeypatch.context() as m:
        m.setattr(Warehouse, "_publish", lambda *a: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            store.commit({"x": Change(rows, "part"), "y": Change(rows, "part")}, "second", {"mark": "2"})
    assert store.tables() == ["x"] and store.note("mark") == "1" and store.read("x").count() == 1
    assert [store.commit({"x": Change(rows, "part")}, "second", {"mark": "2"}) for _ in range(2)] == [True, False]
    assert store.read("x").count() == 2 and store.note("mark") == "2"
    nothing = spark.createDataFrame([(None, "n")], "part int, k string")
    store.commit({"x": Change(nothing, "part", [1])})
    assert rows_of(store.read("x").select("part", "k")) == [(None, "n")]
    store.commit({"x": Change(nothing.limit(0), "part", [None])})
    assert store.read("x").count() == 0


def test_captures_add_each_change_once(spark, store):
    as_of = dt.datetime(2025, 3, 5, 12)
    times = [as_of - dt.timedelta(minutes=m) for m in (50, 100, 2000, 9000)]
    changed = spark.createDataFrame([(n, 1, "2025-03-09", "msk", 1, 10, None, "RUB", "paid", t, t) for n, t in enumerate(times)],
                                    "id long, event_id long, event_date string, city string, tickets_count int, total_amount int, "
                                    "refund_amount int, currency string, status string, updated_at timestamp_ntz, fetched_at timestamp_ntz")
    changed = changed.select(*[F.col(f.name).cast(f.dataType) for f in SCHEMAS["order_changes"]])
    for run in (as_of, as_of, as_of + dt.timedelta(minutes=10), as_of):
        C.run_capture(changed, store.path, run)
    log = store.read("order_changes")
    assert sorted(r["order_id"] for r in log.collect()) == ["0", "1", "2"]
    assert values_of(log, "fetched_on") and store.note("order_changes watermark") is not None
