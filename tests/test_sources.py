"""Readers of landed files: API pages and the table reader."""

import json
import os
import tempfile

from pyspark.sql import functions as F

from boxoffice.sources.api_pages import read_api_pages
from boxoffice.sources.derived import extended_table
from boxoffice.sources.tables import SCHEMAS, Tables


def test_api_pages_yield_object_records_from_every_envelope(spark):
    folder = tempfile.mkdtemp(prefix="pages-test-")
    pages = {
        "bare.json": [{"id": 1}, 2, "x", {"id": 2}],
        "data.json": {"data": [{"id": 3}], "meta": {"page": 1}},
        "results.json": {"results": [{"id": 4}, None]},
        "single.json": {"data": {"id": 5}},
        "empty.json": {"data": []},
    }
    for name, body in pages.items():
        with open(os.path.join(folder, name), "w") as f:
            json.dump(body, f)
    with open(os.path.join(folder, "broken.json"), "w") as f:
        f.write("{not json")  # deliberately broken page, made up for the test
    ids = sorted(json.loads(r["record"])["id"] for r in read_api_pages(spark, folder).collect())
    assert ids == [1, 2, 3, 4, 5]


def test_declared_schemas_read_every_landed_table(spark, data_dir):
    t = Tables(spark, os.path.join(data_dir, "sf0.001"))
    for name in SCHEMAS:
        df = getattr(t, name)
        assert df.schema == SCHEMAS[name]
        df.limit(1).collect()


def test_only_new_files_are_read_into_an_extended_table(spark):
    source = tempfile.mkdtemp(prefix="landed-test-")
    read = []

    def build(rows):
        read.append(sorted(r["n"] for r in rows.collect()))
        return rows

    def newest(rows):
        return rows.groupBy("key").agg(F.max("n").alias("n"))

    def land(*rows):
        spark.createDataFrame(rows, "key string, n int").coalesce(1).write.mode("append").parquet(source)

    def table():
        schema = spark.createDataFrame([], "key string, n int").schema
        return {r["key"]: r["n"] for r in extended_table(spark, "newest", source, build, newest, schema, ["key"]).collect()}

    land(("a", 1), ("b", 2))
    assert table() == table() == {"a": 1, "b": 2}
    land(("b", 5), ("c", 3))
    assert table() == table() == {"a": 1, "b": 5, "c": 3}
    assert read == [[1, 2], [3, 5]]
    spark.createDataFrame([("a", 7)], "key string, n int").write.mode("overwrite").parquet(source)
    assert table() == {"a": 7} and read[2:] == [[7]]
