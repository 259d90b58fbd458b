"""Comparison of a Spark report with rows from DuckDB, ignoring row order and value types."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import duckdb

TABLES = ["order_payloads", "event_records", "seat_maps", "order_changes", "ad_catalog", "ad_stats",
          "ad_report_lines", "sheet_rows", "plan_rows", "mail_messages", "job_runs", "city_aliases"]


def norm(v):
    if isinstance(v, (Decimal, float)):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def duck_rows(root: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, [tuple(norm(v) for v in r) for r in rel.fetchall()]


def spark_rows(df, cols):
    return [tuple(norm(r[c]) for c in cols) for r in df.collect()]
