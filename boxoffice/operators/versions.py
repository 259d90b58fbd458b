"""Versioned tables: newest row per key, newest value per column, new rows only and change logs.

The newest-row step is a grouped maximum of structs that start with the ordering rather than a window with
``row_number``: it aggregates partially before the shuffle, so a key repeated many times in
one partition sends one row, and no partition is sorted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _as_cols(cols) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def latest_rows(df: DataFrame, keys: Sequence[str], order: Sequence, ascending: bool = False) -> DataFrame:
    """The whole row with the greatest ``order`` tuple per key (smallest with ``ascending``).

    ``order`` lists columns or expressions compared left to right; put a tie-break last.
    Rows with equal keys and equal ordering values must be identical for a stable result.
    """
    # The columns that decide lead the row itself, so that a long text among them is moved and sorted once, not twice.
    ordering = [c.alias(f"_o{i}") for i, c in enumerate(_as_cols(order))]
    held = {c: f"_o{i}" for i, c in enumerate(order) if isinstance(c, str)}
    others = [c for c in df.columns if c not in keys and c not in held]
    pick = F.min if ascending else F.max
    agg = df.groupBy(*keys).agg(pick(F.struct(*ordering, *others)).alias("_row"))
    return agg.select(*[c if c in keys else F.col(f"_row.{held.get(c, c)}").alias(c) for c in df.columns])


def field_versions(df: DataFrame, keys: Sequence[str], order: Sequence, cols: Sequence[str]) -> DataFrame:
    """Rows in which each of ``cols`` carries the ``order`` tuple that decides between its values.

    NULL is no value. See :func:`merge_fields`.
    """
    ordering = [c.alias(f"_o{i}") for i, c in enumerate(_as_cols(order))]
    return df.select(*keys, *[F.when(F.col(c).isNotNull(), F.struct(*ordering, F.col(c).alias("value"))).alias(c) for c in cols])


def merge_fields(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key with the greatest version of every column of :func:`field_versions` rows.

    Merging merged rows again, in any order or twice, gives the same table, so batches may come late.
    """
    return df.groupBy(*keys).agg(*[F.max(c).alias(c) for c in df.columns if c not in keys])


def field_values(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The plain values of merged :func:`field_versions` rows."""
    return df.select(*keys, *[F.col(c)["value"].alias(c) for c in df.columns if c not in keys])


def insert_new_only(target_keys: DataFrame, batch: DataFrame, key: str, order: Sequence) -> DataFrame:
    """Rows of the batch whose key is not stored yet, the first of each key within the batch."""
    first = latest_rows(batch, [key], order, ascending=True)
    return first.join(target_keys.select(F.col(key)).distinct(), key, "left_anti")


def resolve_changes(changes: DataFrame, keys: Sequence[str], version: str = "_ver",
                    op: str = "_op", tiebreak: Sequence = ()) -> DataFrame:
    """Current state of a change log: keys whose newest operation is an UPSERT.

    On equal versions a DELETE wins; ``tiebreak`` orders what is left.
    """
    delete_first = F.when(F.col(op) == "DELETE", 1).otherwise(0)
    latest = latest_rows(changes, keys, [F.col(version), delete_first, *_as_cols(tiebreak)])
    return latest.filter(F.col(op) == "UPSERT")
