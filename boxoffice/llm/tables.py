"""Intermediate tables that survive the loss of executors, and schemas of derived ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from boxoffice.session import scratch_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once under the shared checkpoint folder and read it back.

    Cuts lineage and keeps a result that several later steps read from being computed again.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def with_fields(df: DataFrame, **types: str) -> StructType:
    """Schema of ``df`` with further fields, given as name and type, at its end."""
    more = StructType.fromDDL(", ".join(f"{name} {kind}" for name, kind in types.items()))
    return StructType([*df.schema.fields, *more.fields])
