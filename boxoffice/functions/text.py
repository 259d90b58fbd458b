"""Text cleaning shared by the jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip(col: Column) -> Column:
    """Remove leading and trailing white space of any kind (not only the ASCII space)."""
    return F.regexp_replace(col, r"(?U)^\s+|\s+$", "")


def blank(col: Column) -> Column:
    """True when the value is NULL or only white space."""
    return F.coalesce(strip(col) == "", F.lit(True))


def lower_strip(col: Column) -> Column:
    return F.lower(strip(col))
