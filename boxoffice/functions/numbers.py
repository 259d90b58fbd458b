"""Reading numbers written by people and converting money between roubles and kopecks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"


def read_number(text: Column) -> Column:
    """Spreadsheet number: spaces and no-break spaces removed, a comma is the decimal point; NULL if unreadable."""
    s = F.regexp_replace(text, r"[\s\u00a0\u202f]", "")
    return F.regexp_replace(s, ",", ".").try_cast("decimal(38,6)")


def clean_number(text: Column, as_integer: bool = False) -> Column:
    """:func:`read_number` with 0 for blank, ``-`` or unreadable text. Integers truncate toward zero."""
    val = F.coalesce(read_number(text), F.lit(0).cast("decimal(38,6)"))
    return val.cast("bigint") if as_integer else val.cast(MONEY)


def clean_report_number(text: Column, as_integer: bool = False) -> Column:
    """Mailed-report numbers: also drops currency text, with its full stop, around the digits."""
    s = F.regexp_replace(text, r"\p{L}+\.?", "")
    s = F.regexp_replace(s, "[^0-9,.+-]", "")
    s = F.regexp_replace(s, ",", ".")
    val = F.coalesce(s.try_cast("decimal(38,6)"), F.lit(0).cast("decimal(38,6)"))
    return val.cast("bigint") if as_integer else val.cast(MONEY)


def to_kopecks(roubles: Column) -> Column:
    """Exact roubles x 100 as a whole number of kopecks."""
    return (roubles.cast("decimal(38,2)") * 100).cast("bigint")


def from_kopecks(kopecks: Column) -> Column:
    """Kopecks back to roubles with two decimals."""
    return (kopecks.cast("decimal(38,0)") / 100).cast(MONEY)
