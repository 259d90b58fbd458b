"""Row keys: hashes over joined fields that spot repeated rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _joined(cols, sep: str) -> Column:
    return F.concat_ws(sep, *[F.coalesce(c.cast("string"), F.lit("")) for c in cols])


def md5_key(*cols: Column, sep: str = "::") -> Column:
    """Lower-case hex MD5 of the fields joined by ``sep`` (NULL fields as '')."""
    return F.md5(_joined(cols, sep))


def sha256_key(*cols: Column, sep: str = "|") -> Column:
    """Hex SHA-256 of the fields joined by ``sep`` (NULL fields as '')."""
    return F.sha2(_joined(cols, sep), 256)


def md5_64(*cols: Column, sep: str = "|") -> Column:
    """The first 64 bits of the MD5 as an unsigned integer in a decimal(20,0)."""
    hexes = F.substring(md5_key(*cols, sep=sep), 1, 16)
    return F.conv(hexes, 16, 10).cast("decimal(20,0)")
