"""Archive of landed order documents in one uniform form, with personal data masked."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from boxoffice.functions.jsontext import Digits, read_json, write_json
from boxoffice.operators.dimensions import is_personal
from boxoffice.sources.writers import staged

#: What stands in place of personal values that aren't longer texts.
MASKED = "***MASKED***"


def _masked(name: str, value):
    if not is_personal(name) or isinstance(value, (dict, list)):
        return value
    return value[:3] + "*" * (len(value) - 3) if isinstance(value, str) and not isinstance(value, Digits) and len(value) > 3 else MASKED


def archive_text(text: str | None) -> str | None:
    """A JSON object with sorted keys, no white space and masked personal values; None for anything else."""
    try:
        document = read_json(text or "")
    except ValueError:
        return None
    return write_json(document, _masked, sort_keys=True) if isinstance(document, dict) else None


@F.pandas_udf(StringType())
def _archive_text(texts: pd.Series) -> pd.Series:
    return texts.map(archive_text)


def read_documents(landed: DataFrame) -> DataFrame:
    """Landed rows with their payload's uniform text (``document``, null if it isn't a JSON object), stored.

    The archive and the quarantine table both take these rows in place of landed ones, so that each document is
    read once. The payload is only kept where it is unreadable.
    """
    if "document" in landed.columns:
        return landed
    read = landed.select("payload", "fetched_at", _archive_text("payload").alias("document"))
    return staged(read.select(F.when(F.col("document").isNull(), F.col("payload")).alias("payload"), "fetched_at", "document"), "read-documents")


def archived_documents(landed: DataFrame) -> DataFrame:
    """One row per distinct document: its text in the uniform form, when it came first and last, and how often.

    ``landed`` needs ``payload`` and ``fetched_at``. Documents that differ only in the order of keys, white space or masked
    characters are one. Rows whose payload isn't a JSON object are left to :func:`unreadable_documents`.
    """
    rows = read_documents(landed).where("document is not null")
    rows = rows.select(F.sha2("document", 256).alias("payload_hash"), F.col("document").alias("payload"), F.col("fetched_at").alias("first_seen"),
                       F.col("fetched_at").alias("last_seen"), F.lit(1).cast("bigint").alias("copies"))
    return merged_archive(rows)


def merged_archive(rows: DataFrame) -> DataFrame:
    """One row per document of several archives."""
    return rows.groupBy("payload_hash", "payload").agg(F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"),
                                                       F.sum("copies").alias("copies"))


def unreadable_documents(landed: DataFrame) -> DataFrame:
    """Landed payloads that aren't JSON objects, for the quarantine table."""
    return read_documents(landed).where("document is null").select(F.sha2(F.coalesce("payload", F.lit("")), 256).alias("payload_hash"), "payload", "fetched_at")
