"""City names: alias lookups and canonical spelling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boxoffice.functions.text import lower_strip


def clean_city(col: Column) -> Column:
    """Lower-case, strip, then drop everything but letters, digits, underscores and hyphens."""
    return F.regexp_replace(lower_strip(col), r"[^\p{L}\p{Nd}_-]", "")


def alias_lookup(aliases: DataFrame) -> DataFrame:
    """The alias table keyed on its lower-cased alias; the planner broadcasts it while it is small.

    Aliases that differ only in case are one, with the first of their cities.
    """
    return aliases.groupBy(F.lower(F.col("alias")).alias("_alias_key")).agg(F.min("city").alias("_alias_city"))


def map_city(df: DataFrame, key: Column, aliases: DataFrame, out: str = "city") -> DataFrame:
    """Add ``out``: the alias's city when ``key`` equals an alias, else ``key`` itself."""
    tmp = df.withColumn("_city_key", key)
    joined = tmp.join(alias_lookup(aliases), F.col("_city_key") == F.col("_alias_key"), "left")
    return (joined.withColumn(out, F.coalesce(F.col("_alias_city"), F.col("_city_key")))
            .drop("_city_key", "_alias_key", "_alias_city"))


def apply_city_aliases(df: DataFrame, col: str, aliases: DataFrame, out: str = "city") -> DataFrame:
    """Case-insensitive alias lookup; a miss keeps the trimmed, lower-cased city."""
    return map_city(df, lower_strip(F.col(col)), aliases, out)


def canonicalize_city(df: DataFrame, col: str, aliases: DataFrame, out: str = "city") -> DataFrame:
    """Clean the city text (``clean_city``) and look it up; a miss keeps the cleaned text."""
    return map_city(df, clean_city(F.col(col)), aliases, out)
