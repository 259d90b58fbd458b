"""Connected components of a link table, computed by Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxoffice.sources.writers import staged


def connected_components(links: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """Smallest reachable node of every node named in ``links``.

    Alternates two rewrites until nothing changes: every node hands its smallest neighbour first
    to its larger neighbours, then to its smaller ones. Each keeps components intact and pulls
    them towards stars around their smallest node. Minima are combined before the shuffle, and
    the joins are plain equi-joins, so adaptive execution splits a node with very many links.

    Nodes may be numbers or text. Returns ``node`` and ``component``, of the nodes' type. Links with
    a null end and self-links are ignored.
    """
    a, b = F.col(left), F.col(right)
    edges = staged(links.where(a.isNotNull() & b.isNotNull() & (a != b))
                   .select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo")).distinct(), "links")
    before = None
    while (now := _digest(edges)) != before:
        before = now
        both = edges.select(F.col("hi").alias("u"), F.col("lo").alias("v")).union(
            edges.select(F.col("lo").alias("u"), F.col("hi").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        outward = both.where("v > u").join(least, "u").select(F.col("v").alias("hi"), F.col("m").alias("lo"))
        outward = outward.where("hi != lo").distinct()
        least = outward.groupBy("hi").agg(F.min("lo").alias("m"))
        inward = outward.join(least, "hi").select(
            F.when(F.col("lo") == F.col("m"), F.col("hi")).otherwise(F.col("lo")).alias("hi"),
            F.col("m").alias("lo"))
        edges = staged(inward.distinct(), "links")
    members = edges.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
    return members.union(edges.select("lo", "lo").distinct())


def _digest(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first())
