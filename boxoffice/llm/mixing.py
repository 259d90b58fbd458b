"""Interleaving of document sources to target weights by proportionate-fair (Pfair) scheduling."""

from __future__ import annotations

import heapq
from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Documents in a block, the unit that is scheduled.
BLOCK_DOCS = 16
#: Slots of a period, about: weights are kept to one part in so many.
PERIOD_SLOTS = 10_000
#: Documents of a source that are put in order by one task, about.
TASK_DOCS = 20_000


def mix_sources(docs: DataFrame, weights: Mapping[str, float] | None = None, block_docs: int = BLOCK_DOCS) -> DataFrame:
    """Place every document in one stream in which the sources keep their target weights.

    Each source's documents are shuffled by hash and cut into blocks of ``block_docs``. While all
    sources last, each has had its weight's share of the blocks of any prefix to within less than
    one block. A source that ends leaves its slots out, and the others go on in their own
    proportion, so that every document has its place exactly once.

    ``weights`` gives target weights by source; a source it lacks gets the smallest one given.
    By default the weights are the square roots of the sources' sizes, which lifts small sources.

    ``docs`` needs ``doc_id`` and ``source``. Returns ``doc`` (the row as it came), ``source_key``
    (a null source counts as an empty name), ``block`` within the source, its ``slot``, and
    ``position``, which orders the stream and is unique but has gaps. Repeated rows have a place each.
    """
    rows = docs.select(F.struct("*").alias("doc"), F.coalesce(F.col("source").cast("string"), F.lit("")).alias("source_key"),
                       F.xxhash64("doc_id").alias("shuffle"))
    # One row a source; sources are the named feeds of a mixture, so there are few.
    sizes = {r["source_key"]: r["count"] for r in rows.groupBy("source_key").count().collect()}
    schedule = period_schedule(_target(sizes, weights))
    slots = docs.sparkSession.createDataFrame(
        [(name, turn, turns, slot) for name, placed in schedule.items() for turns in [len(placed)] for turn, slot in enumerate(placed)],
        "source_key string, turn long, turns long, first_slot long")
    period = sum(map(len, schedule.values()))

    # Rank within a source without one task holding it: rank in a range of hashes, after all earlier ranges.
    bits = max(0, (sum(sizes.values()) // TASK_DOCS).bit_length())
    rows = rows.withColumn("range", F.shiftright("shuffle", 64 - bits) if bits else F.lit(0).cast("long"))
    earlier = Window.partitionBy("source_key").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = rows.groupBy("source_key", "range").agg(F.count("*").alias("n")).select(
        "source_key", "range", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy("source_key", "range").orderBy("shuffle", "doc.doc_id")
    ranked = rows.withColumn("rank", F.row_number().over(within) - 1).join(ranges, ["source_key", "range"])
    ranked = ranked.withColumn("rank", F.col("rank") + F.col("before")).withColumn("block", F.floor(F.col("rank") / block_docs))

    turns = slots.groupBy("source_key").agg(F.first("turns").alias("turns"))
    placed = ranked.join(F.broadcast(turns), "source_key").withColumn("turn", F.col("block") % F.col("turns"))
    placed = placed.join(F.broadcast(slots.drop("turns")), ["source_key", "turn"])
    slot = F.floor(F.col("block") / F.col("turns")) * period + F.col("first_slot")
    return placed.select("doc", "source_key", "block", slot.alias("slot"),
                         (slot * block_docs + F.col("rank") % block_docs).alias("position"))


def _target(sizes: Mapping[str, int], weights: Mapping[str, float] | None) -> dict[str, float]:
    if weights is None:
        return {name: n ** 0.5 for name, n in sizes.items()}
    if not weights or min(weights.values()) <= 0:
        raise ValueError("target weights must be positive")
    return {name: weights.get(name, min(weights.values())) for name in sizes}


def period_schedule(weights: Mapping[str, float], slots: int = PERIOD_SLOTS) -> dict[str, list[int]]:
    """Slots of one period that each source's blocks take, in order.

    The k-th block of a source with ``n`` of the period's ``t`` slots is released at ``k * t / n``,
    rounded down, and due at ``(k + 1) * t / n``, rounded up. Each slot goes to the released block
    that is due first (ties by name), which meets every deadline; so no source is ever a whole
    block ahead of or behind its share. All are even at the end, and the schedule repeats.
    """
    total = sum(weights.values())
    turns = {name: max(1, round(slots * w / total)) for name, w in weights.items()}
    t = sum(turns.values())
    waiting = [(0, name, 0) for name in turns]  # release, source, turn
    heapq.heapify(waiting)
    ready: list[tuple[int, str, int]] = []  # deadline, source, turn
    placed: dict[str, list[int]] = {name: [] for name in turns}
    for slot in range(t):
        while waiting and waiting[0][0] <= slot:
            _, name, turn = heapq.heappop(waiting)
            heapq.heappush(ready, (-(-(turn + 1) * t // turns[name]), name, turn))
        _, name, turn = heapq.heappop(ready)
        placed[name].append(slot)
        if turn + 1 < turns[name]:
            heapq.heappush(waiting, ((turn + 1) * t // turns[name], name, turn + 1))
    return placed
