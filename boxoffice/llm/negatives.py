"""Hard negatives for contrastive training: rows of another label that score nearly as high as a positive."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boxoffice.llm.tables import stored
from boxoffice.session import scratch_path

#: Anchors that are compared with all rows in one pass, about; their vectors and positives reach every task.
BLOCK_ANCHORS = 20_000
#: Anchors and candidates of a tile, and the side below which tiles are multiplied directly.
TILE_ANCHORS, TILE_ROWS = 512, 4096
DIRECT = 48
#: Greatest size of a component once scaled, so that scores and their order fit a 64-bit integer.
LARGEST = 1 << 20

_NONE = np.iinfo(np.int64).min


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3,
                   window: tuple[int, int] = (50, 95), scale: int = 256) -> DataFrame:
    """The best rows of other labels for each anchor and positive whose score lies in a window below the positive's.

    ``vectors`` needs ``vec_id``, ``label`` and ``embedding`` (array of numbers); ``is_anchor`` picks the anchors.
    Components are multiplied by ``scale`` and rounded down. A row's score is its inner product with the anchor,
    exactly; higher scores come first, ties in order of ``vec_id``. The ``positives`` best other rows of the
    anchor's label are its positives. Of the rows of other labels, those with a score from ``window[0]`` to
    ``window[1]`` percent of the positive's follow, the ``negatives`` best of them. Returns ``anchor_id``,
    ``positive_id``, ``rank`` from 1, ``negative_id``, ``positive_score`` and ``negative_score``.

    Rows that lack ``vec_id``, ``label`` or ``embedding``, or hold a null or non-finite component or one of 4096 or
    more (at the given scale), take no part. Short vectors count as filled up with zeros. If a ``vec_id`` is
    repeated, the row with the least label, then vector, counts. Other columns are ignored.
    """
    spark = vectors.sparkSession
    point = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    sound = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double") * scale) < LARGEST, F.lit(False)))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & sound).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.coalesce(is_anchor, F.lit(False)).alias("asks"),
        F.struct(F.col("label").cast("long").alias("label"), point.cast("array<int>").alias("point")).alias("row"))
    rows = stored(rows.groupBy("vec_id").agg(F.min("row").alias("row"), F.max("asks").alias("asks")).select(
        "vec_id", "row.label", "row.point", "asks"), "scaled-vectors")

    blocks = -(-rows.where("asks").count() // BLOCK_ANCHORS)
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    path = scratch_path(spark, "hard-negatives")
    spark.createDataFrame([], schema).write.parquet(path)
    for block in range(blocks):
        anchors = rows.where(F.col("asks") & (F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block)).select("vec_id", "label", "point").toArrow()
        if not len(anchors):
            continue
        shared = spark.sparkContext.broadcast((anchors["vec_id"].to_numpy(), anchors["label"].to_numpy(), _matrix(anchors["point"])))
        near = rows.select("vec_id", "label", "point").mapInArrow(
            lambda batches, shared=shared: _best_of_label(batches, *shared.value, positives), "anchor_id long, positive_id long, positive_score long")
        order = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
        # At most ``positives`` rows for each anchor of the block.
        pairs = near.withColumn("n", F.row_number().over(order)).where(F.col("n") <= positives).orderBy("anchor_id", "n").toArrow()
        wanted = spark.sparkContext.broadcast(tuple(pairs[c].to_numpy() for c in ("anchor_id", "positive_id", "positive_score")))
        found = rows.select("vec_id", "label", "point").mapInArrow(
            lambda batches, shared=shared, wanted=wanted: _best_in_window(batches, *shared.value, *wanted.value, window, negatives),
            "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
        order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
        found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives).select(
            "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score").write.mode("append").parquet(path)
    return spark.read.schema(schema).parquet(path)


def strassen(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact product of two int64 matrices by seven products of their quarters, padded with zeros.

    Sums may pass the range of 64 bits on the way: all steps are exact modulo 2^64, so the result is
    right if it fits.
    """
    rows, inner, columns = a.shape[0], a.shape[1], b.shape[1]
    if min(rows, inner, columns) <= DIRECT:
        # Floating point multiplies much faster, and exactly while no sum can pass 53 bits.
        reach = (int(np.abs(a).max(initial=0)) + 1) * (int(np.abs(b).max(initial=0)) + 1) * max(1, inner)
        return (a.astype(np.float64) @ b.astype(np.float64)).astype(np.int64) if 0 < reach < 1 << 53 else a @ b
    if rows % 2 or inner % 2 or columns % 2:
        a = np.pad(a, ((0, rows % 2), (0, inner % 2)))
        b = np.pad(b, ((0, inner % 2), (0, columns % 2)))
    r, i, c = (side // 2 for side in (a.shape[0], a.shape[1], b.shape[1]))
    a11, a12, a21, a22 = a[:r, :i], a[:r, i:], a[r:, :i], a[r:, i:]
    b11, b12, b21, b22 = b[:i, :c], b[:i, c:], b[i:, :c], b[i:, c:]
    m1, m2, m3 = strassen(a11 + a22, b11 + b22), strassen(a21 + a22, b11), strassen(a11, b12 - b22)
    m4, m5 = strassen(a22, b21 - b11), strassen(a11 + a12, b22)
    m6, m7 = strassen(a21 - a11, b11 + b12), strassen(a12 - a22, b21 + b22)
    product = np.empty((2 * r, 2 * c), np.int64)
    product[:r, :c], product[:r, c:] = m1 + m4 - m5 + m7, m3 + m5
    product[r:, :c], product[r:, c:] = m2 + m4, m1 - m2 + m3 + m6
    return product[:rows, :columns]


class BestRows:
    """The best ``size`` scores of each of many slots, which take in further ones at any time."""

    def __init__(self, slots: int, size: int):
        self.scores = np.full((slots, size), _NONE, np.int64)
        self.ids = np.full((slots, size), np.iinfo(np.int64).max, np.int64)

    def merge(self, slots: slice | np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Take in ``scores`` (a row for each slot, ``_NONE`` where a row is ruled out) of rows ``ids``, in ascending order."""
        size, count = self.scores.shape[1], scores.shape[1]
        # Score and place in one number: no two are equal, and ties go to the smaller id.
        keys = np.where(scores == _NONE, _NONE, scores * count + (count - 1 - np.arange(count)))
        if count > size:
            keys = np.partition(keys, count - size, axis=1)[:, count - size:]
        there = keys != _NONE
        new_scores = np.where(there, keys // count, _NONE)
        new_ids = np.where(there, ids[np.where(there, count - 1 - keys % count, 0)], np.iinfo(np.int64).max)
        scores = np.concatenate((self.scores[slots], new_scores), 1)
        ids = np.concatenate((self.ids[slots], new_ids), 1)
        order = np.lexsort((ids, ~scores), axis=1)[:, :size]
        self.scores[slots], self.ids[slots] = np.take_along_axis(scores, order, 1), np.take_along_axis(ids, order, 1)

    def rows(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Slot, id and score of every row held."""
        slot, place = np.nonzero(self.scores != _NONE)
        return slot, self.ids[slot, place], self.scores[slot, place]


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """The vectors of a list column as rows, filled up with zeros to the longest."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    sizes = column.value_lengths().to_numpy()
    matrix = np.zeros((len(sizes), int(sizes.max(initial=0))), np.int64)
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = column.flatten().to_numpy()
    return matrix


def _tiles(batches: Iterator[pa.RecordBatch], points: np.ndarray) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray]]:
    """Scores of some anchors (a slice) with some rows, and the rows' ids (ascending) and labels."""
    for batch in batches:
        for begin in range(0, batch.num_rows, TILE_ROWS):
            part = batch.slice(begin, TILE_ROWS)
            ids, stock = part.column("vec_id").to_numpy(), _matrix(part.column("point"))
            order = np.argsort(ids)
            width = min(stock.shape[1], points.shape[1])
            stock = np.ascontiguousarray(stock[order, :width].T)
            for first in range(0, len(points), TILE_ANCHORS):
                own = slice(first, min(first + TILE_ANCHORS, len(points)))
                yield own, strassen(points[own, :width], stock), ids[order], part.column("label").to_numpy()[order]


def _best_of_label(batches: Iterator[pa.RecordBatch], anchors: np.ndarray, labels: np.ndarray, points: np.ndarray,
                   size: int) -> Iterator[pa.RecordBatch]:
    best = BestRows(len(anchors), size)
    for own, scores, ids, stock_labels in _tiles(batches, points):
        fits = (stock_labels == labels[own, None]) & (ids != anchors[own, None])
        best.merge(own, np.where(fits, scores, _NONE), ids)
    slot, ids, scores = best.rows()
    yield pa.RecordBatch.from_arrays([pa.array(c) for c in (anchors[slot], ids, scores)], ["anchor_id", "positive_id", "positive_score"])


def _best_in_window(batches: Iterator[pa.RecordBatch], anchors: np.ndarray, labels: np.ndarray, points: np.ndarray, asking: np.ndarray,
                    positives: np.ndarray, positive_scores: np.ndarray, window: tuple[int, int], size: int) -> Iterator[pa.RecordBatch]:
    """Best rows of other labels for each pair of anchor and positive; the pairs come in order of their anchors."""
    best = BestRows(len(asking), size)
    order = np.argsort(anchors)
    row = order[np.searchsorted(anchors[order], asking)] if len(asking) else asking
    for own, scores, ids, stock_labels in _tiles(batches, points):
        scores = np.where(stock_labels != labels[own, None], scores, _NONE)
        here = np.flatnonzero((row >= own.start) & (row < own.stop))
        for some in np.array_split(here, -(-len(here) // TILE_ANCHORS)) if len(here) else ():
            seen, least, most = scores[row[some] - own.start], *(share * positive_scores[some, None] for share in window)
            fits = (seen != _NONE) & (100 * seen >= least) & (100 * seen <= most)
            best.merge(some, np.where(fits, seen, _NONE), ids)
    slot, ids, scores = best.rows()
    columns = [asking[slot], positives[slot], positive_scores[slot], ids, scores]
    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns],
                                     ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])
