"""Approximate nearest neighbours with a hierarchical k-means tree searched best bin first."""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boxoffice.llm.tables import stored, with_fields

#: Vectors that the tree is fitted on, about; every vector is indexed.
SAMPLE_ROWS = 20_000
#: Vectors of a leaf, about, as long as the sample leaves SAMPLE_PER_LEAF to fit it on.
LEAF_ROWS = 500
SAMPLE_PER_LEAF = 20
BRANCHES = 12
#: Queries whose true neighbours are found by brute force to set the number of leaves visited.
CALIBRATION_QUERIES = 200
TARGET_RECALL = 0.95
#: Most vectors of a leaf that one task compares; larger leaves are split.
PART_ROWS = 4096


@dataclass
class KMeansTree:
    """Centres of all nodes and the children of each; a node without children is a leaf."""

    centres: np.ndarray
    children: list[list[int]] = field(default_factory=list)

    def leaves(self, vector: np.ndarray, visits: int, sizes: dict[int, int] | None = None, least: int = 0) -> list[int]:
        """The ``visits`` nearest leaves: the nearest node waiting is always opened next.

        ``sizes`` says how many vectors each leaf holds; more leaves follow until they hold ``least``.
        """
        queue, found, held = [(0.0, 0)], [], 0
        while queue and (len(found) < visits or held < least):
            _, node = heapq.heappop(queue)
            below = self.children[node]
            if not below:
                found.append(node)
                held += (sizes or {}).get(node, 0)
                continue
            gaps = ((self.centres[below] - vector) ** 2).sum(axis=1)
            for gap, child in zip(gaps.tolist(), below):
                heapq.heappush(queue, (gap, child))
        return found

    def home_leaves(self, vectors: np.ndarray) -> np.ndarray:
        """Leaf in which each vector is filed: the nearest child is taken at every level."""
        home = np.zeros(len(vectors), np.int64)
        todo = [(0, np.arange(len(vectors)))]
        while todo:
            node, rows = todo.pop()
            below = self.children[node]
            if not below or not len(rows):
                home[rows] = node
                continue
            nearest = _nearest(vectors[rows], self.centres[below])
            todo += [(child, rows[nearest == i]) for i, child in enumerate(below)]
        return home


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 10, recall: float = TARGET_RECALL) -> DataFrame:
    """The ``k`` nearest other vectors found for each query, by Euclidean distance.

    ``vectors`` needs ``vec_id`` and ``embedding`` (array of numbers); ``is_query`` picks the queries.
    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score`` (the distance in double
    precision), ties in order of ``vec_id``. Enough leaves are visited for the share ``recall`` of
    true neighbours among queries whose neighbours were also found by brute force, and more where
    those hold under ``k`` others.

    Vectors that are null, empty or zero, hold a null or non-finite component, lack a ``vec_id`` or
    differ in length from most others take no part. If a ``vec_id`` is repeated, its nearest vector counts.
    """
    item = F.col("embedding").cast("array<double>")
    sound = F.forall(item, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding"), is_query.alias("asks"),
                          F.size("embedding").alias("width"))
    rows = rows.where(F.col("vec_id").isNotNull() & sound & F.exists(item, lambda x: x != 0))
    width = rows.groupBy("width").count().orderBy(F.desc("count"), "width").first()
    result = "query_id long, rank int, vec_id long, score double"
    if width is None:
        return vectors.sparkSession.createDataFrame([], result)
    rows = rows.where(F.col("width") == width["width"]).drop("width")

    tree = fit_tree(rows, width["count"])
    filed = stored(_filed(rows, tree), "filed-vectors")
    visits = _calibrated_visits(filed, tree, k, recall)
    # A leaf that holds many vectors is split, and queries that visit it go to each part.
    parts = filed.groupBy("leaf").agg(F.ceil(F.count("*") / PART_ROWS).alias("parts"))
    stock = filed.join(parts, "leaf").select("leaf", F.pmod(F.xxhash64("vec_id"), "parts").alias("part"), "vec_id", "embedding")
    # The tree, and so the number of its leaves, is bounded by the sample.
    sizes = {r["leaf"]: r["n"] for r in filed.groupBy("leaf").agg(F.count_distinct("vec_id").alias("n")).collect()}
    asked = _visits(filed.where("asks"), tree, visits, sizes, k + 1).join(parts, "leaf").select(
        "leaf", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"), "vec_id", "embedding")

    def compare(queries: pa.Table, stock: pa.Table) -> pa.Table:
        return _nearest_rows(queries["vec_id"].to_numpy(), _matrix(queries["embedding"]),
                             stock["vec_id"].to_numpy(), _matrix(stock["embedding"]), k)

    near = asked.groupBy("leaf", "part").cogroup(stock.groupBy("leaf", "part")).applyInArrow(
        compare, "query_id long, vec_id long, score double")
    near = near.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return near.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)


def fit_tree(rows: DataFrame, total: int) -> KMeansTree:
    """Tree fitted on a sample of about ``SAMPLE_ROWS`` rows, chosen by hash of ``vec_id``."""
    share = min(1.0, SAMPLE_ROWS / total)
    sample = rows.where(F.pmod(F.xxhash64("vec_id"), F.lit(1_000_000)) < share * 1_000_000).select("vec_id", "embedding")
    table = sample.orderBy("vec_id").toArrow()
    points = _matrix(table["embedding"])
    leaf = max(SAMPLE_PER_LEAF, round(LEAF_ROWS * share))
    centres, children = [points.mean(axis=0) if len(points) else np.zeros(0)], [[]]
    todo = [(0, points)]
    while todo:
        node, own = todo.pop()
        if len(own) <= leaf:
            continue
        found = _k_means(own, min(BRANCHES, -(-len(own) // leaf)))
        side = _nearest(own, found)
        groups = [own[side == i] for i in range(len(found))]
        if max(map(len, groups)) == len(own):
            continue  # equal vectors cannot be told apart
        for centre, group in zip(found, groups):
            if len(group):
                children[node].append(len(centres))
                todo.append((len(centres), group))
                centres.append(centre)
                children.append([])
    return KMeansTree(np.array(centres), children)


def _k_means(points: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    rng = np.random.default_rng(len(points))
    centres = points[rng.choice(len(points), k, replace=False)]
    for _ in range(rounds):
        side = _nearest(points, centres)
        sizes = np.bincount(side, minlength=k)
        sums = np.zeros_like(centres)
        np.add.at(sums, side, points)
        centres = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centres)
    return centres


def _nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres ** 2).sum(axis=1) - 2 * points @ centres.T).argmin(axis=1)


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """The vectors of a list column as rows in double precision."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return values.reshape(len(column), len(values) // max(1, len(column)))


def _filed(rows: DataFrame, tree: KMeansTree) -> DataFrame:
    shared = rows.sparkSession.sparkContext.broadcast(tree)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                home = shared.value.home_leaves(_matrix(batch.column("embedding")))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(home)], [*batch.schema.names, "leaf"])

    return rows.mapInArrow(run, with_fields(rows, leaf="long"))


def _visits(queries: DataFrame, tree: KMeansTree, visits: int, sizes: dict[int, int], least: int) -> DataFrame:
    """A row for each leaf that each query visits."""
    shared = queries.sparkSession.sparkContext.broadcast((tree, sizes))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree, sizes = shared.value
        for batch in batches:
            if batch.num_rows:
                found = [tree.leaves(v, visits, sizes, least) for v in _matrix(batch.column("embedding"))]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.list_(pa.int64()))], [*batch.schema.names, "leaves"])

    rows = queries.select("vec_id", "embedding")
    return rows.mapInArrow(run, with_fields(rows, leaves="array<long>")).select("vec_id", "embedding", F.explode("leaves").alias("leaf"))


def _nearest_rows(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, stock: np.ndarray, k: int) -> pa.Table:
    """The ``k`` nearest of ``stock`` to each query, ties to smaller ids, without the query's own id."""
    out: list[tuple[np.ndarray, ...]] = []
    squares = (stock ** 2).sum(axis=1) if len(ids) else np.zeros(0)
    for own, query in zip(query_ids, queries) if len(ids) else ():
        # The quick product finds the candidates; their exact distances then decide.
        rough = squares - 2 * (stock @ query) + query @ query
        rough[ids == own] = np.inf
        kth = np.partition(rough, k - 1)[k - 1] if k < len(rough) else np.inf
        pick = np.flatnonzero((rough <= kth + 1e-9 * (1 + query @ query + squares.max())) & (ids != own))
        score = np.sqrt(((stock[pick] - query) ** 2).sum(axis=1))
        order = np.lexsort((ids[pick], score))
        order = order[np.sort(np.unique(ids[pick][order], return_index=True)[1])][:k]
        out.append((np.full(len(order), own), ids[pick][order], score[order]))
    columns = [np.concatenate(c) for c in zip(*out)] if out else [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
    return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))


def brute_force_neighbours(stock: DataFrame, query_ids: np.ndarray, queries: np.ndarray, k: int) -> DataFrame:
    """True ``k`` nearest neighbours of a few given vectors among all rows, with their ``leaf``."""
    shared = stock.sparkSession.sparkContext.broadcast((query_ids, queries))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("vec_id").to_numpy()
            found = _nearest_rows(*shared.value, ids, _matrix(batch.column("embedding")), k)
            first = np.argsort(ids, kind="stable")
            leaf = batch.column("leaf").to_numpy()[first[np.searchsorted(ids[first], found["vec_id"].to_numpy())]]
            yield from found.append_column("leaf", pa.array(leaf)).combine_chunks().to_batches()

    near = stock.select("vec_id", "embedding", "leaf").mapInArrow(run, "query_id long, vec_id long, score double, leaf long")
    near = near.groupBy("query_id", "vec_id").agg(F.min_by("leaf", "score").alias("leaf"), F.min("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return near.withColumn("rank", rank).where(F.col("rank") <= k)


def _calibrated_visits(filed: DataFrame, tree: KMeansTree, k: int, recall: float) -> int:
    """Leaves to visit so that sampled queries find the share ``recall`` of their true neighbours."""
    asked = filed.where("asks").orderBy(F.xxhash64("vec_id"), "vec_id").limit(CALIBRATION_QUERIES).select("vec_id", "embedding").toArrow()
    if not len(asked):
        return 1
    ids, queries = asked["vec_id"].to_numpy(), _matrix(asked["embedding"])
    order = {q: {leaf: n for n, leaf in enumerate(tree.leaves(v, len(tree.children)), 1)} for q, v in zip(ids.tolist(), queries)}
    truth = brute_force_neighbours(filed, ids, queries, k).select("query_id", "leaf").collect()
    needed = sorted(order[r["query_id"]][r["leaf"]] for r in truth)
    return needed[min(len(needed) - 1, int(np.ceil(recall * len(needed))) - 1)] if needed else 1
