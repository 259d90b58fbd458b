"""Exact k-means over integer vectors that skips most distances (Shallot search)."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from boxoffice.llm.tables import stored

#: Greatest size of a component once scaled, so that squared distances fit a 64-bit integer.
LARGEST = 1 << 26
#: Share by which bounds, kept in floating point, are widened so that rounding never hides a centroid.
SLACK = 1e-9

_STATE = "vec_id long, point array<int>, cluster int, second int, nearest double, others double"


def cluster_vectors(vectors: DataFrame, clusters: int = 8, rounds: int = 10, width: int = 64, scale: int = 1024, seed: int = 3) -> DataFrame:
    """Cluster of every vector after ``rounds`` rounds of k-means in whole numbers.

    ``vectors`` needs ``vec_id`` and ``embedding`` (array of numbers). Components are multiplied by ``scale``
    and rounded down. The vectors whose id hashes lowest (SHA-256 of ``seed:vec_id``) are the first centroids. A
    round assigns each vector to its nearest centroid, ties to the smaller number, and moves each centroid to
    the mean of its vectors, rounded down; one without vectors stays. Returns ``vec_id``, ``cluster``, ``distance``
    (squared), ``cluster_inertia`` and ``inertia`` (its sums over the cluster and over all), and
    ``centroid_sha256`` (SHA-256 of the final centroid's components, joined by commas).

    Vectors that lack ``vec_id``, are null, don't have ``width`` components, or hold a null or non-finite one
    or one of 65,536 or more (at the given scale) take no part. Repeated rows all count. With fewer vectors than
    ``clusters``, each starts a centroid. Other columns are ignored.

    Tasks keep with each vector its two nearest centroids and bounds on the distances. That state is cached, not
    shuffled; if an executor is lost, its part is computed again from the vectors. Only sums leave a task.
    """
    spark = vectors.sparkSession
    sound = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double") * scale) < LARGEST, F.lit(False)))
    point = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).cast("array<int>")
    rows = vectors.where(F.col("vec_id").isNotNull() & (F.size("embedding") == width) & sound).select(
        F.col("vec_id").cast("long").alias("vec_id"), point.alias("point"))
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = rows.select("point", draw.alias("draw")).orderBy("draw", "point").limit(clusters).collect()
    result = ("vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string")
    if not first:
        return spark.createDataFrame([], result)

    centroids = np.array([r["point"] for r in first], np.int64)
    state = rows.select("vec_id", "point", F.lit(0).alias("cluster"), F.lit(min(1, len(first) - 1)).alias("second"),
                        F.lit(float("inf")).alias("nearest"), F.lit(0.0).alias("others"))
    moved, before = np.zeros(len(first)), None
    for _ in range(rounds):
        state = _assigned(state, centroids, moved).persist(StorageLevel.MEMORY_AND_DISK)
        sums = _cluster_sums(state)
        if before is not None:
            before.unpersist()
        before, last = state, centroids
        # Python's whole numbers keep sums of any size exact.
        centroids = np.array([[total // n for total in totals] if n else own.tolist()
                              for own, (n, totals) in zip(last, (sums.get(c, (0, [])) for c in range(len(last))))], np.int64)
        moved = np.sqrt(((centroids - last) ** 2).sum(axis=1).astype(np.float64))
    state = _assigned(state, centroids, moved)

    def distances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = centroids[batch.column("cluster").to_numpy()]
            distance = ((_matrix(batch, width) - own) ** 2).sum(axis=1)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("cluster"), pa.array(distance)], ["vec_id", "cluster", "distance"])

    final = stored(state.mapInArrow(distances, "vec_id long, cluster int, distance long"), "clusters")
    if before is not None:
        before.unpersist()
    inertia = {r["cluster"]: int(r["total"]) for r in final.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("total")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    # A row for each centroid.
    about = spark.createDataFrame([(c, total, sum(inertia.values()), digests[c]) for c, total in inertia.items()],
                                  "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return final.join(F.broadcast(about), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def nearest_two(points: np.ndarray, centroids: np.ndarray, cluster: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, ...]:
    """The two nearest centroids of each point and their squared distances, ties to the smaller number.

    The search starts at the nearer of two remembered centroids and goes through its neighbours in order
    of their distance from it. It ends where a neighbour lies outside the ball that can hold a better one; the
    ball shrinks with every better one found.
    """
    gaps = np.sqrt(((centroids[:, None] - centroids[None]) ** 2).sum(axis=2).astype(np.float64))
    neighbours = np.argsort(gaps, axis=1, kind="stable")

    def squares(rows: np.ndarray, to: np.ndarray) -> np.ndarray:
        return ((points[rows] - centroids[to]) ** 2).sum(axis=1)

    every = np.arange(len(points))
    best, other = cluster.copy(), second.copy()
    best_square, other_square = squares(every, best), squares(every, other)
    _put_nearer_first(every, best, best_square, other, other_square)
    start, radius = best.copy(), np.sqrt(best_square.astype(np.float64))
    rows = every
    for step in range(len(centroids)):
        near = neighbours[start[rows], step]
        ball = radius[rows] + np.sqrt(other_square[rows].astype(np.float64))
        inside = gaps[start[rows], near] <= ball * (1 + SLACK)
        rows, near = rows[inside], near[inside]
        new = (near != best[rows]) & (near != other[rows])
        tried, near = rows[new], near[new]
        square = squares(tried, near)
        better = (square < other_square[tried]) | ((square == other_square[tried]) & (near < other[tried]))
        tried = tried[better]
        other[tried], other_square[tried] = near[better], square[better]
        _put_nearer_first(tried, best, best_square, other, other_square)
    return best, best_square, other, other_square


def _put_nearer_first(rows: np.ndarray, best: np.ndarray, best_square: np.ndarray, other: np.ndarray, other_square: np.ndarray) -> None:
    swap = rows[(other_square[rows] < best_square[rows]) | ((other_square[rows] == best_square[rows]) & (other[rows] < best[rows]))]
    best[swap], other[swap] = other[swap], best[swap]
    best_square[swap], other_square[swap] = other_square[swap], best_square[swap]


def _matrix(batch: pa.RecordBatch, width: int) -> np.ndarray:
    return batch.column("point").flatten().to_numpy().reshape(-1, width).astype(np.int64)


def _assigned(state: DataFrame, centroids: np.ndarray, moved: np.ndarray) -> DataFrame:
    """The state after every vector has gone to its nearest of ``centroids``, which ``moved`` this far."""
    width = centroids.shape[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cluster, second, nearest, others = (batch.column(c).to_numpy().copy() for c in ("cluster", "second", "nearest", "others"))
            nearest += moved[cluster]
            others -= moved.max()
            # A centroid other than the own one can only be nearer where the bounds meet.
            rows = np.flatnonzero(~(nearest * (1 + SLACK) < others * (1 - SLACK)))
            if len(rows):
                found = nearest_two(_matrix(batch, width)[rows], centroids, cluster[rows], second[rows])
                cluster[rows], second[rows] = found[0], found[2]
                nearest[rows], others[rows] = np.sqrt(found[1].astype(np.float64)), np.sqrt(found[3].astype(np.float64))
            columns = [batch.column("vec_id"), batch.column("point"), *map(pa.array, (cluster, second, nearest, others))]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "point", "cluster", "second", "nearest", "others"])

    return state.mapInArrow(run, _STATE)


def _cluster_sums(state: DataFrame) -> dict[int, tuple[int, list[int]]]:
    """Number of vectors and sum of their components for each cluster that has any."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cluster = batch.column("cluster").to_numpy()
            values = batch.column("point").flatten().to_numpy().reshape(len(cluster), -1).astype(np.int64)
            present = np.unique(cluster)
            sums = [values[cluster == c].sum(axis=0) for c in present]
            counts = [int((cluster == c).sum()) for c in present]
            yield pa.RecordBatch.from_arrays([pa.array(present), pa.array(counts), pa.array(sums, pa.list_(pa.int64()))], ["cluster", "n", "sums"])

    parts = state.select("cluster", "point").mapInArrow(run, "cluster int, n long, sums array<long>")
    total = F.sum(F.col("value").cast("decimal(38,0)"))
    sums = parts.select("cluster", F.posexplode(F.concat(F.array("n"), "sums")).alias("place", "value")).groupBy("cluster", "place").agg(total.alias("total"))
    found: dict[int, list[int]] = {}
    for row in sums.orderBy("cluster", "place").collect():
        found.setdefault(row["cluster"], []).append(int(row["total"]))
    return {cluster: (values[0], values[1:]) for cluster, values in found.items()}
