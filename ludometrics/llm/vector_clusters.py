"""Exact k-means over whole-number vectors, skipping distances by bounds that keep the centroid history.

A row keeps its distance to its own centroid, a lower bound on its distance
to any other, and the round in which both were measured.  In a later round
the bounds are loosened by how far the centroids have moved in total since
that round, which is never more than the sum of their steps.  Rows whose
bounds still tell the centroids apart skip the comparison; all others are
compared with every centroid.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import join, new_run_dir

# A share of compared rows above this makes the next round write the bounds anew.
REFRESH_SHARE = 0.25
_BLOCK = 4_096  # rows compared at a time
_STATE = "vector array<int>, cluster int, own double, other double, measured int"


def _whole_numbers(vectors: pa.ListArray, dim: int, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """``floor(scale * x)`` of the vectors with ``dim`` finite components, and the rows they stand in."""
    lengths = np.asarray(vectors.value_lengths().fill_null(-1))
    rows = np.flatnonzero(lengths == dim)
    values = vectors.take(pa.array(rows)).flatten().cast(pa.float64())
    values = np.asarray(values.fill_null(np.nan)).reshape(-1, dim)
    finite = np.isfinite(values).all(axis=1)
    return np.floor(scale * values[finite]).astype(np.int64), rows[finite]


def _squared(x: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distances of all rows to all centroids."""
    largest = max(int(np.abs(x).max(initial=0)), int(np.abs(centroids).max(initial=0)))
    if 4 * x.shape[1] * largest**2 < 2**53:  # exact in doubles, which are multiplied faster
        x, centroids = x.astype(np.float64), centroids.astype(np.float64)
    return ((x * x).sum(1)[:, None] - 2 * (x @ centroids.T) + (centroids * centroids).sum(1)).astype(np.int64)


class Bounds:
    """How far centroids have moved between each earlier round and the latest."""

    def __init__(self, history: list[np.ndarray]):
        self.centroids, self.now = history[-1], len(history) - 1
        moved = [np.sqrt(((self.centroids - old).astype(np.float64) ** 2).sum(1)) for old in history]
        self.own = np.stack(moved)
        self.most = self.own.max(axis=1)

    def assign(self, x: np.ndarray, state: list[np.ndarray]) -> int:
        """Bring the state arrays of the rows ``x`` up to date in place; returns how many rows were compared."""
        cluster, own, other, measured = state
        at = np.maximum(measured, 0)
        limit = (other - self.most[at]) * (1 - 1e-9) - 1e-6  # leaves room for rounding
        open_rows = np.flatnonzero((measured < 0) | (own + self.own[at, cluster] >= limit))
        exact = np.sqrt(((x[open_rows] - self.centroids[cluster[open_rows]]).astype(np.float64) ** 2).sum(1))
        open_rows = open_rows[(measured[open_rows] < 0) | (exact >= limit[open_rows])]
        for start in range(0, len(open_rows), _BLOCK):
            rows = open_rows[start : start + _BLOCK]
            distances = _squared(x[rows], self.centroids)
            nearest = distances.argmin(axis=1)  # the smallest number of equal ones
            cluster[rows], measured[rows] = nearest, self.now
            own[rows] = np.sqrt(distances[np.arange(len(rows)), nearest])
            distances[np.arange(len(rows)), nearest] = np.iinfo(np.int64).max
            other[rows] = np.sqrt(distances.min(axis=1).astype(np.float64))
        return len(open_rows)


def _unpack(batch: pa.RecordBatch, dim: int) -> tuple[np.ndarray, list[np.ndarray]]:
    x = np.asarray(batch.column("vector").flatten()).reshape(-1, dim).astype(np.int64)
    return x, [np.array(batch.column(name)) for name in ("cluster", "own", "other", "measured")]


def _assigned(state: DataFrame, history: list[np.ndarray]) -> DataFrame:
    """The state table with clusters and bounds of the latest centroids."""
    dim = history[0].shape[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bounds = Bounds(history)
        for batch in batches:
            x, columns = _unpack(batch, dim)
            bounds.assign(x, columns)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *map(pa.array, columns)], schema=batch.schema)

    return state.mapInArrow(run, state.schema)


def _moved(state: DataFrame, history: list[np.ndarray]) -> tuple[np.ndarray, float]:
    """The centroids after the latest ones, and the share of rows that had to be compared.

    Each task sends one sum for every cluster and component.
    """
    k, dim = history[0].shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bounds, compared = Bounds(history), 0
        sums, counts = np.zeros((k, dim), np.int64), np.zeros(k, np.int64)
        for batch in batches:
            x, columns = _unpack(batch, dim)
            compared += bounds.assign(x, columns)
            order = np.argsort(columns[0], kind="stable")
            present, first = np.unique(columns[0][order], return_index=True)
            if len(order):
                sums[present] += np.add.reduceat(x[order], first, axis=0)
            counts += np.bincount(columns[0], minlength=k)
        table = np.column_stack([sums, counts, np.full(k, 0)])
        table[0, -1] = compared
        cells = np.flatnonzero(table)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(table.ravel()[cells])], names=["cell", "amount"])

    table = np.zeros(k * (dim + 2), dtype=object)
    for row in state.mapInArrow(run, "cell bigint, amount bigint").groupBy("cell").agg(F.sum("amount").alias("amount")).collect():
        table[row.cell] = row.amount
    table = table.reshape(k, dim + 2)
    counts = table[:, dim]
    centroids = history[-1].copy()
    for number in np.flatnonzero(counts):
        centroids[number] = [total // int(counts[number]) for total in table[number, :dim]]
    return centroids, int(table[0, -1]) / max(int(counts.sum()), 1)


def cluster_vectors(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    dim: int = 64,
    clusters: int = 40,
    rounds: int = 5,
    scale: int = 256,
    seed: int = 2,
) -> tuple[DataFrame, np.ndarray]:
    """Lloyd's algorithm on ``floor(scale * x)``, exact in whole numbers.

    Returns ``vec_id, cluster, distance`` (squared, to the final centroid)
    for each usable vector, and the final centroids, one row each.  Vectors
    with another length than ``dim`` or with null, NaN or infinite components
    are left out.  The start is the vectors whose hash of ``seed`` and id is
    smallest; with fewer vectors than ``clusters``, each is a start.  Equal
    distances go to the smaller cluster number, and an empty cluster keeps
    its centroid.  Repeated rows count as often as they occur.  An empty table
    gives no rows and no centroids.  Scaled components must stay below 2**28.

    The bounds are stored beside the vectors, in a new folder each time.
    Since they can be loosened over any number of rounds, they are written
    again only after a round in which many rows had to be compared.
    """
    spark = vectors.sparkSession
    folder = new_run_dir(spark, "clusters")

    def start(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, rows = _whole_numbers(batch.column(1), dim, scale)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1) * dim, pa.int32()), pa.array(x.ravel(), pa.int32()))
            zero = np.zeros(len(x))
            state = [pa.array(zero, pa.int32()), pa.array(zero), pa.array(zero), pa.array(zero - 1, pa.int32())]
            columns = [batch.column(0).take(pa.array(rows)), lists, *state]
            yield pa.RecordBatch.from_arrays(columns, names=["vec_id", "vector", "cluster", "own", "other", "measured"])

    source = vectors.select(F.col(id_col).alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"))
    id_type = source.schema["vec_id"].dataType.simpleString()
    path = join(folder, "vectors")
    source.mapInArrow(start, f"vec_id {id_type}, {_STATE}").write.parquet(path)
    state = spark.read.parquet(path)
    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    chosen = state.orderBy(key, "vector").limit(clusters).select("vector").collect()
    centroids = np.array([row.vector for row in chosen], dtype=np.int64).reshape(-1, dim)
    if not len(centroids):
        return state.select("vec_id", "cluster", F.lit(0).cast("bigint").alias("distance")), centroids

    history, compared = [centroids], 1.0
    for number in range(rounds):
        if compared > REFRESH_SHARE:
            path = join(folder, f"bounds-{number}")
            _assigned(state, history).write.parquet(path)
            state = spark.read.parquet(path)
        centroids, compared = _moved(state, history)
        history.append(centroids)

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bounds = Bounds(history)
        for batch in batches:
            x, columns = _unpack(batch, dim)
            bounds.assign(x, columns)
            distance = ((x - bounds.centroids[columns[0]]) ** 2).sum(1)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(columns[0]), pa.array(distance)], names=["vec_id", "cluster", "distance"]
            )

    return state.mapInArrow(finish, f"vec_id {id_type}, cluster int, distance bigint"), centroids
