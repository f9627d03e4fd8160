"""Nearest vectors by counting collisions on single projections.

Each block of vectors keeps one sorted array per random projection.  Windows around a query's own
projections widen step by step; a vector that lies in enough windows at once is verified by its
distance.  A query is done when its k-th distance is within the window's half-width, since nearer
vectors would have collided by then.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

N_PROJECTIONS = 48
COLLISIONS = 24
WIDEN = 1.5
BLOCK_VECTORS = 8_192
BLOCK = "ids binary, vectors binary, width int"


class Projections:
    """Sorted projections of a block of vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        self.ids, self.vectors = ids, vectors
        width = vectors.shape[1]
        self.lines = np.random.default_rng(width).standard_normal((width, N_PROJECTIONS))
        projected = (vectors @ self.lines).T
        self.order = np.argsort(projected, axis=1)
        self.sorted = np.take_along_axis(projected, self.order, axis=1)

    def nearest(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Up to ``k`` vectors other than the query's own, nearest first, ties to the smaller id."""
        at = query @ self.lines
        farthest = max(np.abs(self.sorted[:, 0] - at).max(), np.abs(self.sorted[:, -1] - at).max())
        half = max(farthest / WIDEN**10, 1e-12)
        distance = np.full(len(self.ids), np.inf)
        checked = self.ids == query_id
        while True:
            inside = [order[np.searchsorted(line, x - half):np.searchsorted(line, x + half, "right")]
                      for line, order, x in zip(self.sorted, self.order, at)]
            hits = np.bincount(np.concatenate(inside), minlength=len(self.ids))
            new = np.flatnonzero((hits >= COLLISIONS) & ~checked)
            distance[new] = np.sqrt(((self.vectors[new] - query) ** 2).sum(axis=1))
            checked[new] = True
            if half > farthest or (len(distance) > k and np.partition(distance, k - 1)[k - 1] <= half):
                break
            half *= WIDEN
        found = np.flatnonzero(np.isfinite(distance))
        found = found[np.lexsort((self.ids[found], distance[found]))][:k]
        return self.ids[found], distance[found]


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id, embedding`` as doubles, without null, zero and non-finite vectors and null ids."""
    x = F.col("embedding").cast("array<double>")
    fine = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")))
    return (vectors.filter(F.col("vec_id").isNotNull() & fine & F.exists(x, lambda v: v != 0))
            .select(F.col("vec_id").cast("long").alias("vec_id"), x.alias("embedding")))


def _blocks(vectors: DataFrame) -> DataFrame:
    """Rows of up to ``BLOCK_VECTORS`` vectors of one width."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list[tuple[int, np.ndarray]]] = {}

        def block(width: int) -> pa.RecordBatch:
            rows = held.pop(width)
            parts = (np.array([i for i, _ in rows], np.int64), np.array([v for _, v in rows], np.float64))
            return pa.RecordBatch.from_arrays(
                [pa.array([parts[0].tobytes()]), pa.array([parts[1].tobytes()]), pa.array([width], pa.int32())],
                names=["ids", "vectors", "width"])

        for batch in batches:
            for vec_id, vector in zip(batch.column("vec_id").to_pylist(), batch.column("embedding")):
                vector = vector.values.to_numpy()
                held.setdefault(len(vector), []).append((vec_id, vector))
                if len(held[len(vector)]) == BLOCK_VECTORS:
                    yield block(len(vector))
        for width in list(held):
            yield block(width)

    return vectors.mapInArrow(run, BLOCK)


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` nearest vectors of each query by Euclidean distance.

    Both tables have ``vec_id`` and ``embedding``.  A query's own id is no answer; of several queries
    with one id the least vector counts.  Vectors of other widths never match.  Every block of vectors
    meets every block of queries and returns at most ``k`` rows per query.
    """
    asked = usable(queries).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    pairs = _blocks(usable(vectors)).crossJoin(
        _blocks(asked).select(F.col("ids").alias("query_ids"), F.col("vectors").alias("query_vectors"),
                              F.col("width").alias("query_width")))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = lambda ids, vectors, width: (np.frombuffer(ids), np.frombuffer(vectors).reshape(-1, width))
        for batch in batches:
            for row in range(len(batch)):
                r = {c: batch.column(c)[row].as_py() for c in batch.schema.names}
                if r["width"] != r["query_width"]:
                    continue
                ids, block = unpack(r["ids"], r["vectors"], r["width"])
                index = Projections(ids.view(np.int64), block)
                query_ids, asked = unpack(r["query_ids"], r["query_vectors"], r["width"])
                for query_id, query in zip(query_ids.view(np.int64), asked):
                    found, score = index.nearest(query_id, query, k)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(found), query_id)), pa.array(found), pa.array(score)],
                        names=["query_id", "vec_id", "score"])

    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return (pairs.mapInArrow(search, "query_id long, vec_id long, score double")
            .withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth id."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return nearest_neighbours(vectors, vectors.filter(F.col("vec_id") % 100 == 0))
