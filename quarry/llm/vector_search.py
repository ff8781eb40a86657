"""Exact inner-product search with a pivot-distance index.

Vectors get one more component that makes all of them equally long, so that the largest inner
product is the smallest distance. Each vector is filed under its nearest pivot and its distance from
it, in rings. Every query first gets a lower bound for its k-th best score; by the triangle
inequality a ring whose distances differ too much from the query's own cannot beat it. Only the
other rings are searched, block by block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import work_folder

SCALE = 1024
#: Rows, chosen by a hash of their ids, from which pivots, ring edges and the first bounds are taken.
SAMPLE = 2048
PIVOTS = 16
RINGS = 8
#: Vectors and queries that are multiplied with each other at once.
BLOCK = 1024


def _matrix(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.int64).reshape(len(column), -1)


def integer_vectors(embeddings: DataFrame) -> DataFrame:
    """``vec_id`` and ``vector``, the bytes of floor(1024 * x) of each component as longs.

    Left out are rows with a null id, and vectors that are null, empty or hold a null or
    non-finite component. Of rows that share a ``vec_id`` the smallest vector counts. If vectors differ in length, the most
    frequent length does."""
    valid = F.size("embedding") > 0
    finite = F.forall("embedding", lambda x: F.coalesce((F.abs(x) < float("inf")), F.lit(False)) & ~F.isnan(x))
    usable = embeddings.where(F.col("vec_id").isNotNull() & valid & finite).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    length = usable.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), F.desc("n")).first()

    def floor(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                flat = batch.column("embedding").flatten().to_numpy(zero_copy_only=False).astype(np.float64)
                rows = np.floor(flat * SCALE).astype(np.int64).reshape(batch.num_rows, -1)
                yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array([r.tobytes() for r in rows], pa.binary()), pa.array((rows * rows).sum(axis=1))], names=["vec_id", "vector", "square"])

    return usable.where(F.size("embedding") == (length.n if length else 0)).mapInArrow(floor, "vec_id long, vector binary, square long")


def _level(vectors: np.ndarray, square: int) -> np.ndarray:
    """The vectors as floats with the component that brings each to the squared length ``square``."""
    return np.column_stack([vectors, np.sqrt(np.maximum(square - (vectors * vectors).sum(axis=1), 0))]).astype(np.float64)


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum((a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1) - 2 * a @ b.T, 0))


def _pivots(points: np.ndarray) -> np.ndarray:
    """Pivots far apart from each other, then moved to the middle of their points."""
    chosen = points[:1]
    while len(chosen) < min(PIVOTS, len(points)):
        chosen = np.vstack([chosen, points[_distances(points, chosen).min(axis=1).argmax()]])
    for _ in range(5):
        nearest = _distances(points, chosen).argmin(axis=1)
        chosen = np.stack([points[nearest == i].mean(axis=0) if (nearest == i).any() else chosen[i] for i in range(len(chosen))])
    return chosen


def _best(scores: np.ndarray, ids: np.ndarray, own: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each row of scores the places of its k best other ids; ties go to smaller ids."""
    scores = np.where(ids == own[:, None], np.iinfo(np.int64).min, scores)
    least = np.partition(scores, max(len(ids) - k, 0), axis=1)[:, max(len(ids) - k, 0)]
    for row in range(len(own)):
        at = np.flatnonzero((scores[row] >= least[row]) & (ids != own[row]))
        yield row, at[np.lexsort((ids[at], -scores[row, at]))[:k]]


def _first(hits: np.ndarray, k: int) -> np.ndarray:
    """The k best hits of each query, from columns of query, neighbour and score."""
    hits = hits[:, np.lexsort((hits[1], -hits[2], hits[0]))]
    return hits[:, np.arange(hits.shape[1]) - np.searchsorted(hits[0], hits[0]) < k]


def top_k(embeddings: DataFrame, is_query: str, k: int) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of the k best other vectors of each query.

    Queries are the rows of ``embeddings`` for which the SQL condition ``is_query`` on ``vec_id`` holds. The score is the
    inner product of the integer vectors; ties go to the smaller ``vec_id``. See
    ``integer_vectors`` for rows that take no part."""
    spark = embeddings.sparkSession
    folder = work_folder(spark, "vector-search")
    integer_vectors(embeddings).write.parquet(f"{folder}/vectors")
    vectors = spark.read.parquet(f"{folder}/vectors")
    square = vectors.agg(F.max("square")).first()[0] or 0
    sample = sorted(tuple(r) for r in vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("vec_id", "vector").collect())
    if not sample:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    sample_ids = np.array([r[0] for r in sample])
    sample_vectors = np.stack([np.frombuffer(r[1], np.int64) for r in sample])
    points = _level(sample_vectors, square)
    pivots = _pivots(points)
    apart = _distances(points, pivots)
    nearest = apart.argmin(axis=1)
    edges = np.stack([np.quantile(apart[nearest == i, i], np.linspace(0, 1, RINGS + 1)[1:-1]) if (nearest == i).any() else np.zeros(RINGS - 1) for i in range(len(pivots))])
    shared = spark.sparkContext.broadcast((pivots, edges, sample_ids, sample_vectors))

    def key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pivots, edges, _, _ = shared.value
        for batch in batches:
            if batch.num_rows:
                apart = _distances(_level(_matrix(batch.column("vector")), square), pivots)
                pivot = apart.argmin(axis=1)
                distance = apart[np.arange(len(pivot)), pivot]
                ring = pivot * RINGS + (edges[pivot] < distance[:, None]).sum(axis=1)
                yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("vector"), pa.array(ring), pa.array(distance)], names=["vec_id", "vector", "ring", "distance"])

    keyed = vectors.select("vec_id", "vector").mapInArrow(key, "vec_id long, vector binary, ring long, distance double")
    keyed.write.parquet(f"{folder}/keyed")
    keyed = spark.read.parquet(f"{folder}/keyed")
    # One row per ring: as many as PIVOTS * RINGS at most.
    spans = sorted(tuple(r) for r in keyed.groupBy("ring").agg(F.min("distance"), F.max("distance")).collect())

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Neighbours of one ring, at most ``BLOCK`` in a row."""
        for batch in batches:
            ring = batch.column("ring").to_numpy()
            heads = [0, *(np.flatnonzero(np.diff(ring)) + 1).tolist(), batch.num_rows]
            parts = [(i, min(i + BLOCK, b)) for a, b in zip(heads[:-1], heads[1:]) for i in range(a, b, BLOCK)]
            ids = batch.column("vec_id").to_numpy()
            rows = [(int(ring[a]), ids[a:b].tobytes(), b"".join(batch.column("vector").slice(a, b - a).to_pylist())) for a, b in parts]
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate((pa.int64(), pa.binary(), pa.binary()))], names=["ring", "ids", "vectors"])

    def needed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Blocks of queries, each with the rings that can hold one of their k best."""
        pivots, _, sample_ids, sample_vectors = shared.value
        ring, low, high = (np.array(x) for x in zip(*spans))
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK):
                part = batch.slice(at, BLOCK)
                ids, found = part.column("vec_id").to_numpy(), _matrix(part.column("vector"))
                bound = np.full(len(ids), -np.inf)
                for row, best in _best(found @ sample_vectors.T, sample_ids, ids, k):
                    if len(best) == k:
                        bound[row] = found[row] @ sample_vectors[best[-1]]
                # A query has 0 where the vectors have their levelling component.
                point = np.column_stack([found, np.zeros(len(ids))]).astype(np.float64)
                away = _distances(point, pivots)[:, ring // RINGS]
                gap = np.maximum(np.maximum(low - away, away - high), 0) * (1 - 1e-9)
                most = ((found * found).sum(axis=1)[:, None] + square - gap * gap) / 2 + 1
                want = ring[(most >= bound[:, None]).any(axis=0)]
                yield pa.RecordBatch.from_arrays([pa.array([x]) for x in (ids.tobytes(), found.tobytes())] + [pa.array([want.tolist()], pa.list_(pa.int64()))], names=["query_ids", "queries", "rings"])

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The k best that a task finds for each query: ``kept`` has query, neighbour and score by block of queries."""
        kept: dict[bytes, np.ndarray] = {}
        for batch in batches:
            for query_ids, queries, ids, vectors in zip(*(batch.column(c).to_pylist() for c in ("query_ids", "queries", "ids", "vectors"))):
                own, ids = np.frombuffer(query_ids, np.int64), np.frombuffer(ids, np.int64)
                a, b = (np.frombuffer(x, np.int64).reshape(n, -1) for x, n in ((queries, len(own)), (vectors, len(ids))))
                # Products of floats are exact as long as no sum can pass 2**53.
                exact = np.float64 if square < 1 << 52 else np.int64
                scores = (a.astype(exact) @ b.astype(exact).T).astype(np.int64)
                found = [np.stack([np.full(len(best), own[row]), ids[best], scores[row, best]]) for row, best in _best(scores, ids, own, k)]
                kept[query_ids] = _first(np.concatenate([kept.get(query_ids, np.empty((3, 0), np.int64)), *found], axis=1), k)
        for found in kept.values():
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in found], names=["query_id", "vec_id", "score"])

    filed = keyed.repartitionByRange("ring", "distance", "vec_id").sortWithinPartitions("ring", "distance", "vec_id").mapInArrow(blocks, "ring long, ids binary, vectors binary")
    asked = keyed.where(is_query).repartitionByRange("ring", "distance", "vec_id").sortWithinPartitions("ring", "distance", "vec_id")
    asked = asked.select("vec_id", "vector").mapInArrow(needed, "query_ids binary, queries binary, rings array<long>")
    # Each task gets some blocks of vectors and of queries. Sent to every task, the queries would first have to fit into the driver.
    hits = filed.hint("shuffle_replicate_nl").join(asked, F.array_contains("rings", F.col("ring"))).select("query_ids", "queries", "ids", "vectors").mapInArrow(multiply, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return hits.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
