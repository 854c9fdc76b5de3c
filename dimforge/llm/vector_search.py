"""Nearest neighbours by shifted space-filling curves.

Vectors are projected onto a few axes, shifted, and placed on several Hilbert curves; rows
near each other on a curve tend to be near in space. Spark range-partitions the rows by
curve and place, each query looks at a window of neighbouring rows on every curve, and the
candidates are merged and ranked by their true distance. That gives every query a distance
within which its true neighbours must lie. Stretches of a curve that come closer than this,
by their centre and radius, are then searched as well, so no neighbour is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dimforge.plans.storage import stage

#: Curves, axes of the projection and bits an axis is cut into (axes * bits fits in 63).
CURVES, AXES, BITS = 4, 7, 9
#: Rows on each side of a query that a curve offers, and rows of a stretch.
WINDOW, STRETCH = 32, 1024
#: Queries sent to every task at once.
QUERY_BLOCK = 20_000


def hilbert_keys(cells: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Place of each row of integer coordinates on the Hilbert curve (Skilling's transform)."""
    x = cells.astype(np.int64).T.copy()
    n = len(x)
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for k in range(n):
            high = (x[k] >> level & 1).astype(bool)
            swap = np.where(high, 0, (x[0] ^ x[k]) & low)
            x[0] ^= np.where(high, low, swap)
            x[k] ^= swap
    for k in range(1, n):
        x[k] ^= x[k - 1]
    turn = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        turn ^= np.where(x[n - 1] >> level & 1, (1 << level) - 1, 0)
    x ^= turn
    key = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for k in range(n):
            key = key << 1 | (x[k] >> level & 1)
    return key


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def _nearest(queries: np.ndarray, query_ids: np.ndarray, ids: np.ndarray, rows: np.ndarray, k: int,
             within: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k nearest rows of each query, ties to smaller ids: query's place, row id, distance."""
    square = (queries**2).sum(1)[:, None] + (rows**2).sum(1) - 2 * queries @ rows.T
    near = np.full(len(queries), np.inf) if within is None else within**2
    if within is None and len(rows) > k + 1:
        near = np.partition(square, k, axis=1)[:, k]  # one more than k, as the query may be among them
    q, r = np.nonzero(square <= near[:, None] * (1 + 1e-9) + 1e-9)
    other = query_ids[q] != ids[r]
    q, r = q[other], r[other]
    distance = np.sqrt(((queries[q] - rows[r]) ** 2).sum(1))
    order = np.lexsort((ids[r], distance, q))
    q, r, distance = q[order], r[order], distance[order]
    rank = np.arange(len(q)) - np.searchsorted(q, q)
    return q[rank < k], ids[r][rank < k], distance[rank < k]


def nearest_neighbours(vectors: DataFrame, is_query: str, k: int = 10, key: str = "vec_id",
                       vector: str = "embedding") -> DataFrame:
    """The `k` nearest other rows (Euclidean) of every row for which the SQL condition `is_query` holds.

    Returns query_id, rank (from 1), `key` and score, the distance in double precision; ties
    go to the smaller key. Rows with a null key, and vectors that are null, zero, of another
    length than most, or hold null or non-finite parts take no part. Of rows that repeat a
    key, the one with the smallest vector counts.
    """
    spark = vectors.sparkSession
    sound = (F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
             & F.exists("v", lambda x: x != 0))
    rows = (vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("v"),
                           F.expr(is_query).alias("q")).where("id is not null and v is not null").where(sound)
            .groupBy("id").agg(F.min("v").alias("v"), F.max("q").alias("q")))
    rows, _ = stage(rows, "vectors")
    out = "query_id long, id long, score double"
    sizes = rows.groupBy(F.size("v").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if sizes is None:
        return spark.createDataFrame([], f"query_id long, rank int, `{key}` long, score double")
    size = sizes["size"]
    rows = rows.where(F.size("v") == size)
    rng = np.random.default_rng(11)
    axes = [np.linalg.qr(rng.standard_normal((size, min(AXES, size))))[0] for _ in range(CURVES)]
    spread = rows.select(F.sqrt(F.avg(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x)) / size)).first()[0]

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = _matrix(batch.column("v"))
            for curve, axis in enumerate(axes):
                cells = (matrix @ axis / (6 * spread) + 0.5 + curve / (CURVES << BITS)) * (1 << BITS)
                keys = hilbert_keys(np.clip(cells, 0, (1 << BITS) - 1))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(batch), curve, np.int32)), pa.array(keys), *batch.columns],
                    ["curve", "place", *batch.schema.names])

    curves = rows.mapInArrow(placed, "curve int, place long, id long, v array<double>, q boolean")
    sorted_rows, _ = stage(curves.repartitionByRange("curve", "place", "id").sortWithinPartitions("curve", "place", "id"), "vectors")

    def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        for batch in batches:
            for begin in range(0, len(batch), STRETCH):
                part = batch.slice(begin, STRETCH)
                yield part.column("id").to_numpy(), _matrix(part.column("v")), np.array(part.column("q").to_pylist(), bool)

    def windowed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, matrix, asks in stretches(batches):
            for at in np.flatnonzero(asks):
                near = slice(max(0, at - WINDOW), at + WINDOW + 1)
                _, found, distance = _nearest(matrix[at : at + 1], ids[at : at + 1], ids[near], matrix[near], k)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(found), ids[at])), pa.array(found), pa.array(distance)],
                                                 ["query_id", "id", "score"])

    best = Window.partitionBy("query_id").orderBy("score", "id")
    ranked = lambda found: (found.groupBy("query_id", "id").agg(F.min("score").alias("score"))
                            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k))
    close = ranked(sorted_rows.mapInArrow(windowed, out))
    reach = close.where(F.col("rank") == k).select("query_id", F.col("score").alias("reach"))
    asked = rows.where("q").select("id", "v").join(reach, F.col("id") == F.col("query_id"), "left").drop("query_id")
    asked, _ = stage(asked, "vectors")

    blocks = -(-asked.count() // QUERY_BLOCK)
    found = close.select("query_id", "id", "score")
    for block in range(blocks):
        part = asked.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).toArrow()
        limits = np.array([np.inf if x is None else x for x in part.column("reach").to_pylist()])
        shared = spark.sparkContext.broadcast(
            (part.column("id").to_numpy(), _matrix(part.column("v").combine_chunks()), limits))

        def completed(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            query_ids, queries, limits = shared.value
            for ids, matrix, _ in stretches(batches):
                centre = matrix.mean(0)
                radius = np.sqrt(((matrix - centre) ** 2).sum(1).max())
                near = np.flatnonzero(np.sqrt(((queries - centre) ** 2).sum(1)) - radius <= limits * (1 + 1e-9))
                q, r, distance = _nearest(queries[near], query_ids[near], ids, matrix, k, limits[near])
                yield pa.RecordBatch.from_arrays([pa.array(query_ids[near][q]), pa.array(r), pa.array(distance)],
                                                 ["query_id", "id", "score"])

        found = found.unionByName(sorted_rows.where("curve = 0").mapInArrow(completed, out))
    return ranked(found).select("query_id", "rank", F.col("id").alias(key), "score")
