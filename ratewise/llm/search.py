"""Exact top-k inner products, pruned by segment statistics from coarse to fine.

Cut two vectors into equal segments of l components. With a segment's means m
and deviations d, its part of the inner product is at most l * (m1 * m2 + d1 *
d2). The sum over one segment is a cheap bound, over more segments a closer
one. Only pairs that pass every level get their exact inner product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratewise.session import python_workers_see_package

#: Segments at each level.
LEVELS = (1, 4, 16)
#: Vectors in a packed block of queries and of candidates.
QUERY_BLOCK, BLOCK = 1024, 2048


def _summary(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Means and deviations, scaled so that a product of two summaries is the bound."""
    size = -(-vectors.shape[1] // segments)
    padded = np.zeros((len(vectors), size * segments))
    padded[:, : vectors.shape[1]] = vectors
    parts = padded.reshape(len(vectors), segments, size)
    return np.concatenate((parts.mean(2), parts.std(2)), 1) * np.sqrt(size)


def best_in_block(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int,
                  floor: np.ndarray | None = None) -> tuple[np.ndarray, ...]:
    """Query position, id and score of each query's k best vectors, ties to smaller ids. ``ids`` ascend.

    Vectors below a query's ``floor`` may be left out. It is raised to the
    k-th best score found here.
    """
    lowest = np.iinfo(np.int64).min + 1
    scores, found = np.full((len(queries), k), lowest), np.full((len(queries), k), -1)
    levels = [(_summary(queries, s), _summary(vectors, s)) for s in LEVELS if s <= max(1, vectors.shape[1])]
    for lo in range(0, len(vectors), 1024):
        part = slice(lo, min(len(vectors), lo + 1024))
        # A later vector has a larger id, so it must beat the k-th best, not equal it.
        alive = ids[part] != query_ids[:, None]
        least = scores[:, -1].astype(float)[:, None]
        for q, v in levels:
            bound = q @ v[part].T
            bound += 1e-6 * np.abs(bound) + 1e-3
            alive &= (bound > least) | (found[:, -1:] < 0)
            if floor is not None:
                alive &= bound >= floor[:, None]
        q, v = np.nonzero(alive)
        exact = np.full(alive.shape, lowest)
        for a in range(0, len(q), 1 << 16):
            b = slice(a, a + (1 << 16))
            exact[q[b], v[b]] = np.einsum("ij,ij->i", queries[q[b]], vectors[lo + v[b]])
        values = np.concatenate((scores, exact), 1)
        names = np.concatenate((found, np.where(alive, np.arange(part.start, part.stop), -1)), 1)
        order = np.argsort(-values, axis=1, kind="stable")[:, :k]  # smaller ids come first, and stay so among equals
        scores, found = np.take_along_axis(values, order, 1), np.take_along_axis(names, order, 1)
    if floor is not None:
        np.maximum(floor, np.where(found[:, -1] >= 0, scores[:, -1], -np.inf), out=floor)
    q, place = np.nonzero(found >= 0)
    return q, ids[found[q, place]], scores[q, place]


def _blocks(rows: DataFrame, size: int) -> DataFrame:
    """Pack ``id, vector`` rows into blocks, each one row."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo in range(0, batch.num_rows, size):
                part = batch.slice(lo, size)
                part = part.take(pa.array(np.argsort(part.column("id").to_numpy(), kind="stable")))
                dims = np.diff(part.column("vector").offsets.to_numpy())
                yield pa.RecordBatch.from_arrays([pa.array([x], pa.binary()) for x in (
                    part.column("id").to_numpy().astype(np.int64).tobytes(), part.column("vector").flatten().to_numpy().tobytes(),
                    dims.astype(np.int32).tobytes())], ["ids", "vectors", "dims"])

    return rows.select("id", "vector").mapInArrow(pack, "ids binary, vectors binary, dims binary")


def _matrix(vectors: bytes, dims: bytes, width: int = 0) -> np.ndarray:
    sizes, flat = np.frombuffer(dims, np.int32), np.frombuffer(vectors, np.int64)
    out = np.zeros((len(sizes), max(width, sizes.max(initial=0))), np.int64)
    out[np.arange(out.shape[1]) < sizes[:, None]] = flat
    return out


def top_inner_products(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256, lanes: int | None = None,
                       id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Each query's ``k`` vectors with the highest inner product: ``query_id, rank, id_col, score``.

    Components x count as floor(scale * x). Queries are the rows for which
    ``is_query`` holds; a row is no candidate for itself, nor for rows with
    its id. Equal scores go to the smaller id. Rows with a null id, vector or
    component, or one that isn't finite, take no part. A shorter vector, an
    empty one too, counts as filled up with zeros. Scores are
    64-bit integers. Queries with the same id are one, with the smallest of
    their vectors. Other columns are ignored.

    Candidates are dealt to ``lanes`` (as many as shuffles have partitions,
    unless given), and every block of queries visits each lane.
    """
    lanes = lanes or int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    python_workers_see_package(vectors.sparkSession)
    finite = F.forall(F.col(vector_col), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(F.col(id_col).isNotNull() & finite).select(
        F.col(id_col).alias("id"), F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale)).alias("vector"), is_query.alias("asks"))
    candidates = _blocks(rows, BLOCK).withColumn("lane", F.pmod(F.xxhash64("ids"), F.lit(lanes)))
    queries = _blocks(rows.where("asks").groupBy("id").agg(F.min("vector").alias("vector")), QUERY_BLOCK).toDF("q_ids", "q_vectors", "q_dims").withColumn(
        "lane", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(lanes - 1).cast("long"))))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asking, floor = None, None  # what a block of queries has found so far bounds its search in the next block of vectors
        for row in (r for b in batches for r in b.to_pylist()):
            if row["q_ids"] != asking:
                asking, floor = row["q_ids"], np.full(len(row["q_ids"]) // 8, -np.inf)
            own, asked = _matrix(row["vectors"], row["dims"]), _matrix(row["q_vectors"], row["q_dims"])
            width = max(1, own.shape[1], asked.shape[1])
            own, asked = (np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (own, asked))
            names = np.frombuffer(row["q_ids"], np.int64)
            q, ids, scores = best_in_block(asked, names, own, np.frombuffer(row["ids"], np.int64), k, floor)
            yield pa.RecordBatch.from_arrays([pa.array(names[q]), pa.array(ids), pa.array(scores)], ["query_id", "id", "score"])

    # A stated number of partitions keeps Spark from merging these few heavy rows into fewer tasks than there are cores.
    found = queries.repartition(lanes, "lane").join(candidates.repartition(lanes, "lane"), "lane").drop("lane").mapInArrow(search, "query_id long, id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id_col), "score")
