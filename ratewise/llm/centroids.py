"""k-means over integer vectors, with distances read from scalar lookup tables.

The vectors are packed once into blocks that hold, for every dimension, the
values that occur and each vector's position among them. In every round a
block tabulates the squared difference of each value to each centroid; a
distance is then a sum of table entries, one for each dimension. All sums are
integers, so the result does not depend on how the rows are partitioned.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.session import python_workers_see_package, run_dir, write_table

#: Vectors in a block. A position among a dimension's values then fits 16 bits.
BLOCK = 1 << 16
#: Larger components count as this, so that squared distances fit 64 bits.
LARGEST = 1 << 27


def encode(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``codes`` (dimension by vector), the ``values`` they stand for, and how many each dimension has."""
    found = [np.unique(column, return_inverse=True) for column in vectors.T]
    return (np.array([codes for _, codes in found], np.uint16), np.concatenate([values for values, _ in found]),
            np.array([len(values) for values, _ in found], np.int32))


class Block:
    """A stored block: its vectors as codes and the values behind them."""

    def __init__(self, row: dict):
        self.sizes = np.frombuffer(row["sizes"], np.int32)
        self.codes = np.frombuffer(row["codes"], np.uint16).reshape(len(self.sizes), -1)
        self.values = np.split(np.frombuffer(row["values"], np.int64), np.cumsum(self.sizes)[:-1])

    def nearest(self, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every vector's nearest centroid, the first of equals, and the squared distance to it."""
        total = np.zeros((self.codes.shape[1], len(centroids)), np.int64)
        for codes, values, centre in zip(self.codes, self.values, centroids.T):
            total += ((values[:, None] - centre) ** 2)[codes]
        label = total.argmin(1)
        return label, total[np.arange(len(label)), label]

    def sums(self, label: np.ndarray, k: int) -> np.ndarray:
        """The sum of each cluster's vectors: how often a value occurs there, times the value."""
        out = np.empty((k, len(self.sizes)), np.int64)
        for d, (codes, values) in enumerate(zip(self.codes, self.values)):
            out[:, d] = np.bincount(label * len(values) + codes, minlength=k * len(values)).reshape(k, -1) @ values
        return out


def _pack(rows: DataFrame, dims: int, id_type: str) -> DataFrame:
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            while batch.num_rows:
                part = batch.slice(0, BLOCK - size)
                batch = batch.slice(part.num_rows)
                held.append(part)
                size += part.num_rows
                if size == BLOCK:
                    yield block(held)
                    held, size = [], 0
        if held:
            yield block(held)

    def block(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
        vectors = np.concatenate([p.column("vector").flatten().to_numpy() for p in parts]).reshape(-1, dims)
        ids = pa.concat_arrays([p.column("id") for p in parts])
        codes = (pa.array([x.tobytes()], pa.binary()) for x in encode(vectors))
        return pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids), *codes],
                                          ["ids", "codes", "values", "sizes"])

    return rows.mapInArrow(pack, f"ids array<{id_type}>, codes binary, values binary, sizes binary")


def _round(blocks: DataFrame, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[int]]:
    """Rows, component sums and inertia of every cluster around ``centroids``."""
    k, dims = centroids.shape

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for b in batches for r in b.select(["codes", "values", "sizes"]).to_pylist()):
            part = Block(row)
            label, distance = part.nearest(centroids)
            inertia = np.zeros(k, np.int64)
            np.add.at(inertia, label, distance)
            facts = np.column_stack((np.bincount(label, minlength=k), inertia, part.sums(label, k)))
            at = np.indices(facts.shape).reshape(2, -1)
            yield pa.RecordBatch.from_arrays([pa.array(at[0]), pa.array(at[1]), pa.array(facts.ravel())], ["cluster", "fact", "value"])

    facts = np.zeros((k, dims + 2), object)
    exact = F.sum(F.col("value").cast("decimal(38,0)")).alias("value")
    for row in blocks.mapInArrow(assign, "cluster long, fact long, value long").groupBy("cluster", "fact").agg(exact).collect():
        facts[row["cluster"], row["fact"]] = int(row["value"])
    return facts[:, 0], facts[:, 2:], facts[:, 1].tolist()


def cluster(vectors: DataFrame, k: int = 8, rounds: int = 10, dims: int = 64, scale: int = 1024, seed: int = 3,
            id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``id_col, cluster, distance, cluster_inertia, inertia, centroid_sha256`` for every vector of ``dims`` components.

    Vectors that are null, of another length, or hold a null or non-finite
    component are left out. A component x counts as floor(scale * x), at most
    2**27 in size. The ``k`` vectors whose ids have the smallest hashes are the first
    centroids; fewer vectors make fewer clusters. In each of ``rounds``
    rounds every vector goes to the nearest centroid, the smaller number
    among equals, and each centroid becomes its vectors' mean, rounded down;
    one without vectors stays. ``distance`` is the squared distance to the
    final centroid; the inertias are its sums over the cluster and over all
    vectors. The hash covers the centroid's components, joined by commas.
    Rows without an id take part; repeated rows are vectors of their own.
    Other columns are ignored.

    Only the centroids and their clusters' sums, ``k`` times ``dims``
    numbers, pass through Spark's driver.
    """
    spark = vectors.sparkSession
    python_workers_see_package(spark)
    finite = F.forall(F.col(vector_col), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform(vector_col, lambda x: F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), F.floor(x.cast("double") * scale))).cast("long"))
    rows = vectors.where((F.size(vector_col) == dims) & finite).select(F.col(id_col).alias("id"), whole.alias("vector"))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")).cast("binary"), 256)
    first = rows.orderBy(digest.asc_nulls_last(), "vector").limit(k).collect()
    centroids = np.array([r["vector"] for r in first], np.int64).reshape(-1, dims)
    id_type = vectors.schema[id_col].dataType.simpleString()
    blocks = write_table(_pack(rows, dims, id_type), run_dir(spark, "vector-blocks"))
    for _ in range(rounds):
        count, sums, _ = _round(blocks, centroids)
        centroids = np.array([[s // n for s in total] if n else old for n, total, old in zip(count, sums, centroids)], np.int64).reshape(-1, dims)
    inertia = _round(blocks, centroids)[2]
    names = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, row in enumerate(batch.select(["codes", "values", "sizes"]).to_pylist()):
                label, distance = Block(row).nearest(centroids)
                place = pa.array(label)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("ids").slice(i, 1).flatten(), pa.array(label.astype(np.int32)), pa.array(distance), pa.array(inertia, pa.int64()).take(place),
                     pa.array(np.full(len(label), sum(inertia))), pa.array(names, pa.string()).take(place)],
                    ["id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"])

    return blocks.mapInArrow(finish, f"id {id_type}, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"
                             ).withColumnRenamed("id", id_col)
