"""Near-duplicate vectors by cosine similarity, found with spherical-cap filters.

A filter is a direction with the cap of vectors around it. Directions come
from random product codes: one word for the first half of the components, one
for the second, so that ``words ** 2`` directions cost ``2 * words`` products.
Each vector is decoded to the list of all directions whose cap holds it, and
vectors that share a filter are compared roughly. What may be linked is
gathered into families, in which every pair gets its exact cosine.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.llm.components import components
from ratewise.llm.text import whole_keys
from ratewise.session import pin, python_workers_see_package

#: Independent codes. More of them make the lists of different vectors more alike in length.
CODES = 16
#: Vectors compared at a time.
BLOCK = 1024
#: Angles: how close to an earlier vector another one may be represented by it, and what rounding to bytes may add.
SAME, ROUNDING = 0.05, 0.02


def unit(vectors: np.ndarray) -> np.ndarray:
    """The rows at length 1. They are first scaled by their largest component, so that no square overflows."""
    vectors = vectors / np.abs(vectors).max(1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def lowest_labels(alike: np.ndarray, label: np.ndarray) -> np.ndarray:
    """Give all rows that a chain of likenesses joins the smallest of their labels."""
    while True:
        least = np.minimum(label, np.where(alike, label, np.iinfo(np.int64).max).min(1))
        if (least == label).all():
            return label
        label = least


class Caps:
    """The filters for vectors of ``dims`` components (an even number)."""

    def __init__(self, dims: int, words: int, seed: int):
        rng = np.random.default_rng(seed)
        self.words = words
        self.spread = np.linalg.qr(rng.normal(size=(dims, dims)))[0].astype(np.float32)
        self.codes = [(half, unit(rng.normal(size=(words, dims // 2))).astype(np.float32).T)
                      for _ in range(CODES) for half in rng.permutation(dims).reshape(2, -1)]

    def products(self, spread: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each code, the products of the vectors' halves with its words."""
        parts = [spread[:, half] @ code for half, code in self.codes]
        return zip(parts[::2], parts[1::2])

    def height(self, threshold: float, recall: float, pairs: int = 5000) -> float:
        """The product from which on a vector lies in a cap, so that ``recall`` of the pairs at the threshold share one.

        Measured on random pairs at exactly that cosine. Of each code, only
        the 24 words on each side that fit a pair best are tried.
        """
        rng = np.random.default_rng(0)
        x = unit(rng.normal(size=(pairs, len(self.spread))))
        y = rng.normal(size=x.shape)
        y = unit(y - (y * x).sum(1, keepdims=True) * x)
        both = np.concatenate((x, threshold * x + math.sqrt(1 - threshold**2) * y)).astype(np.float32)
        best = np.full(pairs, -np.inf)
        for sides in self.products(both):
            top = []
            for side in sides:
                order = np.argsort(-(side[:pairs] + side[pairs:]), 1)[:, :24]
                top.append([np.take_along_axis(part, order, 1) for part in (side[:pairs], side[pairs:])])
            sums = [top[0][i][:, :, None] + top[1][i][:, None, :] for i in (0, 1)]
            best = np.maximum(best, np.minimum(*sums).max((1, 2)))
        return float(np.quantile(best, 1 - recall))

    def decode(self, spread: np.ndarray, height: float) -> tuple[np.ndarray, np.ndarray]:
        """``row, filter`` for every cap that holds a vector."""
        rows, filters = [], []
        for code, (left, right) in enumerate(self.products(spread)):
            # Only words that reach the height together with the best word of the other half matter.
            row, one = np.nonzero(left + right.max(1, keepdims=True) >= height)
            other_row, other = np.nonzero(right + left.max(1, keepdims=True) >= height)
            count = np.bincount(other_row, minlength=len(spread))
            first = np.cumsum(count) - count
            times = count[row]
            place = np.repeat(first[row] - np.cumsum(times) + times, times) + np.arange(times.sum())
            row, one, two = np.repeat(row, times), np.repeat(one, times), other[place]
            inside = left[row, one] + right[row, two] >= height
            rows.append(row[inside])
            filters.append((code * self.words + one[inside]) * self.words + two[inside])
        return np.concatenate(rows), np.concatenate(filters)


def _matrix(column: pa.Array, dims: int) -> np.ndarray:
    """The vectors of a list column, filled up with zeros."""
    sizes = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(sizes), dims))
    out[np.arange(dims) < sizes[:, None]] = column.flatten().to_numpy()
    return out


def _same_cap(batches: Iterator[pa.RecordBatch], near: float) -> Iterator[pa.RecordBatch]:
    """``a, b``: links that join all vectors of a filter that may be alike, from rows sorted by filter.

    Of a filter with many vectors, only those are kept in memory that are not
    almost the same as an earlier one.
    """
    current, ids, label, held = None, np.zeros(0, np.int64), np.zeros(0, np.int64), None
    for batch in batches:
        names, sets = batch.column("filter").to_numpy(), batch.column("set").to_numpy()
        rough = np.frombuffer(b"".join(batch.column("rough").to_pylist()), np.int8).reshape(len(sets), -1).astype(np.float32)
        rough /= np.linalg.norm(rough, axis=1, keepdims=True)
        edges = np.flatnonzero(np.concatenate((names[:1] == names[:1], names[1:] != names[:-1], [True])))
        out = []
        for start, end in zip(edges[:-1], edges[1:]):
            if names[start] != current:
                current, ids, label, held = names[start], ids[:0], label[:0], rough[:0]
            for lo in range(start, end, BLOCK):
                part = slice(lo, min(end, lo + BLOCK))
                ids, before, held = np.concatenate((ids, sets[part])), np.concatenate((label, sets[part])), np.concatenate((held, rough[part]))
                if len(ids) == 1:
                    label = before
                    continue
                cosine = held @ held.T
                label = lowest_labels(cosine >= near, before)
                moved = label != before
                out.append((ids[moved], label[moved]))
                same = (cosine >= math.cos(SAME)).argmax(1)
                alone = same == np.arange(len(same))
                keep = alone | ~alone[same]
                ids, label, held = ids[keep], label[keep], held[keep]
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*out)], ["a", "b"])


def _links(table: pa.Table, dims: int, threshold: float) -> pa.RecordBatch | None:
    """Links within a block of a family, or between two of its blocks."""
    vectors = unit(_matrix(table.column("vector").combine_chunks(), dims))
    names, block, copies = (table.column(c).to_numpy() for c in ("set", "block", "copies"))
    alike = vectors @ vectors.T >= threshold
    if table.column("apart")[0].as_py():
        alike &= block[:, None] != block
    np.fill_diagonal(alike, False)
    some = alike.any(1)
    if not some.any():
        return None
    leader = lowest_labels(alike, names)
    return pa.RecordBatch.from_arrays([pa.array(names[some]), pa.array(leader[some]), pa.array((alike @ copies)[some])], ["set", "leader", "links"])


def _compare(members: DataFrame, dims: int, threshold: float) -> DataFrame:
    """``set, leader, links``: exact links among the members of each family, block by block."""
    blocks = members.groupBy("family").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    pairs = (members.join(blocks, "family").withColumn("block", F.pmod(F.xxhash64("set"), F.col("blocks")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select(F.xxhash64("family", F.least("block", "other"), F.greatest("block", "other")).alias("task"),
                     (F.col("block") != F.col("other")).alias("apart"), "block", "set", "copies", "vector"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_keys(batches, "task"):
            task = table.column("task").to_numpy()
            edges = np.flatnonzero(np.concatenate(([True], task[1:] != task[:-1], [True])))
            for a, b in zip(edges[:-1], edges[1:]):
                found = _links(table.slice(a, b - a), dims, threshold)
                if found is not None:
                    yield found

    return pairs.repartition("task").sortWithinPartitions("task").mapInArrow(compare, "set long, leader long, links long")


def near_vectors(vectors: DataFrame, threshold: float = 0.9, recall: float = 0.999, seed: int = 5,
                 id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``id_col, n_links, component_id, kept`` for every row of ``vectors``.

    Rows are linked if the cosine of their vectors is at least ``threshold``,
    in double precision. ``n_links`` counts a row's links. ``component_id`` is
    the smallest id that a chain of links reaches, or the row's own;
    ``kept`` marks the rows that carry it. No reported link is false; a pair
    exactly at the threshold is found with probability ``recall``, a closer
    one with a higher one. Vectors that are null, empty or zero, or hold a
    null or non-finite component, and rows without an id have no links. A
    shorter vector counts as filled up with zeros. Repeated rows are copies
    of each other. Other columns are ignored.

    There are about as many filters as different vectors, so a filter holds
    few vectors at any size of the table.
    """
    python_workers_see_package(vectors.sparkSession)
    usable = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    rows = rows.withColumn("vector", F.when(F.col("id").isNotNull() & usable, F.col("vector")))
    rows = rows.withColumn("s1", F.xxhash64("vector")).withColumn("s2", F.xxhash64(F.lit(seed), "vector"))
    # Copies are compared once, so a group of copies of any size costs one row from here on.
    sets = pin(rows.where("vector is not null").groupBy("s1", "s2").agg(
        F.min("id").alias("first_id"), F.count("*").alias("copies"), F.first("vector").alias("vector")
    ).withColumn("set", F.monotonically_increasing_id()))
    size = sets.agg(F.count("*").alias("n"), F.max(F.size("vector")).alias("dims")).first()
    dims = max(2, (size["dims"] or 0) + (size["dims"] or 0) % 2)
    words = 1 << max(4, round(math.log2(max(1, size["n"]) / CODES) / 2))
    height = Caps(dims, words, seed).height(threshold, recall)
    near = math.cos(min(math.pi, math.acos(threshold) + 2 * (SAME + ROUNDING)))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        caps = Caps(dims, words, seed)
        for part in (b.slice(lo, BLOCK) for b in batches for lo in range(0, b.num_rows, BLOCK)):
            spread = unit(_matrix(part.column("vector"), dims)).astype(np.float32) @ caps.spread
            row, name = caps.decode(spread, height)
            rough = np.rint(spread * (127 / np.abs(spread).max(1, keepdims=True))).astype(np.int8)
            yield pa.RecordBatch.from_arrays([pa.array(name), part.column("set").take(pa.array(row)),
                                              pa.array([x.tobytes() for x in rough], pa.binary()).take(pa.array(row))], ["filter", "set", "rough"])

    held = sets.select("set", "vector").mapInArrow(decode, "filter long, set long, rough binary")
    met = held.repartition("filter").sortWithinPartitions("filter").mapInArrow(lambda batches: _same_cap(batches, near), "a long, b long")
    families = components(met).withColumnsRenamed({"node": "set", "component": "family"})
    linked = pin(_compare(sets.join(families, "set").select("family", "set", "copies", "vector"), dims, threshold))
    merged = components(linked.select(F.col("set").alias("a"), F.col("leader").alias("b"))).withColumnsRenamed({"node": "set"})
    found = (sets.select("set", "s1", "s2", "first_id", "copies")
             .join(linked.groupBy("set").agg(F.sum("links").alias("links")), "set", "left").where("links > 0 or copies > 1")
             .join(merged, "set", "left").withColumn("component", F.coalesce("component", "set")))
    names = found.groupBy("component").agg(F.min("first_id").alias("component_id"))
    found = found.join(names, "component").select("s1", "s2", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    own = F.coalesce("component_id", "id")
    linked_rows = rows.where("vector is not null").select("id", "s1", "s2").join(found, ["s1", "s2"], "left").select(
        "id", F.coalesce("n_links", F.lit(0)).alias("n_links"), own.alias("component_id"))
    idle = rows.where("vector is null").select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    return linked_rows.unionByName(idle).withColumn("kept", F.col("id").eqNullSafe(F.col("component_id"))).withColumnRenamed("id", id_col)
