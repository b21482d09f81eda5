"""Near duplicates by the Jaccard similarity of word n-grams, found with MinHash LSH.

Every distinct set of n-grams gets a signature of MinHash values. Each tree
hashes values of its own, as many for every tree, into one node; sets that
share a node in any tree are candidates. The number of values is the largest
up to ``MAX_DEPTH`` with which pairs at the threshold share a node in some
tree with the target probability. Candidates are then compared by their full
sets, so no reported link is a false one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.llm.components import components
from ratewise.llm.text import Words, mix, powers, slices, starts_of_spans, whole_keys
from ratewise.session import pin, python_workers_see_package

MAX_DEPTH = 12
#: Documents and n-grams that one comparing task holds of one block; larger groups are compared block by block.
BLOCK_DOCS, BLOCK_NGRAMS = 1024, 2_000_000


def prefix_length(threshold: float, trees: int, recall: float) -> int:
    """The longest prefix with which a pair at the threshold meets in some tree with probability ``recall``."""
    for depth in range(MAX_DEPTH, 1, -1):
        if 1 - (1 - threshold**depth) ** trees >= recall:
            return depth
    return 1


def ngram_sets(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Each row's distinct word n-grams as sorted hashes, and the n+1 row offsets into them.

    A text of fewer than n words has one n-gram, all its words; one without words has none.
    """
    words = Words(texts)
    count = np.diff(words.first)
    sizes = np.where(count >= n, count - n + 1, np.minimum(count, 1))
    at = np.concatenate(([0], np.cumsum(sizes)))
    out = np.empty(at[-1], np.uint64)
    long_rows = np.repeat(count >= n, sizes)
    if long_rows.any():
        out[long_rows] = words.spans(n)[starts_of_spans(words.first, n)]
    for k in range(1, n):
        rows = np.flatnonzero(count == k)
        if len(rows):
            out[at[rows]] = mix(words.spans(k)[words.first[rows]] + np.uint64(k))
    for a, b in zip(at[:-1], at[1:]):
        out[a:b].sort()
    fresh = np.ones(len(out), bool)
    fresh[1:] = out[1:] != out[:-1]
    fresh[at[:-1][sizes > 0]] = True
    return out[fresh], np.concatenate(([0], np.cumsum(fresh)))[at]


def set_ids(ngrams: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two 64-bit hashes of each row's set."""
    sums = [np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(ngrams ^ np.uint64(k)), dtype=np.uint64))) for k in (1, 2)]
    return tuple((s[at[1:]] - s[at[:-1]]).view(np.int64) for s in sums)


def near_duplicates(docs: DataFrame, threshold: float = 0.8, ngram: int = 5, trees: int = 40, recall: float = 0.999,
                    id_col: str = "doc_id", text_col: str = "text", seed: int = 7) -> DataFrame:
    """``id_col, class_id, n_links`` for every row of ``docs``.

    Rows are linked if the Jaccard similarity of their sets of word n-grams is
    at least ``threshold``; ``n_links`` counts a row's links, exact copies
    included. ``class_id`` is the smallest id that a chain of links reaches,
    or the row's own. Words are split at white space and compared unchanged.
    Texts that are null or have no word, and rows without an id, have no
    links. Repeated rows are copies of each other. Other columns are ignored.
    """
    python_workers_see_package(docs.sparkSession)
    id_type = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    depth = prefix_length(threshold, trees, recall)
    pool = trees * depth  # no value serves two trees, so that their misses are independent
    rng = np.random.default_rng(seed)
    factors = (rng.integers(1, 1 << 32, pool, dtype=np.uint64) | np.uint64(1)).astype(np.uint32)
    shifts = rng.integers(0, 1 << 32, pool, dtype=np.uint64).astype(np.uint32)
    branches = np.arange(pool).reshape(trees, depth)

    def sign(batches):
        for batch in (part for b in batches for part in slices(b, "text")):
            ngrams, at = ngram_sets(batch.column("text"), ngram)
            first, second = set_ids(ngrams, at)
            some = np.flatnonzero(np.diff(at))
            low = np.empty((pool, len(some)), np.uint64)
            x = (ngrams >> np.uint64(32)).astype(np.uint32)
            y = np.empty_like(x)
            for k in range(pool if len(some) else 0):
                np.multiply(x, factors[k], out=y)
                np.add(y, shifts[k], out=y)
                low[k] = np.minimum.reduceat(y, at[some])
            nodes = np.empty((len(some), trees), np.uint64)
            for t, branch in enumerate(branches):
                nodes[:, t] = mix((mix(low[branch]) * powers(0xA24BAED4963EE407, depth)[:, None]).sum(0, dtype=np.uint64) + np.uint64(t))
            yield pa.RecordBatch.from_arrays([
                batch.column("id").take(pa.array(some)), pa.array(first[some]), pa.array(second[some]),
                pa.array(np.diff(at)[some]),
                pa.ListArray.from_arrays(pa.array(np.arange(len(some) + 1, dtype=np.int32) * trees), pa.array(nodes.view(np.int64).ravel())),
            ], ["id", "s1", "s2", "size", "nodes"])

    signed = pin(texts.where("id is not null and text is not null").mapInArrow(
        sign, f"id {id_type}, s1 long, s2 long, size long, nodes array<long>"))
    # Copies are compared once, so a group of copies of any size costs one row from here on.
    sets = pin(signed.groupBy("s1", "s2").agg(F.min("id").alias("first_id"), F.count("*").alias("copies"),
                                              F.first("size").alias("size"), F.first("nodes").alias("nodes"))
               .withColumn("set", F.monotonically_increasing_id()))
    leaves = sets.select("set", F.explode("nodes").alias("node"))
    shared = leaves.groupBy("node").agg(F.min("set").alias("leader"), F.count("*").alias("n")).where("n > 1").drop("n")
    met = components(leaves.join(shared, "node").select(F.col("set").alias("a"), F.col("leader").alias("b")))
    candidates = pin(met.join(sets.drop("nodes"), met.node == sets.set).select(
        "set", F.col("component").alias("family"), "first_id", "s1", "s2", "copies", "size"))
    blocks = candidates.groupBy("family").agg(F.greatest(
        F.ceil(F.count("*") / BLOCK_DOCS), F.ceil(F.sum("size") / BLOCK_NGRAMS)).cast("int").alias("blocks"))
    links = _compare(texts, candidates.join(blocks, "family"), threshold, ngram)
    linked = pin(links)
    merged = components(linked.select(F.col("set").alias("a"), F.col("leader").alias("b")))
    found = (sets.select("set", "s1", "s2", "first_id", "copies")
             .join(linked.groupBy("set").agg(F.sum("links").alias("links")), "set", "left")
             .where("links > 0 or copies > 1")
             .join(merged.withColumnRenamed("node", "set"), "set", "left")
             .withColumn("component", F.coalesce("component", "set")))
    names = found.groupBy("component").agg(F.min("first_id").alias("class_id"))
    found = found.join(names, "component").select("s1", "s2", "class_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    rows = signed.select("id", "s1", "s2").join(found, ["s1", "s2"], "left").select(
        "id", F.coalesce("class_id", "id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"))
    return _with_unlinked(texts, rows).withColumnRenamed("id", id_col)


def _with_unlinked(texts: DataFrame, rows: DataFrame) -> DataFrame:
    """Add the rows that took no part: no id, no text or no word."""
    idle = texts.where(r"id is null or text is null or not text rlike '[^\\x20\\x09-\\x0D]'")
    return rows.unionByName(idle.select("id", F.col("id").alias("class_id"), F.lit(0).cast("long").alias("n_links")))


def _compare(texts: DataFrame, candidates: DataFrame, threshold: float, ngram: int) -> DataFrame:
    """``set, leader, links``: links of each set within the tasks that compared it, and a set it is joined to."""

    def gather(batches):
        for batch in (part for b in batches for part in slices(b, "text")):
            ngrams, at = ngram_sets(batch.column("text"), ngram)
            first, second = set_ids(ngrams, at)
            own = np.flatnonzero((first == batch.column("s1").to_numpy()) & (second == batch.column("s2").to_numpy()))
            sets = [ngrams[at[i] : at[i + 1]].tobytes() for i in own]
            yield pa.RecordBatch.from_arrays(
                [batch.column(c).take(pa.array(own)) for c in ("family", "blocks", "set", "copies")] + [pa.array(sets, pa.binary())],
                ["family", "blocks", "set", "copies", "ngrams"])

    sets = texts.join(candidates.withColumnRenamed("first_id", "id"), "id").mapInArrow(
        gather, "family long, blocks int, set long, copies long, ngrams binary")
    own = F.pmod(F.xxhash64("set"), F.col("blocks")).cast("int")
    pairs = (sets.withColumn("block", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .withColumn("task", F.xxhash64("family", F.least("block", "other"), F.greatest("block", "other")))
             .withColumn("within", F.col("block") == F.col("other")))
    # A block meets itself in the task of its own pair only; with others it sends its sets once.
    pairs = pairs.select("task", "set", "copies", "block", "ngrams",
                         F.when(F.col("within"), F.lit(-1)).otherwise(F.least("block", "other")).alias("low"))

    def compare(batches):
        for table in whole_keys(batches, "task"):
            task = table.column("task").to_numpy()
            edges = np.flatnonzero(np.concatenate(([True], task[1:] != task[:-1], [True])))
            out = [_links(table.slice(a, b - a), threshold) for a, b in zip(edges[:-1], edges[1:]) if b - a > 1]
            for part in out:
                if part is not None:
                    yield part

    return pairs.repartition("task").sortWithinPartitions("task").mapInArrow(compare, "set long, leader long, links long")


def _links(table: pa.Table, threshold: float) -> pa.RecordBatch | None:
    """Compare all sets of one task, or those of its two blocks with each other."""
    names, where = np.unique(table.column("set").to_numpy(), return_index=True)
    table = table.take(pa.array(where))
    sets = [np.frombuffer(x, np.uint64) for x in table.column("ngrams").to_pylist()]
    sizes = np.array([len(s) for s in sets], float)
    _, column, df = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), sizes.astype(int))
    row, column = row[df[column] > 1], column[df[column] > 1]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    column = np.cumsum(np.concatenate(([0], column[1:] != column[:-1]))) if len(column) else column
    common, width = np.zeros((len(sets), len(sets))), max(1, 4_000_000 // len(sets))
    for lo in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, (lo, lo + width))
        part = np.zeros((len(sets), min(width, int(column[-1]) + 1 - lo)), np.float32)
        part[row[a:b], column[a:b] - lo] = 1
        common += part @ part.T
    alike = common >= threshold * (sizes[:, None] + sizes - common) - 1e-9
    np.fill_diagonal(alike, False)
    if table.column("low")[0].as_py() >= 0:
        block = table.column("block").to_numpy()
        alike &= block[:, None] != block
    if not alike.any():
        return None
    copies = table.column("copies").to_numpy()
    label, before = np.arange(len(sets)), None
    while before is None or (label != before).any():
        before = label
        label = np.minimum(label, np.where(alike, label, len(sets)).min(1))
    some = alike.any(1)
    return pa.RecordBatch.from_arrays(
        [pa.array(names[some]), pa.array(names[label[some]]), pa.array((alike @ copies)[some])], ["set", "leader", "links"])
