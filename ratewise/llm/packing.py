"""Pack token sequences so that related documents share a context window.

Related documents are first brought into the same shard, wherever they lie in
the table. A BM25 inverted index is built over every shard's tokens. A window is seeded by a document; the seed's best unused
neighbours fill it. The last one is cut where the window ends, and its rest
seeds the next window, so only a task's last tokens don't fill a window.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.llm import topics
from ratewise.llm.text import slices
from ratewise.session import python_workers_see_package, run_dir, write_table

#: A shard is closed at this many documents or tokens.
SHARD_DOCS, SHARD_TOKENS = 1024, 4_000_000
#: Tokens in more than this part of a shard's documents are kept as a dense matrix, which adds up faster than lists.
COMMON = 1 / 16
#: Documents at which clusters start, unless there are more clusters, and the rounds in which all documents move them.
START_DOCS, ROUNDS = 1024, 5
#: Components of stored vectors are multiples of one part in this many, so that their sums are exact.
SCALE = 1 << 14
END = 0
_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=1)
def encoder(tokenizer_file: str):
    """A function from text to ids for a byte-level BPE in the tokenizers library's format.

    The ids are those of that library, found several times faster. Strings of
    special tokens are ordinary text. A Python worker reads the file once, not
    once a task.
    """
    import tiktoken

    with open(tokenizer_file, encoding="utf-8") as f:
        vocab = json.load(f)["model"]["vocab"]
    # The format writes bytes as printable characters: visible Latin-1 ones stand for themselves, the others follow from 256 on.
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte = {chr(b): b for b in visible} | {chr(256 + n): b for n, b in enumerate(b for b in range(256) if b not in visible)}
    special = {"<|endoftext|>"}
    ranks = {bytes(byte[c] for c in token): rank for token, rank in vocab.items() if token not in special}
    return tiktoken.Encoding("pack", pat_str=_PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary


class Index:
    """BM25 over the tokens of one shard."""

    def __init__(self, docs: list[np.ndarray], k: float = 1.2, b: float = 0.75):
        found = [topics.distinct(ids) for ids in docs]
        sizes = np.array([len(ids) for ids in docs], float)
        doc = np.repeat(np.arange(len(docs)), [len(t) for t, _ in found])
        token, count = (np.concatenate([f[i] for f in found]) for i in (0, 1))
        order = np.argsort(token, kind="stable")
        self.doc, count = doc[order], count[order]
        self.tokens, self.at = np.unique(token[order], return_index=True)
        self.at = np.append(self.at, len(order))
        df = np.diff(self.at)
        idf = np.log1p((len(docs) - df + 0.5) / (df + 0.5)) * (df > 1)
        self.weight = count * (k + 1) / (count + k * (1 - b + b * sizes[self.doc] / sizes.mean())) * np.repeat(idf, df)
        common = df > max(1, COMMON * len(docs))
        self.column = np.where(common, np.cumsum(common) - 1, -1)
        column = np.repeat(self.column, df)
        self.dense = np.zeros((int(common.sum()), len(docs)), np.float32)
        self.dense[column[column >= 0], self.doc[column >= 0]] = self.weight[column >= 0]
        self.shared = (self.dense.T > 0).astype(np.float32) @ self.dense  # what common tokens add between the shard's own documents
        self.found, self.free = [t for t, _ in found], np.ones(len(docs), np.float32)
        self.left, self.low = len(docs), 0

    def neighbours(self, tokens: np.ndarray, doc: int | None = None) -> np.ndarray:
        """Scores of the shard's documents for a seed's distinct tokens; ``doc`` is the seed's place if it is of this shard."""
        at = np.minimum(np.searchsorted(self.tokens, tokens), len(self.tokens) - 1)
        at = at[self.tokens[at] == tokens]
        column = self.column[at]
        common = self.dense[column[column >= 0]].sum(0) if doc is None else self.shared[doc]
        at = at[column < 0]
        sizes = self.at[at + 1] - self.at[at]
        rows = np.repeat(self.at[at] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        return common + np.bincount(self.doc[rows], self.weight[rows], len(self.free))

    def take(self, scores: np.ndarray) -> tuple[int, bool]:
        """Use the best unused document, or the first one if none is related; and whether it is."""
        best = int(np.argmax(scores * self.free))
        related = bool(scores[best] * self.free[best] > 0)
        if not related:
            while not self.free[self.low]:
                self.low += 1
            best = self.low
        self.free[best] = 0
        self.left -= 1
        return best, related


class Packer:
    """Cuts documents into sequences, the most related next."""

    def __init__(self, length: int, first_sequence: int):
        self.length, self.sequence, self.room = length, first_sequence, length
        self.open: list[tuple] = []  # pieces of the window that isn't full yet: id, start, ids, doc_tokens
        self.seed = np.zeros(0, np.uint32)
        self.rows: list[tuple] = []

    def add(self, names: list, docs: list[np.ndarray]) -> None:
        """Pack a shard."""
        index = Index(docs)
        scores = index.neighbours(self.seed)
        while index.left:
            doc, related = index.take(scores)
            ids, start = docs[doc], 0
            if not related:  # the seed has no neighbours left, so this document is the next seed
                self.seed, scores = index.found[doc], None
            while start < len(ids):
                part = ids[start : start + self.room]
                self.open.append((names[doc], start, part, len(ids)))
                start += len(part)
                self.room -= len(part)
                if not self.room:
                    self.close()
                    self.seed, scores = index.found[doc], None
            if scores is None:
                scores = index.neighbours(self.seed, doc)

    def close(self) -> None:
        """End the open sequence."""
        offset = 0
        for name, start, ids, total in self.open:
            self.rows.append((name, start, len(ids), ids.astype("<u4").tobytes(), total, self.sequence, offset))
            offset += len(ids)
        self.open, self.room = [], self.length
        self.sequence += 1

    def finish(self) -> None:
        """Cut what is left into sequences whose lengths are powers of two."""
        rest = self.open
        while left := sum(len(p[2]) for p in rest):
            room = 1 << (left.bit_length() - 1)
            self.open = []
            while room:
                name, start, ids, total = rest.pop(0)
                self.open.append((name, start, ids[:room], total))
                if len(ids) > room:
                    rest.insert(0, (name, start + room, ids[room:], total))
                room -= min(room, len(ids))
            self.close()


def pack(docs: DataFrame, tokenizer_file: str | None = None, length: int = 1024, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The pieces of documents in sequences of ``length`` tokens.

    A document is its text's ids and the end token 0; null texts are empty.
    Every id lies in one piece: ``id_col``, ``start`` (ids of the document
    before the piece), ``length``, ``ids`` (little-endian 32-bit integers),
    ``doc_tokens``, ``sequence_id`` and ``offset`` (in the sequence). What is
    left at the end of a task goes to sequences whose lengths are powers of
    two, so nothing is padded. Repeated rows are packed like any others. The
    tokenizer file is ``byte_bpe_50k.json`` in ``TOKENIZER_DIR`` unless given,
    and must exist on every executor.
    """
    python_workers_see_package(docs.sparkSession)
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    id_type = docs.schema[id_col].dataType.simpleString()

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    dealt = _deal(texts, path, id_type)
    schema = f"id {id_type}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(length, TaskContext.get().partitionId() << 40)
        names, docs, size, shard, id_arrow = [], [], 0, None, None

        def rows():
            columns = list(zip(*packer.rows)) or [()] * 7
            packer.rows = []
            kinds = [id_arrow, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                              ["id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

        for batch in batches:
            id_arrow = batch.column("id").type
            for name, own, ids, tokens in zip(*(batch.column(c) for c in ("id", "shard", "ids", "size"))):
                if docs and (own.as_py() != shard or len(docs) >= SHARD_DOCS or size >= SHARD_TOKENS):
                    packer.add(names, docs)
                    yield rows()
                    names, docs, size = [], [], 0
                shard = own.as_py()
                names.append(name.as_py())
                docs.append(_wide(ids.as_py(), tokens.as_py()))
                size += len(docs[-1])
        if docs:
            packer.add(names, docs)
        if id_arrow is not None:
            packer.finish()
            yield rows()

    return dealt.repartition("shard").sortWithinPartitions("shard").mapInArrow(run, schema).withColumnRenamed("id", id_col)


def _narrow(numbers: np.ndarray) -> bytes:
    """Unsigned integers in as few bytes as the largest needs."""
    return numbers.astype(np.min_scalar_type(int(numbers.max()))).tobytes()


def _wide(data: bytes, n: int) -> np.ndarray:
    """The ``n`` integers that :func:`_narrow` was given."""
    return np.frombuffer(data, f"<u{len(data) // n}")


def _deal(texts: DataFrame, path: str, id_type: str) -> DataFrame:
    """``id, ids, size, shard`` of every document; related ones share a shard.

    All documents count for the tokens' rarity, the clusters' centres and the
    shards' sizes. So the ids are found once and stored, with each document's
    distinct tokens beside them.
    """
    spark = texts.sparkSession

    def encoded(batches):
        encode = encoder(path)
        for batch in (part for b in batches for part in slices(b, "text", 1 << 20)):
            docs = [np.array([*encode(text or ""), END], np.uint32) for text in batch.column("text").to_pylist()]
            docs = [d.astype(np.uint16) if d.max() < 1 << 16 else d for d in docs]
            found = [topics.distinct(d) for d in docs]
            columns = [pa.array([len(d) for d in docs], pa.int64()), pa.array([_narrow(d) for d in docs], pa.binary()), pa.array([len(t) for t, _ in found], pa.int64()),
                       pa.array([_narrow(t) for t, _ in found], pa.binary()), pa.array([_narrow(c) for _, c in found], pa.binary())]
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("salt"), *columns], ["id", "salt", "size", "ids", "kinds", "tokens", "counts"])

    rows = texts.withColumn("salt", F.xxhash64("id", "text")).mapInArrow(
        encoded, f"id {id_type}, salt long, size long, ids binary, kinds long, tokens binary, counts binary")
    stored = write_table(rows, run_dir(spark, "token-ids"))
    total = max(stored.count(), 1)

    def held(batches):
        docs = np.zeros(topics.TOKENS, np.int64)
        for batch in batches:
            tokens = [_wide(t, n) for t, n in zip(batch.column("tokens").to_pylist(), batch.column("kinds").to_pylist())]
            docs += np.bincount(np.concatenate([np.zeros(0, np.int64), *tokens]) % topics.TOKENS, minlength=topics.TOKENS)
        at = np.flatnonzero(docs)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(docs[at])], ["token", "docs"])

    holders = np.zeros(topics.TOKENS, np.int64)
    for token, docs in stored.select("tokens", "kinds").mapInArrow(held, "token long, docs long").groupBy("token").agg(F.sum("docs")).collect():
        holders[token] = docs
    weights = topics.rarity(holders, total)

    def directions(batch) -> list[np.ndarray]:
        columns = (batch.column(c).to_pylist() for c in ("kinds", "tokens", "counts"))
        return [topics.vector(_wide(tokens, n), weights, _wide(counts, n)) for n, tokens, counts in zip(*columns)]

    shards = _shards(stored, directions, total)

    def deal(batches):
        for batch in batches:
            found = [shards.shard(v, salt) for v, salt in zip(directions(batch), batch.column("salt").to_pylist())]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("id", "ids", "size")), pa.array(found, pa.int64())], ["id", "ids", "size", "shard"])

    return stored.mapInArrow(deal, f"id {id_type}, ids binary, size long, shard long")


def _shards(stored: DataFrame, directions: Callable[[pa.RecordBatch], list[np.ndarray]], total: int) -> topics.Shards:
    """Clusters of all documents: their centres, and the shards that they fill.

    Only the centres and their clusters' sums pass through Spark's driver.
    """
    spark = stored.sparkSession

    def project(batches):
        for batch in batches:
            whole = [np.rint(v * SCALE).astype(np.int16).tobytes() for v in directions(batch)]
            yield pa.RecordBatch.from_arrays([batch.column("salt"), batch.column("size"), pa.array(whole, pa.binary())], ["salt", "size", "vector"])

    rows = stored.select("salt", "size", "kinds", "tokens", "counts").mapInArrow(project, "salt long, size long, vector binary")
    vectors = write_table(rows, run_dir(spark, "token-vectors"))
    read = lambda found: np.frombuffer(b"".join(found), np.int16).reshape(-1, topics.WIDTH)
    clusters = min(-(-total * topics.SHARD_CLUSTERS // SHARD_DOCS), topics.MAX_CLUSTERS)
    share = min(1.0, max(START_DOCS, clusters) / total)
    start = read(r["vector"] for r in vectors.where(F.pmod("salt", F.lit(1 << 30)) < int(share * (1 << 30))).select("vector").collect())
    shards = topics.Shards(start.astype(np.float32) / SCALE, np.zeros(len(start)), clusters)
    # Documents, tokens and the vectors' sum of every cluster.
    width, few = 2 + topics.WIDTH, vectors.select("size", "vector").coalesce(spark.sparkContext.defaultParallelism)

    def rows_of(facts: np.ndarray) -> pa.RecordBatch:
        at = np.flatnonzero(facts[:, 0])
        return pa.RecordBatch.from_arrays([pa.array(at), pa.array([f.tobytes() for f in facts[at]], pa.binary())], ["cluster", "facts"])

    def assign(batches):
        facts = np.zeros((len(shards.low), width), np.int64)
        for batch in batches:
            own = read(batch.column("vector").to_pylist())
            found = shards.clusters(own.astype(np.float32) / SCALE)
            order = np.argsort(found, kind="stable")
            each = np.column_stack((np.ones(len(own), np.int64), batch.column("size").to_numpy(), own))[order]
            at, first = np.unique(found[order], return_index=True)
            if len(at):
                facts[at] += np.add.reduceat(each, first)
        yield rows_of(facts)

    def add(batches):
        facts = np.zeros((len(shards.low), width), np.int64)
        for batch in batches:
            for cluster, more in zip(batch.column("cluster").to_pylist(), batch.column("facts").to_pylist()):
                facts[cluster] += np.frombuffer(more, np.int64)
        yield rows_of(facts)

    for n in range(ROUNDS + 1):
        facts = np.zeros((len(shards.low), width), np.int64)
        for cluster, found in few.mapInArrow(assign, "cluster long, facts binary").repartition("cluster").mapInArrow(add, "cluster long, facts binary").collect():
            facts[cluster] = np.frombuffer(found, np.int64)
        if n < ROUNDS:
            shards.move(facts[:, 2:].astype(float))
    shards.fill(facts[:, 0] / SHARD_DOCS + facts[:, 1] / SHARD_TOKENS)
    return shards
