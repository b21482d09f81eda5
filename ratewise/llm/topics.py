"""Deal documents out to shards so that related ones share a shard.

A document's tokens, weighted by how rare they are, are projected to a short
vector. Two levels of cluster centres start from some documents' vectors and
move to the mean of all documents nearest to them, round after round. Clusters
that lie next to each other fill a shard together, and one that is larger
than a shard is dealt over several.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

WIDTH = 128
#: Clusters that fill a shard, and the most clusters.
SHARD_CLUSTERS, MAX_CLUSTERS = 4, 8192
#: Tokens are told apart by this many of their ids' values.
TOKENS = 1 << 16


@lru_cache(maxsize=1)
def _signs() -> np.ndarray:
    return np.random.default_rng(5).choice(np.array([-1, 1], np.float32), (TOKENS, WIDTH))


def distinct(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ones of some tokens in their order, and how often each occurs."""
    ids = np.sort(ids, kind="stable")  # much faster than other kinds for 16-bit ids
    first = np.ones(len(ids), bool)
    first[1:] = ids[1:] != ids[:-1]
    at = np.flatnonzero(first)
    return ids[at], np.concatenate((at[1:], [len(ids)])) - at


def rarity(holders: np.ndarray, docs: int = 0) -> np.ndarray:
    """A weight for every token; ``holders`` says how many of the ``docs`` documents hold it."""
    df = np.zeros(TOKENS)
    df[: len(holders)] = holders
    return np.log1p((docs + 1) / (df + 0.5)).astype(np.float32)


def vector(ids: np.ndarray, weights: np.ndarray, counts: np.ndarray | None = None) -> np.ndarray:
    """A document's direction; related documents have similar ones. With ``counts``, the ids are distinct ones."""
    tokens, counts = distinct(ids) if counts is None else (ids, counts)
    tokens = tokens.astype(np.int64) % TOKENS
    out = (weights[tokens] * (counts / (counts + 1.2)).astype(np.float32)) @ _signs()[tokens]
    return out / max(float(np.sqrt(out @ out)), 1e-9)


def _centres(x: np.ndarray, k: int, rounds: int = 8) -> np.ndarray:
    """Cluster centres of unit vectors, in an order in which neighbours are alike."""
    centres = x[np.random.default_rng(5).permutation(len(x))[:k]]
    for _ in range(rounds if k > 1 else 1):
        near = np.argmax(x @ centres.T, 1)
        sums = np.zeros_like(centres)
        np.add.at(sums, near, x)
        norms = np.sqrt((sums * sums).sum(1, keepdims=True))
        centres = np.where(norms > 0, sums / np.maximum(norms, 1e-9), centres)
    axis = np.linalg.svd(centres - centres.mean(0), full_matrices=False)[2][0]
    return centres[np.argsort(centres @ axis, kind="stable")]


def _best(scores: np.ndarray) -> np.ndarray:
    """The place of the best score in the last axis; the first of those that differ by rounding only, as those of equal centres do."""
    return np.argmax(scores >= scores.max(-1, keepdims=True) - 1e-5, -1)


class Shards:
    """Finds a document's shard from its vector."""

    def __init__(self, start: np.ndarray, loads: np.ndarray, clusters: int):
        """Clusters of the vectors ``start``; ``loads`` are the parts of a shard that these take."""
        if not len(start):
            start, loads = np.zeros((1, WIDTH), np.float32), np.zeros(1)
        clusters = min(clusters, len(start))
        self.top = _centres(start, int(np.ceil(np.sqrt(clusters))))
        near = np.argmax(start @ self.top.T, 1)
        low = []
        for t, centre in enumerate(self.top):
            own = start[near == t]
            low.append(_centres(own, -(-len(own) * clusters // len(start))) if len(own) else centre[None])
        self.at = np.concatenate(([0], np.cumsum([len(c) for c in low])))
        self.low = np.concatenate(low)
        self.fill(np.bincount(self.clusters(start), loads, len(self.low)))

    def move(self, sums: np.ndarray) -> None:
        """Turn every centre to the sum of its cluster's vectors; one without vectors stays."""
        for centres, total in ((self.low, sums), (self.top, np.add.reduceat(sums, self.at[:-1]))):
            norms = np.sqrt((total * total).sum(1))
            centres[norms > 0] = (total[norms > 0] / norms[norms > 0, None]).astype(np.float32)

    def fill(self, loads: np.ndarray) -> None:
        """Give the clusters their shards; ``loads`` are the parts of a shard that each takes."""
        self.first, self.parts = np.zeros(len(loads), int), np.maximum(np.ceil(loads), 1).astype(int)
        shard, full = 0, 0.0
        for c, more in enumerate(loads):
            if full and full + more > 1:
                shard, full = shard + 1, 0.0
            self.first[c] = shard
            if more > 1:
                shard, full = shard + self.parts[c], 0.0
            else:
                full += more

    def clusters(self, vectors: np.ndarray) -> np.ndarray:
        """The cluster of each vector."""
        near, out = _best(vectors @ self.top.T), np.zeros(len(vectors), int)
        for t in np.unique(near):
            own = near == t
            out[own] = self.at[t] + _best(vectors[own] @ self.low[self.at[t] : self.at[t + 1]].T)
        return out

    def shard(self, v: np.ndarray, salt: int) -> int:
        """``salt`` chooses among the shards of a cluster that has several."""
        t = int(_best(self.top @ v))
        c = int(self.at[t] + _best(self.low[self.at[t] : self.at[t + 1]] @ v))
        return int(self.first[c] + salt % self.parts[c])
