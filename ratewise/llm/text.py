"""Words of many texts at once, as NumPy arrays over an Arrow string column.

Words are the runs of bytes between ASCII white space (space, tab, line
breaks). Every word gets a 64-bit hash from a prefix array of polynomial
hashes, so no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Odd multipliers, which have inverses modulo 2**64.
BYTE_BASE = 0x9E3779B97F4A7C15
WORD_BASE = 0xD1342543DE82EF95
#: Bytes hashed at a time, which bounds the arrays that have an element per byte.
PIECE = 1 << 20


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64."""
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


_POWERS = {b: powers(b, PIECE + 1) for b in (BYTE_BASE, pow(BYTE_BASE, -1, 1 << 64))}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes, so that their order looks random."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def utf8(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes and its n+1 row offsets into them; null rows are empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    body = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return body[at[0] : at[-1]], at - at[0]


class Words:
    """Every word of a column: ``start`` and ``end`` bytes, ``hash``; row r has words first[r]..first[r+1]."""

    def __init__(self, texts: pa.Array | pa.ChunkedArray):
        self.data, self.offsets = data, offsets = utf8(texts)
        solid = ((data != 32) & ((data - np.uint8(9)) >= 5)).astype(np.int8)
        edge = np.zeros(len(data) + 1, bool)
        edge[offsets] = True
        before = np.concatenate(([0], solid)).astype(bool)
        after = np.concatenate((solid, [0])).astype(bool)
        self.start = np.flatnonzero(after & (~before | edge))
        self.end = np.flatnonzero(before & (~after | edge))
        self.first = np.searchsorted(self.start, offsets)
        self.hash = self._hashes()

    def _hashes(self) -> np.ndarray:
        up, down = _POWERS.values()
        out = np.empty(len(self.start), np.uint64)
        lo = 0
        while lo < len(self.start):
            base = self.start[lo]
            hi = max(lo + 1, int(np.searchsorted(self.end, base + PIECE, side="right")))
            size = int(self.end[hi - 1] - base)
            if size > PIECE:  # one word longer than a piece
                up = powers(BYTE_BASE, size + 1)
            sums = np.zeros(size + 1, np.uint64)
            np.cumsum((self.data[base : base + size].astype(np.uint64) + np.uint64(1)) * up[:size], out=sums[1:])
            s, e = self.start[lo:hi] - base, self.end[lo:hi] - base
            out[lo:hi] = (sums[e] - sums[s]) * down[s]
            lo = hi
        return mix(out)

    def rows(self) -> np.ndarray:
        """The row of every word."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def row_hashes(self) -> np.ndarray:
        """A hash of each row's words in their order."""
        place = (np.arange(len(self.hash)) - self.first[self.rows()]).astype(np.uint64)
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(self.hash ^ place))))
        return sums[self.first[1:]] - sums[self.first[:-1]]

    def spans(self, n: int, base: int = WORD_BASE) -> np.ndarray:
        """The hash of the n words from each word on; meaningful where they lie in one row."""
        size = len(self.hash)
        if size < n:
            return np.zeros(0, np.uint64)
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(self.hash * powers(base, size), out=sums[1:])
        return mix((sums[n:] - sums[:-n]) * powers(pow(base, -1, 1 << 64), size)[: size - n + 1])


def starts_of_spans(first: np.ndarray, n: int) -> np.ndarray:
    """The words from which on n words lie in the same row."""
    counts = np.maximum(np.diff(first) - n + 1, 0)
    return np.repeat(first[:-1] - np.concatenate(([0], np.cumsum(counts)[:-1])), counts) + np.arange(counts.sum())


def slices(batch: pa.RecordBatch | pa.Table, column: str, limit: int = 1 << 20) -> Iterator[pa.RecordBatch | pa.Table]:
    """Cut a batch so that each part has at most ``limit`` bytes of text, or one row."""
    _, offsets = utf8(batch.column(column))
    lo = 0
    while lo < batch.num_rows:
        hi = max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + limit, side="right")) - 1)
        yield batch.slice(lo, hi - lo)
        lo = hi


def whole_keys(batches: Iterator[pa.RecordBatch], *keys: str) -> Iterator[pa.Table]:
    """Regroup batches sorted by ``keys`` so that no key's rows are divided between two tables."""
    held: list[pa.Table] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        cols = [table.column(k).combine_chunks() for k in keys]
        same = np.ones(table.num_rows, bool)
        for c in cols:
            values = c.to_numpy(zero_copy_only=False)
            same &= values == values[-1]
        cut = int(np.flatnonzero(~same)[-1]) + 1 if not same.all() else 0
        if cut or (held and any(held[-1].column(k)[-1] != table.column(k)[0] for k in keys)):
            done = pa.concat_tables([*held, table.slice(0, cut)])
            held = []
            if done.num_rows:
                yield done
        held.append(table.slice(cut))
    if held:
        yield pa.concat_tables(held)
