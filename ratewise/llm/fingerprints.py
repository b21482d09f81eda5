"""Fingerprints of texts from prefix arrays of polynomial hashes.

The prefix array of a text gives the hash of any span in constant time. So
spans are compared without reading them, the longest common extension of two
positions is found by binary search, and all spans of one width are hashed at
once. A fingerprint is the text's own hash and a sample of its spans' hashes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewise.llm.text import mix
from ratewise.session import python_workers_see_package

PRIME = (1 << 31) - 1
BASES = (1_000_003, 998_244_353)
#: Code points of a sampled span, and the spans that a fingerprint keeps.
WIDTH, KEPT = 12, 32


def _reduce(x: np.ndarray) -> np.ndarray:
    """x modulo PRIME for x < 2**62."""
    x = (x & np.uint64(PRIME)) + (x >> np.uint64(31))
    x = (x & np.uint64(PRIME)) + (x >> np.uint64(31))
    return np.where(x >= PRIME, x - np.uint64(PRIME), x)


class _Powers:
    """Powers of a base and of its inverse modulo PRIME, as many as were asked for so far."""

    def __init__(self, base: int):
        self.tables = [np.ones(1, np.uint64), np.ones(1, np.uint64)]
        self.bases = (base, pow(base, -1, PRIME))

    def upto(self, n: int) -> list[np.ndarray]:
        while len(self.tables[0]) < n:
            size = len(self.tables[0])
            self.tables = [np.concatenate((t, _reduce(t * np.uint64(pow(b, size, PRIME))))) for t, b in zip(self.tables, self.bases)]
        return self.tables


_POWERS = [_Powers(b) for b in BASES]


class PrefixHashes:
    """Span hashes of one text, modulo a prime in two bases."""

    def __init__(self, text: str):
        points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64) + np.uint64(1)
        self.size, self.sums = len(points), []
        for powers in _POWERS:
            sums = np.zeros(self.size + 1, np.uint64)
            np.cumsum(_reduce(points * powers.upto(self.size + 1)[0][: self.size]), out=sums[1:])
            self.sums.append(_reduce(sums))

    def span(self, start: int, length: int) -> int:
        """The 62-bit hash of a span; equal for equal spans of any texts."""
        out = 0
        for sums, powers in zip(self.sums, _POWERS):
            value = (int(sums[start + length]) - int(sums[start])) * int(powers.upto(start + 1)[1][start]) % PRIME
            out = out << 31 | value
        return out

    def spans(self, width: int) -> np.ndarray:
        """The hash of every span of ``width`` code points, in the first base."""
        sums, count = self.sums[0], max(0, self.size - width + 1)
        return _reduce(_reduce(sums[width:] + np.uint64(PRIME) - sums[:count]) * _POWERS[0].upto(self.size + 1)[1][:count])

    def common_extension(self, start: int, other: PrefixHashes, other_start: int) -> int:
        """How many code points agree from the two positions on."""
        low, high = 0, min(self.size - start, other.size - other_start)
        while low < high:
            middle = (low + high + 1) // 2
            if self.span(start, middle) == other.span(other_start, middle):
                low = middle
            else:
                high = middle - 1
        return low

    def fingerprint(self) -> str:
        """Length, hash of the whole text, and the smallest span hashes, in hexadecimal."""
        values = mix(self.spans(min(WIDTH, self.size))) >> np.uint64(32) if self.size else np.zeros(0, np.uint64)
        # Few values lie below a bound at which eight times as many as needed are expected.
        least = np.unique(values[values < (8 * KEPT << 32) // max(1, len(values))])
        if len(least) < KEPT:
            least = np.unique(values)
        return f"{self.size:x}.{self.span(0, self.size):016x}." + "".join(f"{v:08x}" for v in least[:KEPT].tolist())


def likeness(one: str, two: str) -> float:
    """The estimated share of distinct spans that two fingerprinted texts have in common: 1 for equal texts, 0 for unrelated ones."""
    if one == two:
        return 1.0
    a, b = ({x[i : i + 8] for i in range(0, len(x), 8)} for x in (one.rpartition(".")[2], two.rpartition(".")[2]))
    least = sorted(a | b)[:KEPT]
    return sum(x in a and x in b for x in least) / len(least) if least else 0.0


def add_fingerprints(docs: DataFrame, columns: dict[str, str]) -> DataFrame:
    """``docs`` with a fingerprint column for each text column: ``columns`` maps the new names to the texts'.

    Whole texts count, null as empty. Equal texts have equal fingerprints, and
    different ones don't, but for chances of about one in 2**62. Existing
    columns with the new names are replaced.
    """
    python_workers_see_package(docs.sparkSession)
    kind = ", ".join(f"c{n} string" for n in range(len(columns)))

    @F.arrow_udf(kind)
    def take(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for texts in batches:
            known: dict[bytes, str] = {}  # copies in a batch are read once; only their digests are held
            columns: list[list[str]] = [[] for _ in texts]
            for row in zip(*texts):
                for out, value in zip(columns, row):
                    text = value.as_py() or ""
                    key = hashlib.blake2b(text.encode(), digest_size=16).digest()
                    if key not in known:
                        known[key] = PrefixHashes(text).fingerprint()
                    out.append(known[key])
            yield pa.StructArray.from_arrays([pa.array(c, pa.string()) for c in columns], [f"c{n}" for n in range(len(columns))])

    found = docs.withColumn("_found", take(*columns.values()))
    return found.withColumns({name: F.col(f"_found.c{n}") for n, name in enumerate(columns)}).drop("_found")


def likeness_of(one: str, two: str) -> Column:
    """:func:`likeness` of two fingerprint columns."""

    @F.pandas_udf("double")
    def compare(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([likeness(x, y) for x, y in zip(a, b)], dtype=float)

    return compare(one, two)
