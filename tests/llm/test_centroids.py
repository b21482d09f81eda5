"""k-means by lookup tables against a version in plain Python integers, on small made-up vectors."""

from __future__ import annotations

import hashlib
import math
import random

from ratewise.llm import centroids


def expected(rows, k, rounds, dims, scale=1024):
    kept = [(i, [math.floor(scale * x) for x in v]) for i, v in rows
            if v is not None and len(v) == dims and all(x is not None and math.isfinite(x) for x in v)]
    by_hash = sorted(kept, key=lambda r: (r[0] is None, hashlib.sha256(f"3:{r[0]}".encode()).hexdigest(), r[1]))
    centres = [v for _, v in by_hash[:k]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centres))

    for _ in range(rounds):
        members = {}
        for _, v in kept:
            members.setdefault(nearest(v)[1], []).append(v)
        centres = [[sum(x) // len(members[n]) for x in zip(*members[n])] if n in members else c for n, c in enumerate(centres)]
    found = [(i, *nearest(v)[::-1]) for i, v in kept]
    inertia = {n: sum(d for _, m, d in found if m == n) for n in range(len(centres))}
    names = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centres]
    return sorted(((i, n, d, inertia[n], sum(inertia.values()), names[n]) for i, n, d in found), key=repr)


def test_equals_plain_python(spark, monkeypatch):
    monkeypatch.setattr(centroids, "BLOCK", 40)  # several blocks a partition
    rng = random.Random(4)
    rows = [(i, [round(rng.gauss(i % 4, 0.4), 2) for _ in range(5)]) for i in range(300)]
    rows += [(1000 + i, [0.5, 0.25, -0.5, 0.0, 1e-9]) for i in range(150)]  # one vector holds a third of the rows
    rows += [rows[3], (2000, None), (2001, []), (2002, [1.0] * 4), (2003, [1.0, None, 0.0, 0.0, 0.0]), (2004, [float("nan")] * 5),
             (2005, [float("-inf")] * 5), (None, [1.0] * 5), (2006, [100.0] * 5)]
    vectors = spark.createDataFrame([(*r, -1) for r in rows], "vec_id long, embedding array<double>, cluster int").repartition(3)
    for k, rounds in ((8, 10), (3, 0)):
        got = centroids.cluster(vectors, k=k, rounds=rounds, dims=5).collect()
        assert sorted(map(tuple, got), key=repr) == expected(rows, k, rounds, 5)


def test_few_equal_huge_and_no_vectors(spark):
    schema = "vec_id long, embedding array<float>"
    same = spark.createDataFrame([(i, [1.0, 2.0]) for i in range(3)], schema)
    assert {(r["cluster"], r["distance"]) for r in centroids.cluster(same, dims=2).collect()} == {(0, 0)}
    huge = spark.createDataFrame([(1, [3e38, 0.0]), (2, [-3e38, 0.0])], schema)
    assert [r["distance"] for r in centroids.cluster(huge, k=1, rounds=0, dims=2).orderBy("distance").collect()] == [0, (2 * centroids.LARGEST) ** 2]
    assert centroids.cluster(same.limit(0), dims=2).collect() == []
