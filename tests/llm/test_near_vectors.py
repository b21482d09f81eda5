"""Near-duplicate vectors against brute force, on small made-up vectors."""

from __future__ import annotations

import numpy as np

from ratewise.llm.near_vectors import near_vectors

SCHEMA = "vec_id long, embedding array<double>, n_links int"


def brute_force(rows, threshold=0.9):
    """``id: (links, component)`` by comparing every row with every other."""
    good = [i for i, (_, v) in enumerate(rows) if v and all(x is not None and np.isfinite(x) for x in v) and any(v)]
    width = max(len(rows[i][1]) for i in good)
    x = np.array([rows[i][1] + [0.0] * (width - len(rows[i][1])) for i in good])
    x /= np.abs(x).max(1, keepdims=True)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    alike = x @ x.T >= threshold
    ids = np.array([rows[i][0] for i in good])
    label, before = ids, None
    while before is None or (label != before).any():
        before, label = label, np.where(alike, label, label.max() + 1).min(1)
    out = [(rows[i][0], 0, rows[i][0]) for i in range(len(rows)) if i not in set(good)]
    return sorted(out + list(zip(ids.tolist(), (alike.sum(1) - 1).tolist(), label.tolist())))


def found(spark, rows):
    got = near_vectors(spark.createDataFrame([(*r, 0) for r in rows], SCHEMA).repartition(5)).collect()
    assert all(r["kept"] == (r["vec_id"] == r["component_id"]) for r in got)
    return sorted((r["vec_id"], r["n_links"], r["component_id"]) for r in got)


def test_equals_brute_force(spark):
    rng = np.random.default_rng(1)
    rows = [(i, rng.normal(size=32).tolist()) for i in range(600)]
    for i in range(600, 1000):  # copies with noise, so that cosines spread around the threshold; scaling changes nothing
        base = np.array(rows[int(rng.integers(0, 300))][1])
        rows.append((i, (rng.uniform(0.1, 9) * (base + rng.uniform(0, 0.6) * rng.normal(size=32))).tolist()))
    rows += [(1000 + i, rows[7][1]) for i in range(400)]  # exact copies
    rows += [(2000, None), (2001, []), (2002, [0.0] * 32), (2003, [float("nan")] * 32), (2004, [None, 1.0]), (2005, [float("inf")] * 2),
             (2006, rows[3][1][:31]), (2007, [1e300] * 32), (2008, [1e-300] * 32), rows[5], rows[5]]
    got, want = found(spark, rows), brute_force(rows)
    assert [g[0] for g in got] == [w[0] for w in want]
    missed = sum(abs(g[1] - w[1]) for g, w in zip(got, want))
    assert all(g[1] <= w[1] for g, w in zip(got, want))
    assert missed <= 0.002 * sum(w[1] for w in want)
    assert np.mean([g == w for g, w in zip(got, want)]) > 0.99


def test_a_large_family_is_compared_in_blocks(spark):
    rng = np.random.default_rng(2)
    centre = rng.normal(size=16)
    rows = [(i, (centre + 0.02 * (i % 9) * rng.normal(size=16)).tolist()) for i in range(2600)]
    assert found(spark, rows) == brute_force(rows)


def test_no_links_and_no_rows(spark):
    assert found(spark, [(1, [1.0]), (2, [-1.0]), (3, None)]) == [(1, 0, 1), (2, 0, 2), (3, 0, 3)]
    rows = near_vectors(spark.createDataFrame([(None, [1.0, 2.0], 0)] * 2, SCHEMA)).collect()
    assert [tuple(r) for r in rows] == [(None, 0, None, True)] * 2
    assert near_vectors(spark.createDataFrame([], SCHEMA)).collect() == []
