"""The search among factor vectors compares few pairs and loses none of the best."""

from __future__ import annotations

import numpy as np
import pytest

from ratewise.operators.topk import best_matches, near_groups


def _factors(n: int, seed: int) -> np.ndarray:
    """Made-up factors: positive, of different lengths, around a few tastes."""
    rng = np.random.default_rng(seed)
    tastes = np.random.default_rng(3).random((6, 10)) + 0.2
    return tastes[rng.integers(0, 6, n)] * rng.lognormal(0, 0.5, (n, 1)) * rng.uniform(0.8, 1.2, (n, 10))


def _found(queries, depth, titles, measure, k=5):
    """Each query's best by group, and the share of pairs that was compared."""
    norms, best, pairs = np.linalg.norm(titles, axis=1), {}, 0
    for rows, cols in near_groups(queries, depth, titles, norms, measure):
        pairs += len(rows) * len(cols)
        for own, places, _, rank in best_matches(rows, queries[rows], cols, titles[cols], norms[cols], k, measure):
            best |= {(int(rows[r]), int(n)): int(cols[c]) for r, c, n in zip(own, places, rank)}
    return best, pairs / len(queries) / len(titles)


@pytest.mark.parametrize("measure", ["dot", "cosine"])
@pytest.mark.parametrize("sign", [1, -1])
def test_groups_keep_the_best_of_every_query(measure, sign):
    queries, titles = sign * _factors(3000, 1), _factors(2000, 2)
    queries[5], titles[7], titles[1000:1010] = 0, 0, titles[3]  # no direction, no length, and ties
    best, _ = _found(queries, np.full(3000, 5), titles, measure)
    norms = np.linalg.norm(titles, axis=1)
    whole = best_matches(np.arange(3000), queries, np.arange(2000), titles, norms, 5, measure)
    assert best == {(int(r), int(n)): int(c) for rows, cols, _, rank in whole for r, c, n in zip(rows, cols, rank)}


def test_share_of_compared_pairs_falls_as_titles_grow():
    queries = _factors(20_000, 1)
    few, many = (_found(queries, np.full(20_000, 25), _factors(n, 2), "dot")[1] for n in (2000, 20_000))
    assert few < 0.3 and many < few / 2
