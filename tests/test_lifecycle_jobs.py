"""Backtest, retraining and promotion: reference SQL, brute force on made-up ratings, and the laws of a promotion."""

from __future__ import annotations

import random

import pytest

from ratewise.operators.backtest import list_hits, popular_unseen
from ratewise.plans import lifecycle as L
from tests.oracle import assert_same, sql_frame


@pytest.mark.parametrize("folder", ["odd", "sf0001"])
def test_backtest_matches_sql(spark, folder, request):
    sf_dir = request.getfixturevalue(folder)
    got = L.backtest_recommendations(spark, sf_dir).toPandas()
    assert_same(got, sql_frame(sf_dir, L.BACKTEST_RECOMMENDATIONS_SQL), ["method", "k"], tol=1e-9)
    hits = got.sort_values(["method", "k"]).groupby("method")["hits"]
    assert all(h.is_monotonic_increasing for _, h in hits)


def test_popular_lists_equal_brute_force(spark):
    rng = random.Random(5)
    rated = {(u, min(int(rng.expovariate(0.1)), 49)) for u in range(30) for _ in range(rng.choice([0, 5, 200]))}
    rated |= {(99, t) for t in range(50)}  # has rated every title
    titles = [t for t in range(5, 60)]
    count = {t: sum(i == t for _, i in rated) for t in titles}
    order = sorted(titles, key=lambda t: (-count[t], t))
    want = {(u, t, r) for u in [*range(30), 99, 100] for r, t in enumerate([t for t in order if (u, t) not in rated][:7], 1)}
    frame = lambda rows, schema: spark.createDataFrame(rows, schema).repartition(3)
    users, pairs = frame([(u,) for u in [*range(30), 99, 100]], "user_id long"), frame(sorted(rated), "user_id long, anime_id long")
    got = popular_unseen(users, frame([(t,) for t in titles], "anime_id long"), pairs, 7).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want)
    assert popular_unseen(users, frame(titles[:0], "anime_id long"), pairs, 7).collect() == []


def test_hits_without_lists_or_later_ratings(spark):
    lists = spark.createDataFrame([("a", 1, 10, 1), ("a", 1, 11, 2)], "method string, user_id long, anime_id long, rank int")
    later = spark.createDataFrame([(1, 11, 8.0), (1, 12, 2.0)], "user_id long, anime_id long, rating double")
    got = {(r["method"], r["k"]): tuple(r)[2:] for r in list_hits(lists, later, ("a", "b"), (1, 5)).collect()}
    assert got == {("a", 1): (1, 0, 0.0, 0.0, None), ("a", 5): (1, 1, 0.5, 0.5, 8.0), ("b", 1): (1, 0, None, 0.0, None), ("b", 5): (1, 0, None, 0.0, None)}
    assert {tuple(r)[2:] for r in list_hits(lists.limit(0), later.limit(0), ("a",), (1,)).collect()} == {(0, 0, None, None, None)}


def test_retrained_model_is_promoted_only_if_better(spark, odd, tmp_path, monkeypatch):
    monkeypatch.setattr(L, "run_dir", lambda *_: str(tmp_path / "run"))
    got = {r["model"]: r for r in L.retrain_and_promote(spark, odd).collect()}
    want = sql_frame(odd, L.SAVED_MODEL_ON_NEW_RATINGS_SQL).iloc[0]
    assert got["saved"]["n"] == got["retrained"]["n"] == want["n"] > 0
    assert got["saved"]["rmse"] == pytest.approx(want["rmse"])
    assert [m for m, r in got.items() if r["promoted"]] == [min(got, key=lambda m: got[m]["rmse"])]
    ratings, lists = (spark.read.parquet(str(tmp_path / "run" / p)) for p in ("ratings", "lists"))
    assert lists.count() > 0 and lists.join(ratings, ["user_id", "anime_id"], "left_semi").isEmpty()
    assert lists.groupBy("user_id").count().where("count > 20").isEmpty()


def test_ties_and_missing_errors_keep_the_saved_model():
    assert [L.better_model(*e) for e in ((1.0, 1.0), (None, None), (1.0, 0.9), (0.9, 1.0))] == ["saved", "saved", "retrained", "saved"]
