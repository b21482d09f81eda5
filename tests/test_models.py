"""Models and scoring operators: brute-force checks and the laws their results must obey."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from ratewise.operators.indexing import dense_index
from ratewise.operators.topk import top_matches
from ratewise.plans import recommend as R
from tests.oracle import sql_frame


def _vectors(rows, col="features"):
    return np.array([np.asarray(r, dtype=np.float64) for r in rows[col]])


def test_top_matches_chunked_equals_single_pass(spark, sf0001):
    users = spark.read.parquet(f"{sf0001}/user_factors.parquet")
    items = spark.read.parquet(f"{sf0001}/item_factors.parquet")
    one = top_matches(users, items, query_id="user_id", cand_id="anime_id", k=7)
    many = top_matches(users, items, query_id="user_id", cand_id="anime_id", k=7, max_chunk_bytes=8 * 12 * 5)
    a = sorted(map(tuple, one.collect()))
    b = sorted(map(tuple, many.collect()))
    assert a == b and len(a) == users.count() * 7


def test_top_matches_against_brute_force(spark, sf0001):
    u = sql_frame(sf0001, "SELECT user_id, features FROM user_factors ORDER BY user_id")
    v = sql_frame(sf0001, "SELECT anime_id, features FROM item_factors ORDER BY anime_id")
    got = top_matches(
        spark.read.parquet(f"{sf0001}/user_factors.parquet"), spark.read.parquet(f"{sf0001}/item_factors.parquet"),
        query_id="user_id", cand_id="anime_id", k=5, measure="cosine",
    ).toPandas()
    uu, vv = _vectors(u), _vectors(v)
    cos = (uu @ vv.T) / np.linalg.norm(uu, axis=1)[:, None] / np.linalg.norm(vv, axis=1)[None, :]
    for i, uid in enumerate(u["user_id"]):
        want = v["anime_id"].to_numpy()[np.lexsort((v["anime_id"].to_numpy(), -cos[i]))[:5]]
        have = got[got.user_id == uid].sort_values("rank")["anime_id"].to_numpy()
        assert list(have) == list(want)


def test_dense_index_is_dense_and_ordered(spark):
    df = spark.range(0, 5000, 7).select((F.col("id") * 3 % 1000).alias("x"), F.col("id").alias("y")).repartition(5)
    got = dense_index(df, ["x", "y"], "i").toPandas().sort_values("i")
    assert list(got["i"]) == list(range(len(got)))
    assert list(zip(got.x, got.y)) == sorted(zip(got.x, got.y))


def test_trained_lists_hold_the_best_unrated_titles(spark, odd, tmp_path, monkeypatch):
    monkeypatch.setattr(R, "run_dir", lambda *_: str(tmp_path / "run"))
    got = {(r["user_id"], r["anime_id"]): (r["rank"], r["prediction"]) for r in R.recommend_unseen_top20(spark, odd).collect()}
    tables = {n: spark.read.parquet(str(tmp_path / "run" / n)).toPandas() for n in ("split", "user_factors", "item_factors")}
    catalog = set(sql_frame(odd, "SELECT DISTINCT anime_id FROM anime_catalog")["anime_id"])
    items = tables["item_factors"][tables["item_factors"]["anime_id"].isin(catalog)].sort_values("anime_id")
    rated, vectors = tables["split"].groupby("user_id")["anime_id"].agg(set), np.stack(items["features"]).astype(float)
    want = {}
    for user, own in tables["user_factors"].itertuples(index=False):
        scores = sorted((-p, i) for p, i in zip(vectors @ np.array(own, float), items["anime_id"]) if i not in rated[user])
        want |= {(user, i): (n, -p) for n, (p, i) in enumerate(scores[:20], 1)}
    assert got.keys() == want.keys() and len(want) > 0
    assert all(got[k][0] == want[k][0] and got[k][1] == pytest.approx(want[k][1]) for k in want)


def test_audience_chunked_equals_single_pass(spark, sf0001):
    from ratewise.operators.topk import top_rows_per_candidate

    users = spark.read.parquet(f"{sf0001}/user_factors.parquet")
    items = spark.read.parquet(f"{sf0001}/item_factors.parquet")
    one = top_rows_per_candidate(users, items, row_id="user_id", cand_id="anime_id", k=4)
    many = top_rows_per_candidate(users, items, row_id="user_id", cand_id="anime_id", k=4, max_chunk_bytes=8 * 12 * 7)
    assert sorted(map(tuple, one.collect())) == sorted(map(tuple, many.collect()))
    assert one.count() == items.count() * 4


def test_min_best_chunked_equals_single_pass(spark, sf0001):
    users = spark.read.parquet(f"{sf0001}/user_factors.parquet")
    kw = dict(query_id="user_id", cand_id="user_id", out_id="other", k=5, measure="cosine", exclude_self=True,
              min_best=0.999)
    one = sorted(map(tuple, top_matches(users, users, **kw).collect()))
    many = sorted(map(tuple, top_matches(users, users, max_chunk_bytes=8 * 12 * 40, **kw).collect()))
    assert one == many
    assert 0 < len({r[0] for r in one}) < users.count()
