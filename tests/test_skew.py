"""Jobs stay exact when one user or one title holds a large share of the rows."""

from __future__ import annotations

import os
import shutil
import tempfile

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ratewise.plans import profile as P
from ratewise.plans import recommend as R
from tests.oracle import assert_same, sql_frame

SCORES = pa.schema([("user_id", pa.int64()), ("username", pa.string()), ("anime_id", pa.int64()),
                    ("anime_title", pa.string()), ("rating", pa.float64())])


@pytest.fixture(scope="module")
def skewed(sf0001):
    """Made-up ratings: user 5_000_000_001 holds a third of the rows and title 77 a quarter of the rest."""
    rng = np.random.default_rng(7)
    heavy = pd.DataFrame({"user_id": 5_000_000_001, "anime_id": rng.integers(1, 400, 3000)})
    light = pd.DataFrame({"user_id": rng.integers(1, 700, 6000), "anime_id": rng.integers(1, 400, 6000)})
    light.loc[light.index % 4 == 0, "anime_id"] = 77
    df = pd.concat([heavy, light], ignore_index=True)
    df["rating"] = rng.integers(1, 11, len(df)).astype(float)
    df.loc[df.index % 97 == 0, "rating"] = np.nan
    df.loc[df.index % 89 == 0, "rating"] = None
    df["username"] = "u" + df["user_id"].astype(str)
    df["anime_title"] = "t" + df["anime_id"].astype(str)
    df = pd.concat([df, df.iloc[:500]], ignore_index=True)
    folder = tempfile.mkdtemp(prefix="skewed-")
    pq.write_table(pa.Table.from_pandas(df[[f.name for f in SCORES]], schema=SCORES, preserve_index=False),
                   os.path.join(folder, "user_scores.parquet"))
    for name in ("anime_catalog", "user_factors", "item_factors"):
        shutil.copy(os.path.join(sf0001, f"{name}.parquet"), folder)
    return folder


CASES = [
    (P.clean_ratings, P.CLEAN_RATINGS_SQL, ["user_id", "anime_id"]),
    (P.user_favorites, P.USER_FAVORITES_SQL, ["user_id", "anime_id"]),
    (P.centered_ratings, P.CENTERED_RATINGS_SQL, ["user_id", "anime_id"]),
    (P.user_activity, P.USER_ACTIVITY_SQL, ["user_id"]),
    (P.title_activity, P.TITLE_ACTIVITY_SQL, ["anime_id"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_skewed_matches_sql(spark, skewed, job, sql, key):
    assert_same(job(spark, skewed).toPandas(), sql_frame(skewed, sql), key, tol=1e-9)


def test_heavy_rater_gets_only_unrated_titles(spark, sf0001, tmp_path):
    """A made-up user who rated all but three catalog titles gets exactly those three."""
    items = sql_frame(sf0001, "SELECT DISTINCT anime_id FROM item_factors WHERE anime_id IN (SELECT anime_id FROM anime_catalog)")
    user = int(sql_frame(sf0001, "SELECT min(user_id) AS u FROM user_factors")["u"][0])
    ids = sorted(items["anime_id"])
    rated = pd.DataFrame({"user_id": user, "anime_id": ids[3:], "rating": 7.0, "username": "x", "anime_title": "y"})
    folder = str(tmp_path)
    pq.write_table(pa.Table.from_pandas(rated[[f.name for f in SCORES]], schema=SCORES, preserve_index=False),
                   os.path.join(folder, "user_scores.parquet"))
    for name in ("anime_catalog", "user_factors", "item_factors"):
        shutil.copy(os.path.join(sf0001, f"{name}.parquet"), folder)
    got = R.unseen_lists(spark, folder, 20).toPandas()
    mine = got[got.user_id == user]
    assert sorted(mine.anime_id) == ids[:3]
    assert list(mine.sort_values("rank")["rank"]) == [1, 2, 3]
    others = got[got.user_id != user].groupby("user_id").size()
    assert (others == min(20, len(ids))).all()
