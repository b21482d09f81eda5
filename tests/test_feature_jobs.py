"""Feature-spec jobs against reference SQL and golden values."""

from __future__ import annotations

import math

import pytest

from ratewise.plans import features as FJ
from tests.oracle import assert_same, sql_frame

CASES = [
    (FJ.user_feature_rows, FJ.USER_FEATURE_ROWS_SQL, ["user_id", "slot"]),
    (FJ.packed_user_vectors, FJ.PACKED_USER_VECTORS_SQL, ["user_id"]),
    (FJ.embed_new_users, FJ.EMBED_NEW_USERS_SQL, ["user_id", "anime_id"]),
    (FJ.training_examples, FJ.TRAINING_EXAMPLES_SQL, ["user_id", "anime_id"]),
    (FJ.neural_training_vectors, FJ.NEURAL_TRAINING_VECTORS_SQL, ["user_id", "anime_id"]),
    (FJ.shuffled_training_batches, FJ.SHUFFLED_TRAINING_BATCHES_SQL, ["position"]),
    (FJ.fit_user_feature_spec, FJ.FIT_USER_FEATURE_SPEC_SQL, ["slot"]),
    (FJ.fit_item_feature_spec, FJ.FIT_ITEM_FEATURE_SPEC_SQL, ["slot"]),
    (FJ.item_feature_rows, FJ.ITEM_FEATURE_ROWS_SQL, ["anime_id", "slot"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_job_matches_sql(spark, job, sql, key, folder, request):
    sf_dir = request.getfixturevalue("odd" if folder == "odd" else "sf001")
    assert_same(job(spark, sf_dir).toPandas(), sql_frame(sf_dir, sql), key, tol=1e-9)


def test_training_users_get_their_training_rows_when_served(spark, odd, tmp_path):
    specs = str(tmp_path / "specs")
    FJ.fit_wide_specs(spark, odd, specs, min_support=2)
    ratings = FJ.clean_ratings(spark, odd)
    trained = FJ.wide_training_table(spark, odd, min_support=2)
    served = FJ.wide_rows(spark, odd, ratings, specs, "left")
    assert served.columns == trained.columns and len(set(trained.columns)) == len(trained.columns)
    assert trained.count() > 0 and trained.exceptAll(served).count() == 0
    assert served.count() == ratings.count()


def test_newcomer_wide_rows(spark, odd):
    got = FJ.newcomer_wide_rows(spark, odd).toPandas()
    want = sql_frame(odd, """WITH h AS (SELECT user_id, anime_id, avg(rating) AS rating FROM newcomer_ratings
      WHERE rating IS NOT NULL AND NOT isnan(rating) GROUP BY 1, 2), p AS (SELECT DISTINCT mal_id, mean_score FROM user_details)
    SELECT h.user_id, h.anime_id, p.mal_id IS NOT NULL AS known,
           h.rating - CASE WHEN mean_score > 0 AND NOT isnan(mean_score) THEN mean_score ELSE avg(h.rating) OVER (PARTITION BY h.user_id) END AS rating
    FROM h LEFT JOIN p ON p.mal_id = h.user_id""")
    both = got.merge(want, on=["user_id", "anime_id"])
    assert len(both) == len(got) == len(want) and got["features"].map(len).nunique() == 1
    assert both["rating_x"].to_numpy() == pytest.approx(both["rating_y"].to_numpy())
    assert [f[0] is not None for f in both["features"]] == both["known"].tolist()
