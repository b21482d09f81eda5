"""Factor-model serving jobs against reference SQL, on clean and dirty tables."""

from __future__ import annotations

import pytest

from ratewise.plans import recommend as R
from tests.oracle import assert_same, sql_frame

CASES = [
    (R.unseen_top20_from_factors, R.UNSEEN_TOP20_FROM_FACTORS_SQL, ["user_id", "anime_id"]),
    (R.recommend_all_from_factors, R.RECOMMEND_ALL_FROM_FACTORS_SQL, ["user_id", "rank"]),
    (R.score_pairs_from_factors, R.SCORE_PAIRS_FROM_FACTORS_SQL, ["user_id", "anime_id"]),
    (R.factor_model_error, R.FACTOR_MODEL_ERROR_SQL, None),
    (R.cold_start_coverage, R.COLD_START_COVERAGE_SQL, ["side"]),
    (R.rmse_by_activity, R.RMSE_BY_ACTIVITY_SQL, ["activity"]),
    (R.refresh_lists_for_active_users, R.REFRESH_LISTS_FOR_ACTIVE_USERS_SQL, ["user_id", "anime_id"]),
    (R.audience_for_upcoming_titles, R.AUDIENCE_FOR_UPCOMING_TITLES_SQL, ["anime_id", "rank"]),
    (R.rank_rated_history, R.RANK_RATED_HISTORY_SQL, ["user_id", "anime_id"]),
    (R.similar_users, R.SIMILAR_USERS_SQL, ["user_id", "rank"]),
    (R.farthest_users, R.FARTHEST_USERS_SQL, ["user_id", "rank"]),
    (R.titles_near_and_far, R.TITLES_NEAR_AND_FAR_SQL, ["anime_id", "direction", "rank"]),
    (R.similar_titles, R.SIMILAR_TITLES_SQL, ["anime_id", "rank"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_job_matches_sql(spark, job, sql, key, folder, request):
    sf_dir = request.getfixturevalue("odd" if folder == "odd" else "sf0001")
    actual = job(spark, sf_dir).toPandas()
    expected = sql_frame(sf_dir, sql)
    assert_same(actual, expected, key, tol=1e-9)


def test_refresh_looks_up_only_active_users_ratings(spark, sf0001, monkeypatch):
    seen = []
    unseen = R.recommend.recommend_unseen
    monkeypatch.setattr(R.recommend, "recommend_unseen", lambda users, candidates, rated, n: seen.append(rated) or unseen(users, candidates, rated, n))
    R.refresh_lists_for_active_users(spark, sf0001)
    writes = R.records.decode(R.tables(spark, sf0001).rating_records, keep=())
    assert seen[0].count() > 0
    assert seen[0].join(writes, "user_id", "left_anti").count() == 0
