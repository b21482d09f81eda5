"""Profiling and cleaning jobs against their reference SQL, on clean and on dirty tables."""

from __future__ import annotations

import pytest

from ratewise.plans import profile as P
from tests.oracle import assert_same, sql_frame

CASES = [
    (P.clean_ratings, P.CLEAN_RATINGS_SQL, ["user_id", "anime_id"]),
    (P.popular_titles, P.POPULAR_TITLES_SQL, ["anime_id"]),
    (P.clean_catalog, P.CLEAN_CATALOG_SQL, ["anime_id"]),
    (P.clean_user_profiles, P.CLEAN_USER_PROFILES_SQL, ["user_id"]),
    (P.ratings_summary, P.RATINGS_SUMMARY_SQL, None),
    (P.column_fill_rates, P.COLUMN_FILL_RATES_SQL, ["table_name", "column_name"]),
    (P.catalog_value_counts, P.CATALOG_VALUE_COUNTS_SQL, ["column_name", "value"]),
    (P.tag_counts, P.TAG_COUNTS_SQL, ["column_name", "tag"]),
    (P.tag_support_sweep, P.TAG_SUPPORT_SWEEP_SQL, ["column_name", "threshold"]),
    (P.rating_describe, P.RATING_DESCRIBE_SQL, ["column_name"]),
    (P.profile_quantiles, P.PROFILE_QUANTILES_SQL, ["column_name", "prob"]),
    (P.box_stats, P.BOX_STATS_SQL, ["column_name"]),
    (P.histograms, P.HISTOGRAMS_SQL, ["column_name", "bin"]),
    (P.density_estimates, P.DENSITY_ESTIMATES_SQL, ["x"]),
    (P.split_rating_density, P.SPLIT_RATING_DENSITY_SQL, ["split", "x"]),
    (P.unfinished_list_score, P.UNFINISHED_LIST_SCORE_SQL, ["user_id"]),
    (P.audit_table_links, P.AUDIT_TABLE_LINKS_SQL, ["issue", "id"]),
    (P.counter_correlations, P.COUNTER_CORRELATIONS_SQL, ["col_a", "col_b"]),
    (P.user_activity, P.USER_ACTIVITY_SQL, ["user_id"]),
    (P.title_activity, P.TITLE_ACTIVITY_SQL, ["anime_id"]),
    (P.rating_heatmap, P.RATING_HEATMAP_SQL, ["user_id", "anime_id"]),
    (P.user_favorites, P.USER_FAVORITES_SQL, ["user_id", "anime_id"]),
    (P.centered_ratings, P.CENTERED_RATINGS_SQL, ["user_id", "anime_id"]),
    (P.top_titles, P.TOP_TITLES_SQL, ["rank"]),
    (P.unknown_variants, P.UNKNOWN_VARIANTS_SQL, ["column_name", "value"]),
    (P.star_join_ratings, P.STAR_JOIN_RATINGS_SQL, ["user_id", "anime_id"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_job_matches_sql(spark, job, sql, key, folder, request):
    sf_dir = request.getfixturevalue("odd" if folder == "odd" else "sf001")
    actual = job(spark, sf_dir).toPandas()
    expected = sql_frame(sf_dir, sql)
    assert_same(actual, expected, key)


def test_approx_quantiles_within_rank_error(spark, odd):
    got = P.approx_rating_quantiles(spark, odd).toPandas()
    values = sql_frame(
        odd, "SELECT rating FROM user_scores WHERE rating IS NOT NULL AND NOT isnan(rating)"
    )["rating"].to_numpy()
    n = len(values)
    assert len(got) == 99
    for prob, v in zip(got["prob"], got["value"]):
        assert v in set(values)
        assert (values <= v).sum() >= prob * n - 0.01 * n
        assert (values >= v).sum() >= (1 - prob) * n - 0.01 * n
