"""Write-log, export and sampling jobs against reference SQL and their laws."""

from __future__ import annotations

import math

import pandas as pd
import pytest

from ratewise.plans import records as K
from ratewise.plans import sampling as S
from tests.oracle import assert_same, sql_frame

CASES = [
    (K.decode_rating_records, K.DECODE_RATING_RECORDS_SQL, ["seq"]),
    (K.upsert_ratings, K.UPSERT_RATINGS_SQL, ["user_id", "anime_id"]),
    (K.new_record_keys, K.NEW_RECORD_KEYS_SQL, ["key"]),
    (K.invalid_factor_vectors, K.INVALID_FACTOR_VECTORS_SQL, ["side", "id"]),
    (K.assign_new_user_ids, K.ASSIGN_NEW_USER_IDS_SQL, ["user_id"]),
    (S.train_test_split, S.TRAIN_TEST_SPLIT_SQL, ["user_id", "anime_id"]),
    (S.sample_ratings, S.SAMPLE_RATINGS_SQL, ["user_id", "anime_id"]),
    (S.split_report, S.SPLIT_REPORT_SQL, ["split"]),
    (S.pick_light_users, S.PICK_LIGHT_USERS_SQL, ["user_id"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_job_matches_sql(spark, job, sql, key, folder, request):
    sf_dir = request.getfixturevalue("odd" if folder == "odd" else "sf001")
    assert_same(job(spark, sf_dir).toPandas(), sql_frame(sf_dir, sql), key, tol=1e-9)


def test_decode_examples(spark):
    from ratewise.functions.records import decode

    # Made-up write-log rows covering valid and malformed keys and values.
    rows = [
        (1, "12_34", "8"), (2, "anime:5", "{}"), (3, "1_2_3", "7"), (4, "a_1", "7"),
        (5, "1_2", "x"), (6, " 1_2", "7"), (7, "5_6", " 8.5 "), (8, "5_7", "-1"),
        (9, "5_8", ""), (10, "99999999999999999999_1", "3"), (11, "5_9", "n/a"), (12, "5_10", "11"),
    ]
    df = spark.createDataFrame(rows, "seq bigint, key string, value string")
    got = {r["seq"]: (r["user_id"], r["anime_id"], r["rating"]) for r in decode(df).collect()}
    assert got == {1: (12, 34, 8.0), 7: (5, 6, 8.5), 8: (5, 7, -1.0), 12: (5, 10, 11.0)}


def test_split_shares_within_bounds(spark, sf001):
    labelled = S.train_test_split(spark, sf001).toPandas()
    n = len(labelled)
    for name, w in S.SPLIT_WEIGHTS.items():
        share = (labelled["split"] == name).mean()
        assert abs(share - w) <= 4 * math.sqrt(w * (1 - w) / n)


def test_split_ignores_partitioning(spark, sf001):
    a = S.train_test_split(spark, sf001)
    b = a.repartition(3, "rating")
    left = sorted(map(tuple, a.select("user_id", "anime_id", "split").collect()))
    right = sorted(map(tuple, b.select("user_id", "anime_id", "split").collect()))
    assert left == right


def test_entity_records_round_trip(spark, odd):
    got = K.export_entity_records(spark, odd).toPandas()
    titles = sql_frame(odd, "SELECT DISTINCT * FROM anime_catalog")
    users = sql_frame(odd, "SELECT DISTINCT * FROM user_details")
    assert len(got) == len(titles) + len(users)
    by_key = {k: dict(v) for k, v in zip(got["key"], got["fields"])}
    for _, row in titles.iterrows():
        fields = by_key[f"anime:{row['anime_id']}"]
        for col, val in row.items():
            if col == "anime_id":
                continue
            if val is None or pd.isna(val):
                assert col not in fields
            elif isinstance(val, str):
                assert fields[col] == val
            else:
                assert float(fields[col]) == float(val)
    for _, row in users.iterrows():
        fields = by_key[f"user:{row['mal_id']}"]
        for col in ("days_watched", "mean_score", "username"):
            val = row[col]
            if val is None or pd.isna(val):
                assert col not in fields
            elif isinstance(val, str):
                assert fields[col] == val
            else:
                assert float(fields[col]) == float(val)
