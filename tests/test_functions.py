"""Column expressions on hand-built edge cases, and feature rows on a hand-built newcomer."""

from __future__ import annotations

import datetime
import math

import pytest
from pyspark.sql import functions as F

from ratewise.functions import parse
from ratewise.operators import cleaning, features
from ratewise.plans.features import embed_users
from ratewise.sources import csv


def _one(spark, value, expr, typ="string"):
    return spark.createDataFrame([(value,)], f"c {typ}").select(expr(F.col("c")).alias("r")).first()["r"]


@pytest.mark.parametrize("text,want", [("2003-06-19T00:00:00+00:00", 1055980800), ("1998-06-19T00:00:00+07:00", 898214400),
                                       ("junk", None), ("12/31/2001", None), (None, None)])
def test_iso_day_epoch(spark, text, want):
    assert _one(spark, text, parse.iso_day_epoch) == want


@pytest.mark.parametrize("text,start,end", [
    ("Apr 3, 1998 to Apr 24, 1999", datetime.date(1998, 4, 3), datetime.date(1999, 4, 24)),
    ("Apr 3, 1998 to ?", datetime.date(1998, 4, 3), None),
    ("Oct 22, 1988", datetime.date(1988, 10, 22), None),
    ("2004", None, None),
    ("Not available", None, None),
])
def test_date_range(spark, text, start, end):
    assert _one(spark, text, lambda c: parse.date_range_part(c, 0)) == start
    assert _one(spark, text, lambda c: parse.date_range_part(c, 1)) == end


@pytest.mark.parametrize("text,want", [("spring 1998", 1998.0), ("winter 2025", 2025.75), ("fall 2001", 2001.5),
                                       ("UNKNOWN", None), ("1998", None)])
def test_season_year(spark, text, want):
    assert _one(spark, text, parse.season_year) == want


@pytest.mark.parametrize("text,want", [("24 min per ep", 1440), ("1 hr 31 min", 5460), ("2 hr", 7200),
                                       ("45 sec", 45), ("2 min 34 sec", 154), ("Unknown", None), (None, None)])
def test_duration_seconds(spark, text, want):
    assert _one(spark, text, parse.duration_seconds) == want


def test_split_tags(spark):
    assert _one(spark, "Action, Slice of Life", parse.split_tags) == ["Action", "Slice of Life"]
    assert _one(spark, "Drama,Adventure, ,Drama", parse.split_tags) == ["Drama", "Adventure"]
    assert _one(spark, None, parse.split_tags) is None


def test_repeated_pair_is_averaged(spark):
    rows = [(1, "a", 5, "t", 6.0), (1, "a", 5, "t", 9.0), (1, "a", 6, "u", None), (2, "b", None, "v", 7.0),
            (3, "c", 7, "w", float("nan"))]
    df = spark.createDataFrame(rows, "user_id bigint, username string, anime_id bigint, anime_title string, rating double")
    got = [tuple(r) for r in cleaning.clean_ratings(df).collect()]
    assert got == [(1, 5, 7.5)]


def test_csv_round_trip_keeps_awkward_text(spark, tmp_path):
    # Made-up text with a comma, a doubled quote, a blank line and non-ASCII letters.
    text = 'He said "stop", then left.\n\nÖkami ☆ returns'
    df = spark.createDataFrame([(1, text, 0.1 + 0.2), (2, "", None), (3, None, 1e-300)], "id bigint, s string, x double")
    csv.write_csv(df, str(tmp_path / "out"))
    back = csv.read_csv(spark, str(tmp_path / "out"), "id bigint, s string, x double")
    assert sorted(map(tuple, back.collect()), key=lambda r: r[0]) == sorted(map(tuple, df.collect()), key=lambda r: r[0])


def test_newcomer_features_match_hand_computed_values(spark):
    # A made-up newcomer: one 9 and ten 10s, a profile without a mean score.
    profile = spark.createDataFrame(
        [(8_000_000_001, "someone", "Male", "1998-06-19T00:00:00+07:00", None, "2019-01-01T00:00:00+07:00",
          20.3, None, 1.0, 11.0, 0.0, 0.0, 3.0, 15.0, 0.0, 333.0)],
        "mal_id bigint, username string, gender string, birthday string, location string, joined string, "
        "days_watched double, mean_score double, watching double, completed double, on_hold double, dropped double, "
        "plan_to_watch double, total_entries double, rewatched double, episodes_watched double",
    )
    history = spark.createDataFrame(
        [(8_000_000_001, 100 + i, 9.0 if i == 0 else 10.0) for i in range(11)], "user_id bigint, anime_id bigint, rating double"
    )
    spec = [
        features.SpecRow(0, "rating", "center", "profile", None, None),
        features.SpecRow(1, "gender", "onehot", "Female", None, None),
        features.SpecRow(2, "gender", "onehot", "Male", None, None),
        features.SpecRow(3, "gender", "onehot", "Non-Binary", None, None),
        features.SpecRow(4, "days_watched", "logminmax", None, 0.0, 5.022591664903154),
        features.SpecRow(5, "completed", "logminmax", None, 0.0, 4.121461353545985),
        features.SpecRow(6, "episodes_watched", "logminmax", None, 0.0, 7.528459358189078),
    ]
    rows = {r["anime_id"]: r for r in embed_users(history, profile, spec).collect()}
    assert math.isclose(rows[100]["rating"], -0.9090909090909083, abs_tol=1e-12)
    assert math.isclose(rows[101]["rating"], 0.09090909090909172, abs_tol=1e-12)
    r = rows[101]
    assert (r["gender_male"], r["gender_female"], r["gender_non_binary"]) == (1, 0, 0)
    assert math.isclose(r["days_watched"], 0.26448090787893097, rel_tol=1e-12)
    assert math.isclose(r["completed"], 0.2618443201266776, rel_tol=1e-12)
    assert math.isclose(r["episodes_watched"], 0.3352274810471495, rel_tol=1e-12)


def test_csv_keeps_white_space_at_the_ends(spark, tmp_path):
    texts = [" lead", "trail ", "\tboth\n", " "]
    csv.write_csv(spark.createDataFrame([(t,) for t in texts], "s string"), str(tmp_path / "out"))
    assert sorted(r["s"] for r in csv.read_csv(spark, str(tmp_path / "out")).collect()) == sorted(texts)


def test_keys_and_values_with_a_line_break_are_no_ratings(spark):
    from ratewise.functions.records import with_decoded

    rows = spark.createDataFrame([("12_34", "8"), ("12_34\n", "8"), ("12_34", "8\n")], "key string, value string")
    assert [r["valid"] for r in with_decoded(rows).collect()] == [True, False, False]


def test_tags_with_one_column_name_stay_apart():
    from ratewise.operators.features import SpecRow, column_names

    rows = [SpecRow(n, "genres", "onehot", t, None, None) for n, t in enumerate(["Sci-Fi", "Sci Fi", "Drama", "恋", "愛"])]
    assert column_names(rows) == ["genres_sci_fi_0", "genres_sci_fi_1", "genres_drama", "genres_3", "genres_4"]
