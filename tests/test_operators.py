"""Small operators: names, casts, fills, blends, vector checks, spec storage, seeded order."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from ratewise.operators import cleaning, features


def test_sanitize_columns(spark):
    df = spark.createDataFrame([(1, 2, 3)], ["Tag_A & B", "Tag_J.C. Co-op", "Plan to Watch"])
    assert cleaning.sanitize_columns(df).columns == ["Tag_A__B", "Tag_JC_Co-op", "Plan_to_Watch"]
    with pytest.raises(ValueError):
        cleaning.sanitize_columns(spark.createDataFrame([(1, 2)], ["a b", "A_b"]))


def test_cast_columns(spark):
    df = spark.createDataFrame([("12.0", "7.85"), ("UNKNOWN", "x")], "e string, s string")
    got = cleaning.cast_columns(df, {"e": "int", "s": "double"}).collect()
    assert [(r.e, r.s) for r in got] == [(12, 7.85), (None, None)]


def test_fill_and_blend(spark):
    df = spark.createDataFrame([(1.0, 2.0, 4.0), (None, 2.0, 4.0)], "on_hold double, plan double, dropped double")
    blend = cleaning.weighted_blend({"on_hold": 0.25, "plan": 0.25, "dropped": 0.5})
    assert [r[0] for r in df.select(blend).collect()] == [2.75, None]
    assert cleaning.fill_constants(df, {"on_hold": 0.0}).first().on_hold == 1.0


def test_spec_round_trip(spark, tmp_path):
    rows = [features.SpecRow(0, "rating", "center", "profile", None, None),
            features.SpecRow(1, "birthday", "minmax", None, -1.5, 2.5)]
    spec = features.spec_frame(spark, rows)
    features.save_spec(spec, str(tmp_path / "spec"))
    assert features.read_spec(features.load_spec(spark, str(tmp_path / "spec"))) == rows


def test_order_statistics_equal_the_aggregates(spark, odd):
    from ratewise.operators import profiling

    prof = cleaning.profiles(spark.read.parquet(f"{odd}/user_details.parquet")).withColumn("none", F.lit(None).cast("double"))
    cols = ["days_watched", "mean_score", "completed", "none"]
    probs = [0.0, 0.1, 0.25, 0.5, 0.75, 0.9, 1.0]
    got = profiling.quantile_values(prof, cols, probs)
    rows = {r["column_name"]: r for r in profiling.describe(prof, cols).collect()}
    for c in cols:
        x = F.when(~F.isnan(c), F.col(c))
        want = prof.agg(F.percentile(x, probs).alias("q"), F.median(x).alias("median"), F.mode(x, deterministic=True).alias("mode")).first()
        assert got[c] == (pytest.approx(want["q"], rel=1e-12, abs=1e-12) if want["q"] else [None] * len(probs))
        assert rows[c]["median"] == (pytest.approx(want["median"], rel=1e-12) if want["q"] else None)
        assert rows[c]["mode"] == want["mode"]


def test_drop_missing(spark):
    df = spark.createDataFrame(
        [(1, 2.0, "a"), (None, 2.0, "b"), (3, float("nan"), "c"), (4, 1.0, "  "), (5, 1.0, "UNKNOWN"), (6, 0.0, "ok")],
        "i long, x double, s string",
    )
    assert [r.i for r in cleaning.drop_missing(df, ["i", "x", "s"]).collect()] == [1, 6]


def test_inferred_csv_types(spark, tmp_path):
    from ratewise.sources import csv

    df = spark.createDataFrame([(1, 2.5, "x")], "a int, b double, c string")
    csv.write_csv(df, str(tmp_path / "t"))
    back = csv.read_csv_inferred(spark, str(tmp_path / "t"))
    assert dict(back.dtypes) == {"a": "int", "b": "double", "c": "string"}
