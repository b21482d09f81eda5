"""Stored and exported lists stay small, and are compared without moving their texts. All titles and lists are made up."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import functions as F

from ratewise.operators.recommend import titles_together
from ratewise.session import write_table
from ratewise.sources import csv

KEY = ["user_id", "anime_id"]


def _lists(spark):
    """20 of 1000 titles for each of 5000 users; a synopsis has about 2500 characters."""
    synopsis = F.concat_ws(" ", F.transform(F.sequence(F.lit(1), F.lit(40)), lambda i: F.sha2(F.concat_ws(":", "anime_id", i), 256)))
    catalog = spark.range(1000).withColumnRenamed("id", "anime_id").select(
        "anime_id", F.lit("name").alias("name"), F.lit("Drama").alias("genres"), synopsis.alias("synopsis"))
    recs = spark.range(5000).select(F.col("id").alias("user_id"), F.explode(F.sequence(F.lit(1), F.lit(20))).alias("rank"))
    recs = recs.withColumn("anime_id", F.pmod(F.col("user_id") * 7919 + F.col("rank") * 31, F.lit(1000)))
    return recs, catalog


def _size(folder: Path) -> int:
    return sum(f.stat().st_size for f in folder.rglob("*") if f.is_file())


def test_stored_lists_hold_a_text_about_once(spark, tmp_path):
    recs, catalog = _lists(spark)
    stored = write_table(titles_together(recs, catalog), str(tmp_path / "lists"))
    assert stored.count() == 100_000
    assert _size(tmp_path / "lists") < 3 * 1000 * 2600  # all texts once are 2.6 MB, once a list 260 MB
    csv.write_csv(stored, str(tmp_path / "csv"), compression="gzip")
    assert _size(tmp_path / "csv") < 10 * 1000 * 2600
    back = csv.read_csv(spark, str(tmp_path / "csv"), stored.schema)
    assert csv.differences(stored, back, KEY) == 0


def test_differences_counts_changed_missing_and_repeated_rows(spark):
    schema = "user_id long, anime_id long, name string, genres string, prediction double"
    rows = [(u, t, f"name {t}", None, u / 7) for u in range(300) for t in range(5)]
    expected = spark.createDataFrame(rows, schema)
    assert csv.differences(expected, spark.createDataFrame(rows[::-1], schema), KEY) == 0
    moved = (7, 0, None, "name 0", 1.0)  # the text stands in the next column
    assert csv.differences(expected, spark.createDataFrame([moved if r[:2] == (7, 0) else r for r in rows], schema), KEY) == 1
    assert csv.differences(expected, spark.createDataFrame(rows[1:], schema), KEY) == 2
    assert csv.differences(expected, spark.createDataFrame(rows + rows[:1], schema), KEY) == 1
