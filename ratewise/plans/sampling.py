"""Repeatable splits and samples of the clean ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.functions.randomness import unit_draw, unit_draw_sql
from ratewise.operators import ranking
from ratewise.operators.models import sample_pairs, split_labels
from ratewise.plans.common import clean_ratings

SPLIT_WEIGHTS = {"train": 0.70, "validation": 0.05, "test": 0.25}


def train_test_split(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Label every clean rating train, validation or test with weights 70/5/25."""
    return split_labels(clean_ratings(spark, data_dir), SPLIT_WEIGHTS, seed)


def sample_ratings(spark: SparkSession, data_dir: str, seed: int = 42, fraction: float = 0.25) -> DataFrame:
    """A repeatable random quarter of the clean ratings, each pair kept independently."""
    return sample_pairs(clean_ratings(spark, data_dir), fraction, seed)


def pick_light_users(spark: SparkSession, data_dir: str, seed: int = 42, n: int = 10,
                     max_ratings: int = 500) -> DataFrame:
    """Ten random users among those with fewer than 500 clean ratings."""
    act = ranking.activity(clean_ratings(spark, data_dir), "user_id")
    light = act.filter((F.col("n_ratings") >= 1) & (F.col("n_ratings") < F.lit(max_ratings)))
    draw = unit_draw(f"pick:{seed}", "user_id")
    return light.orderBy(draw, F.col("user_id")).limit(n).select("user_id", "n_ratings")


def split_report(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Rows, distinct users and titles, and mean rating of each split."""
    labelled = train_test_split(spark, data_dir, seed)
    return labelled.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("user_id").alias("users"),
        F.count_distinct("anime_id").alias("titles"),
        F.avg("rating").alias("mean_rating"),
    )


# Reference SQL (DuckDB): the same hash draw, so the same labels.

_CLEAN = """clean AS (
  SELECT user_id, anime_id, avg(rating) AS rating FROM user_scores
  WHERE user_id IS NOT NULL AND anime_id IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating)
  GROUP BY user_id, anime_id)"""

_SPLIT_DRAW = unit_draw_sql("split:42", "user_id", "anime_id")

TRAIN_TEST_SPLIT_SQL = f"""WITH {_CLEAN}
SELECT user_id, anime_id, rating,
       CASE WHEN {_SPLIT_DRAW} < 0.7 THEN 'train' WHEN {_SPLIT_DRAW} < 0.75 THEN 'validation' ELSE 'test' END AS split
FROM clean"""

SAMPLE_RATINGS_SQL = f"""WITH {_CLEAN}
SELECT * FROM clean WHERE {unit_draw_sql("sample:42", "user_id", "anime_id")} < 0.25"""

SPLIT_REPORT_SQL = f"""WITH s AS ({TRAIN_TEST_SPLIT_SQL})
SELECT split, count(*) AS rows, count(DISTINCT user_id) AS users, count(DISTINCT anime_id) AS titles,
       avg(rating) AS mean_rating FROM s GROUP BY split"""

PICK_LIGHT_USERS_SQL = f"""WITH {_CLEAN},
a AS (SELECT user_id, count(*) AS n_ratings FROM clean GROUP BY user_id HAVING count(*) BETWEEN 1 AND 499)
SELECT user_id, n_ratings FROM a ORDER BY {unit_draw_sql("pick:42", "user_id")}, user_id LIMIT 10"""
