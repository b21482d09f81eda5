"""Declared schemas of the raw tables and readers for them.

Reading with a declared schema skips schema inference, keeps the types
stable whatever the files hold, and lets Spark prune every column a query
does not use straight at the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS: dict[str, str] = {
    "user_scores": "user_id BIGINT, username STRING, anime_id BIGINT, anime_title STRING, rating DOUBLE",
    "user_details": (
        "mal_id BIGINT, username STRING, gender STRING, birthday STRING, location STRING, "
        "joined STRING, days_watched DOUBLE, mean_score DOUBLE, watching DOUBLE, completed DOUBLE, "
        "on_hold DOUBLE, dropped DOUBLE, plan_to_watch DOUBLE, total_entries DOUBLE, "
        "rewatched DOUBLE, episodes_watched DOUBLE"
    ),
    "anime_catalog": (
        "anime_id BIGINT, name STRING, english_name STRING, other_name STRING, score STRING, "
        "genres STRING, synopsis STRING, type STRING, episodes STRING, aired STRING, "
        "premiered STRING, status STRING, producers STRING, licensors STRING, studios STRING, "
        "source STRING, duration STRING, age_rating STRING, rank STRING, popularity BIGINT, "
        "favorites BIGINT, scored_by STRING, members BIGINT, image_url STRING"
    ),
    "rating_records": "seq BIGINT, key STRING, value STRING, written_at TIMESTAMP",
    "newcomer_ratings": "user_id BIGINT, anime_id BIGINT, rating DOUBLE",
    "user_factors": "user_id BIGINT, features ARRAY<FLOAT>",
    "item_factors": "anime_id BIGINT, features ARRAY<FLOAT>",
    "embed_spec": "slot INT, feature STRING, kind STRING, token STRING, lo DOUBLE, hi DOUBLE",
}


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` from folder ``base`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))


class Tables:
    """Lazy access to the raw tables of one folder: ``Tables(spark, base).user_scores``."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.base, name)
        raise AttributeError(name)
