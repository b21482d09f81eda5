"""Streaming jobs over a folder of write-log files, each run to completion of what is available.

Each job reads the log folder as a stream, processes every file present
(``availableNow``), and returns its result table. Running the job again
with the same ``out`` folder resumes from its checkpoint: only files that
arrived since are read, and nothing is emitted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratewise.operators.recommend import candidate_titles
from ratewise.plans.common import catalog_rows, clean_ratings, tables
from ratewise.session import run_dir, write_table
from ratewise.streaming import ratings as S
from ratewise.streaming import recommendations as L


def _stream(spark: SparkSession, source: str, max_files_per_trigger: int | None) -> DataFrame:
    return S.record_stream(spark, source, max_files_per_trigger)


def ingest_rating_stream(spark: SparkSession, source: str, out: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Append decoded, deduplicated rating writes to the table ``out/table``."""
    q = S.ingest_ratings(_stream(spark, source, max_files_per_trigger), f"{out}/table", f"{out}/checkpoint")
    q.awaitTermination()
    return spark.read.parquet(f"{out}/table").select("seq", "user_id", "anime_id", "rating", "written_at")


def stream_new_pairs(spark: SparkSession, source: str, out: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Emit each (user, title) pair the first time it is written."""
    q = S.new_pairs(_stream(spark, source, max_files_per_trigger), f"{out}/table", f"{out}/checkpoint")
    q.awaitTermination()
    return spark.read.parquet(f"{out}/table").select("user_id", "anime_id", "rating")


def stream_latest_ratings(spark: SparkSession, source: str, out: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the current rating of every (user, title); the write with the largest seq wins."""
    q = S.latest_ratings(_stream(spark, source, max_files_per_trigger), f"{out}/table", f"{out}/checkpoint")
    q.awaitTermination()
    return S.read_latest(spark, f"{out}/table")


def stream_title_stats(spark: SparkSession, source: str, out: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Per-title number of users and mean current rating, kept up to date as ratings change."""
    q = S.title_stats(
        _stream(spark, source, max_files_per_trigger), f"{out}/current", f"{out}/stats", f"{out}/checkpoint"
    )
    q.awaitTermination()
    return S.read_title_stats(spark, f"{out}/stats")


def stream_batch_stats(spark: SparkSession, source: str, out: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """One row per micro-batch: its id, row counts, seq range and a preview of its first records."""
    q = S.batch_stats(_stream(spark, source, max_files_per_trigger), f"{out}/table", f"{out}/checkpoint")
    q.awaitTermination()
    return spark.read.parquet(f"{out}/table")


def stream_live_recommendations(spark: SparkSession, source: str, out: str, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Renew the 10 best unrated titles of every user who writes ratings, from all that they have rated by now.

    The ratings dump, title factors and catalog come from ``data_dir``.
    """
    items, catalog = tables(spark, data_dir).item_factors, catalog_rows(spark, data_dir)
    rated = write_table(clean_ratings(spark, data_dir), run_dir(spark, "live_recommendations"))
    L.live_lists(_stream(spark, source, max_files_per_trigger), rated, items, candidate_titles(items, catalog),
                 f"{out}/ratings", f"{out}/lists", f"{out}/checkpoint").awaitTermination()
    return L.read_lists(L.lists_table(f"{out}/lists"), catalog)
