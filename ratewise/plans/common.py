"""Shared steps of the jobs: the clean inputs most jobs start from."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from ratewise.operators import cleaning
from ratewise.session import run_dir, write_table
from ratewise.sources.tables import Tables

log = logging.getLogger("ratewise")


def tables(spark: SparkSession, data_dir: str) -> Tables:
    return Tables(spark, data_dir)


def clean_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_ratings(tables(spark, data_dir).user_scores)


def catalog_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog rows as stored, each title once."""
    return cleaning.dedupe_by_key(tables(spark, data_dir).anime_catalog, "anime_id")


def store(spark: SparkSession, df: DataFrame, job: str, out_dir: str | None = None,
          partition_by: list[str] | None = None) -> DataFrame:
    """Write a job's result as a Parquet table in a fresh folder and return the stored table."""
    path = out_dir or run_dir(spark, job)
    result = write_table(df, path, partition_by)
    log.info("%s: wrote %s", job, path)
    return result
