"""Recommendation lists that follow the rating write log as it is written."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ratewise.operators import recommend
from ratewise.operators.baselines import fold_in_users
from ratewise.plans.records import merge_ratings
from ratewise.streaming.ratings import BUCKETS, SNAPSHOT_EVERY, changed_ratings, ratings_table, start
from ratewise.streaming.tables import ChangeTable


def lists_table(path: str, every: int = SNAPSHOT_EVERY) -> ChangeTable:
    """Every active user's current list, as of the micro-batch that renewed it."""
    return ChangeTable(path, "user_id bigint, titles array<struct<rank:int,anime_id:bigint,prediction:double>>, as_of bigint", ("user_id",), "as_of", every)


def live_lists(stream: DataFrame, rated: DataFrame, item_factors: DataFrame, candidates: DataFrame, current_sink: str, lists_sink: str, checkpoint: str,
               n: int = 10, reg: float = 0.1, available_now: bool = True, processing_time: str | None = "10 seconds",
               every: int = SNAPSHOT_EVERY) -> StreamingQuery:
    """Refit the users who write ratings to all they have rated by now, and renew their lists of ``n`` unrated candidates.

    ``rated`` holds the ratings from before the log, one row for each user and
    title; it should be a stored table, as every micro-batch reads it. The
    title factors stay fixed, so a user's factors follow from their own
    ratings alone, and users who write nothing cost nothing.
    """
    spark = stream.sparkSession
    ratings, lists = ratings_table(current_sink, every, bucketed=True), lists_table(lists_sink, every)

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch = batch.withColumn("bucket", F.pmod(F.xxhash64("user_id"), F.lit(BUCKETS)).cast("int")).persist()
        ratings.add(batch, batch_id)
        users = ratings.changes(spark, batch_id).select("user_id").distinct()
        buckets = [r["bucket"] for r in batch.select("bucket").distinct().collect()]  # at most BUCKETS values
        writes = ratings.read(spark, F.col("bucket").isin(buckets)).drop("bucket")
        current = merge_ratings(rated.join(users, "user_id", "left_semi"), writes.join(users, "user_id", "left_semi")).persist()
        best = recommend.recommend_unseen(fold_in_users(current, item_factors, reg), candidates, current, n)
        renewed = best.groupBy("user_id").agg(F.array_sort(F.collect_list(F.struct("rank", "anime_id", "prediction"))).alias("titles"))
        # A user for whom nothing is left gets an empty list in place of the old one.
        renewed = users.join(renewed, "user_id", "left").withColumn("as_of", F.lit(batch_id).cast("long"))
        lists.add(renewed, batch_id)
        current.unpersist()
        batch.unpersist()

    writer = changed_ratings(stream).writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(apply)
    return start(writer, available_now, processing_time)


def read_lists(lists: ChangeTable, catalog: DataFrame) -> DataFrame:
    """``user_id, anime_id, name, prediction, rank``: the current lists, one row for each title."""
    rows = lists.read(catalog.sparkSession).select("user_id", F.inline("titles"))
    return recommend.with_details(rows, catalog, ("name",)).select("user_id", "anime_id", "name", "prediction", "rank")
