"""Structured Streaming over the key-value write log of rating updates.

The log arrives as Parquet files in a folder (``seq, key, value,
written_at``). Records are decoded with the same expressions as the batch
jobs (``ratewise.functions.records``). Every query keeps its progress in a
checkpoint folder, so stopping and restarting it resumes where it left
off, without loss or duplicates.

The log has no event time that orders writes (``seq`` does), so there are
no watermarks: state is kept per key for as long as the query lives. On a
cluster, run these with the RocksDB state store provider
(``spark.sql.streaming.stateStore.providerClass``) so state lives off-heap
and is checkpointed incrementally.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState

from ratewise.functions import records
from ratewise.session import python_workers_see_package
from ratewise.sources.tables import SCHEMAS
from ratewise.streaming.tables import ChangeTable, write_once


def record_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The write log under ``source`` (a folder or file pattern) as a stream, with the declared schema."""
    reader = spark.readStream.schema(SCHEMAS["rating_records"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def decoded_stream(stream: DataFrame) -> DataFrame:
    """Valid rating writes: ``seq, user_id, anime_id, rating, written_at``."""
    return records.decode(stream, keep=("seq", "written_at")).select(
        "seq", "user_id", "anime_id", "rating", "written_at"
    )


def start(writer, available_now: bool, processing_time: str | None) -> StreamingQuery:
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


#: Records whose sequence numbers share one row of state.
RANGE = 1 << 16


def unseen(seq: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which places of ``seq`` hold a number for the first time, and the intervals of seen numbers with them added.

    Intervals are sorted and include their ends; neighbouring ones are merged.
    """
    numbers, first = np.unique(seq, return_index=True)
    at = np.searchsorted(begins, numbers, side="right") - 1
    seen = (at >= 0) & (numbers <= ends[at]) if len(begins) else np.zeros(len(numbers), bool)
    numbers, first = numbers[~seen], first[~seen]
    if not len(numbers):
        return first, begins, ends
    begins, ends = np.concatenate((begins, numbers)), np.concatenate((ends, numbers))
    order = np.argsort(begins)
    begins, ends = begins[order], ends[order]
    apart = begins[1:] > ends[:-1] + 1
    return np.sort(first), begins[np.concatenate(([True], apart))], ends[np.concatenate((apart, [True]))]


def first_deliveries(stream: DataFrame) -> DataFrame:
    """Each valid rating write once, however often it is delivered: ``seq, user_id, anime_id, rating, written_at``.

    The numbers seen so far are kept as intervals, one row of state for every
    ``RANGE`` numbers. Invalid records count as seen too, so a log without
    gaps needs one interval a row.
    """
    python_workers_see_package(stream.sparkSession)
    # pandas has no whole numbers with gaps, so what invalid records lack is filled up.
    rows = records.with_decoded(stream).select(
        "seq", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("user_id", "anime_id", "rating")], F.unix_micros("written_at").alias("micros"), "valid")
    rows = rows.withColumn("range", F.floor(F.col("seq") / F.lit(RANGE))).fillna(0, ["micros"])

    def keep_new(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        begins, ends = (np.array(x, np.int64) for x in (state.get if state.exists else ([], [])))
        for pdf in batches:
            new, begins, ends = unseen(pdf["seq"].to_numpy(np.int64), begins, ends)
            found = pdf.iloc[new]
            yield found.loc[found["valid"], ["seq", "user_id", "anime_id", "rating", "micros"]]
        state.update((begins.tolist(), ends.tolist()))

    found = rows.groupBy("range").applyInPandasWithState(
        keep_new, "seq bigint, user_id bigint, anime_id bigint, rating double, micros bigint", "begins array<bigint>, ends array<bigint>", "append", "NoTimeout")
    return found.withColumn("written_at", F.timestamp_micros("micros")).drop("micros")


def ingest_ratings(stream: DataFrame, sink: str, checkpoint: str, available_now: bool = True,
                   processing_time: str | None = "10 seconds") -> StreamingQuery:
    """Append each distinct valid rating write once to a Parquet table at ``sink``.

    A write delivered twice has the same ``seq``, which drops the second
    copy, and the file sink's commit log makes the append exactly-once
    across restarts.
    """
    writer = (
        first_deliveries(stream).writeStream.format("parquet")
        .outputMode("append")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
    )
    return start(writer, available_now, processing_time)


def new_pairs(stream: DataFrame, sink: str, checkpoint: str, available_now: bool = True,
              processing_time: str | None = "10 seconds") -> StreamingQuery:
    """Emit each (user, title) pair once, the first time a valid write for it arrives."""
    rows = decoded_stream(stream).dropDuplicates(["user_id", "anime_id"]).select("user_id", "anime_id", "rating")
    writer = (
        rows.writeStream.format("parquet")
        .outputMode("append")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
    )
    return start(writer, available_now, processing_time)


#: Micro-batches between two snapshots of a stored table.
SNAPSHOT_EVERY = 32


def ratings_table(path: str, every: int = SNAPSHOT_EVERY, bucketed: bool = False) -> ChangeTable:
    """Current ratings: the write with the largest ``seq`` for each user and title. ``bucketed`` lays them out by the column ``bucket``."""
    schema = "user_id bigint, anime_id bigint, rating double, seq bigint" + (", bucket int" if bucketed else "")
    return ChangeTable(path, schema, ("user_id", "anime_id"), "seq", every, ("bucket",) if bucketed else ())


def stats_table(path: str, every: int = SNAPSHOT_EVERY) -> ChangeTable:
    """Current statistics of every title, from the last micro-batch that touched it."""
    return ChangeTable(path, "anime_id bigint, users bigint, mean_rating double, as_of bigint", ("anime_id",), "as_of", every)


def changed_ratings(stream: DataFrame) -> DataFrame:
    """Running state per key: the valid write with the largest ``seq``, emitted when it changes."""
    best = decoded_stream(stream).groupBy("user_id", "anime_id").agg(F.max(F.struct("seq", "rating")).alias("_b"))
    return best.select("user_id", "anime_id", F.col("_b.rating").alias("rating"), F.col("_b.seq").alias("seq"))


def latest_ratings(stream: DataFrame, sink: str, checkpoint: str, available_now: bool = True,
                   processing_time: str | None = "10 seconds", every: int = SNAPSHOT_EVERY) -> StreamingQuery:
    """Keep the current rating of every key; each micro-batch stores the keys that changed.

    Read the table with ``read_latest`` to see one row per key.
    """
    table = ratings_table(sink, every)
    writer = changed_ratings(stream).writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(table.add)
    return start(writer, available_now, processing_time)


def read_latest(spark: SparkSession, sink: str) -> DataFrame:
    """The current-ratings table written by ``latest_ratings``: one row per key."""
    return ratings_table(sink).read(spark)


#: Folders that a bucketed table is laid out in, so that a micro-batch reads only those it touches.
BUCKETS = 256


def title_stats(stream: DataFrame, current_sink: str, stats_sink: str, checkpoint: str, available_now: bool = True,
                processing_time: str | None = "10 seconds", every: int = SNAPSHOT_EVERY) -> StreamingQuery:
    """Per-title users and mean current rating, refreshed for the titles each micro-batch touches.

    Each batch stores its changed keys in the current-ratings table, then
    recomputes the statistics of only the touched titles from that table.
    The table is laid out by title bucket, so only the buckets that the batch
    touched are read, and only from the last snapshot on.
    """
    spark = stream.sparkSession
    bucket = F.pmod(F.xxhash64("anime_id"), F.lit(BUCKETS)).cast("int")
    ratings, statistics = ratings_table(current_sink, every, bucketed=True), stats_table(stats_sink, every)

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch = batch.withColumn("bucket", bucket).persist()
        ratings.add(batch, batch_id)
        # At most BUCKETS values, so the list is small at any scale.
        buckets = [r["bucket"] for r in batch.select("bucket").distinct().collect()]
        current = ratings.read(spark, F.col("bucket").isin(buckets)).join(ratings.changes(spark, batch_id).select("anime_id").distinct(), "anime_id", "left_semi")
        stats = current.groupBy("anime_id").agg(F.count(F.lit(1)).alias("users"), F.avg("rating").alias("mean_rating"))
        statistics.add(stats.withColumn("as_of", F.lit(batch_id).cast("long")), batch_id)
        batch.unpersist()

    writer = (
        changed_ratings(stream)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(apply)
    )
    return start(writer, available_now, processing_time)


def read_title_stats(spark: SparkSession, stats_sink: str) -> DataFrame:
    """The newest statistics row per title."""
    return stats_table(stats_sink).read(spark).drop("as_of")


def batch_stats(stream: DataFrame, sink: str, checkpoint: str, preview: int = 5, available_now: bool = True,
                processing_time: str | None = "10 seconds") -> StreamingQuery:
    """Log each micro-batch: its row count, valid rating rows and the first records by ``seq``."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        flagged = records.with_decoded(batch)
        counts = flagged.agg(
            F.count(F.lit(1)).alias("rows"), F.count_if(F.col("valid")).alias("valid_rows"),
            F.min("seq").alias("min_seq"), F.max("seq").alias("max_seq"),
        )
        first = (
            batch.orderBy("seq").limit(preview)
            .agg(F.array_sort(F.collect_list(F.struct("seq", "key", "value"))).alias("preview"))
        )
        c = counts.first()
        p = first.first()["preview"] or []
        out = batch.sparkSession.createDataFrame(
            [(c["rows"], c["valid_rows"], c["min_seq"], c["max_seq"], [(r["seq"], r["key"], r["value"]) for r in p])],
            "rows bigint, valid_rows bigint, min_seq bigint, max_seq bigint, "
            "preview array<struct<seq:bigint,key:string,value:string>>",
        )
        write_once(out, f"{sink}/batch_id={batch_id}")

    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(apply)
    return start(writer, available_now, processing_time)
