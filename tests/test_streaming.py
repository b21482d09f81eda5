"""Stream jobs equal the batch answer across several files and a restart."""

from __future__ import annotations

import datetime
import tempfile

from pyspark.sql import functions as F

from ratewise.functions.records import decode
from ratewise.plans import streams
from ratewise.plans.records import latest_writes

SCHEMA = "seq bigint, key string, value string, written_at timestamp"


def _t(minute: int) -> datetime.datetime:
    return datetime.datetime(2024, 3, 1, 0, minute)


# Made-up write-log batches: repeats, a late row, entity keys and bad values.
FIRST = [
    (1, "1_10", "5", _t(1)),
    (2, "1_11", "7", _t(2)),
    (3, "user:1", "{}", _t(3)),
    (4, "2_10", " 8.5 ", _t(4)),
    (4, "2_10", " 8.5 ", _t(4)),
]
SECOND = [
    (7, "1_10", "9", _t(7)),
    (6, "2_10", "x", _t(6)),
    (9, "3_12", "11", _t(9)),
    (5, "2_11", "6", _t(5)),
]
THIRD = [
    (8, "1_11", "3", _t(8)),
    (2, "1_11", "7", _t(2)),
    (10, "1_2_3", "4", _t(10)),
    (11, "a_1", "4", _t(11)),
]


def _write(spark, folder, name, rows):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(f"{folder}/{name}")


def _all(spark):
    return spark.createDataFrame(FIRST + SECOND + THIRD, SCHEMA)


def _run(spark, job):
    root = tempfile.mkdtemp(prefix="stream-test-")
    _write(spark, f"{root}/log", "a", FIRST)
    _write(spark, f"{root}/log", "b", SECOND)
    job(spark, f"{root}/log/*", f"{root}/out", 1)
    _write(spark, f"{root}/log", "c", THIRD)
    return job(spark, f"{root}/log/*", f"{root}/out", 1)


def test_ingest_equals_batch_decode(spark):
    got = sorted(map(tuple, _run(spark, streams.ingest_rating_stream).select("seq", "user_id", "anime_id", "rating").collect()))
    want = sorted(map(tuple, decode(_all(spark)).distinct().collect()))
    assert got == want
    assert [r[0] for r in got] == [1, 2, 4, 5, 7, 8, 9]


def test_latest_ratings_follow_seq_not_arrival(spark):
    got = {(r["user_id"], r["anime_id"]): (r["rating"], r["seq"]) for r in _run(spark, streams.stream_latest_ratings).collect()}
    want = {
        (r["user_id"], r["anime_id"]): (r["rating"], r["seq"])
        for r in latest_writes(decode(_all(spark))).collect()
    }
    assert got == want
    assert got[(1, 11)] == (3.0, 8) and got[(1, 10)] == (9.0, 7) and got[(2, 10)] == (8.5, 4)


def test_new_pairs_once_each(spark):
    got = _run(spark, streams.stream_new_pairs).collect()
    pairs = [(r["user_id"], r["anime_id"]) for r in got]
    assert sorted(pairs) == [(1, 10), (1, 11), (2, 10), (2, 11), (3, 12)]
    valid = {(r["user_id"], r["anime_id"], r["rating"]) for r in decode(_all(spark)).collect()}
    assert all((r["user_id"], r["anime_id"], r["rating"]) in valid for r in got)


def test_title_stats_from_current_ratings(spark):
    got = {r["anime_id"]: (r["users"], r["mean_rating"]) for r in _run(spark, streams.stream_title_stats).collect()}
    assert got == {10: (2, (9.0 + 8.5) / 2), 11: (2, (3.0 + 6.0) / 2), 12: (1, 11.0)}


def test_batch_stats_cover_every_row(spark):
    got = _run(spark, streams.stream_batch_stats)
    assert got.agg(F.sum("rows")).first()[0] == len(FIRST + SECOND + THIRD)
    assert got.select("batch_id").distinct().count() == got.count() == 3


def test_title_stats_start_with_a_batch_without_ratings(spark, tmp_path):
    from ratewise.sources.tables import SCHEMAS
    from ratewise.streaming import ratings

    log, when = str(tmp_path / "log"), datetime.datetime(2024, 3, 1)
    run = lambda: ratings.title_stats(ratings.record_stream(spark, log), str(tmp_path / "now"), str(tmp_path / "stats"), str(tmp_path / "c")).awaitTermination()
    spark.createDataFrame([(1, "user:1", "x", when)], SCHEMAS["rating_records"]).write.parquet(log)
    run()
    assert ratings.read_title_stats(spark, str(tmp_path / "stats")).collect() == []
    spark.createDataFrame([(2, "1_7", "8", when)], SCHEMAS["rating_records"]).write.mode("append").parquet(log)
    run()
    assert [tuple(r) for r in ratings.read_title_stats(spark, str(tmp_path / "stats")).collect()] == [(7, 1, 8.0)]


def test_tables_stay_right_across_snapshots(spark, tmp_path):
    from ratewise.streaming import ratings

    log = str(tmp_path / "log")
    for n, rows in enumerate((FIRST, SECOND, THIRD, SECOND, FIRST)):
        _write(spark, log, str(n), rows)
        stream = lambda: ratings.record_stream(spark, f"{log}/*", 1)
        ratings.latest_ratings(stream(), str(tmp_path / "latest"), str(tmp_path / "c1"), every=2).awaitTermination()
        ratings.title_stats(stream(), str(tmp_path / "now"), str(tmp_path / "stats"), str(tmp_path / "c2"), every=2).awaitTermination()
    want = {tuple(r) for r in latest_writes(decode(_all(spark))).collect()}
    table = ratings.ratings_table(str(tmp_path / "latest"), 2)
    assert {tuple(r) for r in table.read(spark).collect()} == want
    assert len(list((tmp_path / "latest" / "snapshots").iterdir())) == 2
    files = table.read(spark).inputFiles()  # the last snapshot and the one batch after it
    assert files and all("/snapshots/1/" in f or "/changes/2/" in f for f in files)
    stats = {tuple(r) for r in ratings.stats_table(str(tmp_path / "stats"), 2).read(spark).drop("as_of").collect()}
    assert stats == {(10, 2, 8.75), (11, 2, 4.5), (12, 1, 11.0)}


def test_a_replayed_batch_is_not_stored_twice(spark, tmp_path):
    from ratewise.streaming.tables import ChangeTable

    table = ChangeTable(str(tmp_path), "id int, version int", ("id",), "version", every=1)
    for _ in range(2):
        table.add(spark.createDataFrame([(1, 1)], table.schema), 0)
    assert spark.read.parquet(f"{tmp_path}/changes/0").count() == spark.read.parquet(f"{tmp_path}/snapshots/0").count() == 1
    assert [tuple(r) for r in table.read(spark).collect()] == [(1, 1)]


def test_seen_numbers_are_kept_as_intervals():
    import random

    import numpy as np

    from ratewise.streaming.ratings import unseen

    rng = random.Random(1)
    begins = ends = np.zeros(0, np.int64)
    seen: set[int] = set()
    for _ in range(60):
        seq = np.array([rng.randrange(300) for _ in range(rng.choice([0, 1, 20]))], np.int64)
        new, begins, ends = unseen(seq, begins, ends)
        assert sorted(seq[new].tolist()) == sorted(set(seq.tolist()) - seen)
        seen |= set(seq.tolist())
        assert {x for a, b in zip(begins, ends) for x in range(a, b + 1)} == seen
        assert (begins[1:] > ends[:-1] + 1).all()
    assert len(unseen(np.arange(300), begins, ends)[1]) == 1  # no gap left


def test_a_stored_batch_is_read_back_alone(spark, tmp_path):
    from ratewise.streaming.ratings import ratings_table

    table = ratings_table(str(tmp_path / "now"), 2, bucketed=True)
    rows = [[(1, 10, 2.0, 5, 3), (2, 11, 4.0, 6, 7)], [(1, 10, 3.0, 8, 3)], []]
    for n, batch in enumerate(rows):
        table.add(spark.createDataFrame(batch, table.schema), n)
    assert [sorted(tuple(r) for r in table.changes(spark, n).collect()) for n in range(3)] == rows


def test_a_folder_of_the_table_gets_one_small_file(spark, tmp_path):
    from ratewise.streaming.tables import write_once

    rows = spark.range(4000).selectExpr("id", "id % 16 AS bucket").repartition(8)
    write_once(rows, f"{tmp_path}/table", ["bucket"])
    stored = spark.read.parquet(f"{tmp_path}/table")
    assert stored.count() == 4000 and len(stored.inputFiles()) == 16
