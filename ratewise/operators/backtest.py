"""Recommendation lists measured against the ratings that came afterwards."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.operators.indexing import dense_index

USER, ITEM, RATING = "user_id", "anime_id", "rating"


def popular_unseen(users: DataFrame, candidates: DataFrame, rated: DataFrame, n: int = 20) -> DataFrame:
    """Each user's ``n`` most rated candidate titles that they have not rated: ``user_id, anime_id, rank``.

    ``rated`` has each (user, title) pair once; ties go to the smaller title
    id. All users share one order of the titles. A user with r rated titles
    finds the list among its first n + r places, so the work grows with the
    ratings and the lists, not with users times titles.
    """
    counts = rated.groupBy(ITEM).agg(F.count(F.lit(1)).alias("_n"))
    counted = candidates.select(ITEM).distinct().join(counts, ITEM, "left")
    order = dense_index(counted.withColumn("_n", F.coalesce("_n", F.lit(0))), [F.desc("_n"), F.asc(ITEM)], "_place").select(
        ITEM, F.col("_place").cast("int").alias("_place"))
    titles = order.count()
    taken = rated.join(order, ITEM).groupBy(USER).agg(F.collect_set("_place").alias("_taken"))
    queue = users.select(USER).distinct().where(F.lit(titles > 0)).join(taken, USER, "left")
    taken = F.coalesce("_taken", F.array().cast("array<int>"))
    reach = F.least(F.lit(titles), F.lit(n) + F.size(taken)).cast("int")
    free = F.slice(F.array_except(F.sequence(F.lit(0), reach - 1), taken), 1, n)
    return queue.select(USER, F.posexplode(free).alias("_rank", "_place")).join(order, "_place").select(
        USER, ITEM, (F.col("_rank") + 1).alias("rank"))


def list_hits(lists: DataFrame, later: DataFrame, methods: tuple[str, ...], ks: tuple[int, ...] = (5, 10, 20)) -> DataFrame:
    """How many of the ``later`` ratings each method's lists foresaw, for every list length in ``ks``.

    ``lists`` is ``method, user_id, anime_id, rank`` for the users of
    ``later`` (``user_id, anime_id, rating``, each pair once). ``precision``
    is the share of list rows that were rated later, ``recall`` the share of
    later ratings that a list held, ``mean_hit_rating`` their mean rating.
    A quotient by 0 is NULL.
    """
    hit = F.col(RATING).isNotNull()
    facts = lists.join(later, [USER, ITEM], "left").withColumn("k", F.explode(F.array(*map(F.lit, ks)))).where("rank <= k").groupBy("method", "k").agg(
        F.count(F.lit(1)).alias("_rows"), F.count_if(hit).alias("hits"), F.avg(RATING).alias("mean_hit_rating"))
    totals = later.agg(F.count_distinct(USER).alias("users"), F.count(F.lit(1)).alias("_later"))
    grid = totals.withColumn("method", F.explode(F.array(*map(F.lit, methods)))).withColumn("k", F.explode(F.array(*map(F.lit, ks))))
    hits = F.coalesce("hits", F.lit(0))
    return grid.join(facts, ["method", "k"], "left").select(
        "method", "k", "users", hits.alias("hits"), F.try_divide(hits, "_rows").alias("precision"), F.try_divide(hits, "_later").alias("recall"),
        "mean_hit_rating")
