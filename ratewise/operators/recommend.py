"""Recommendation lists from factor tables.

A factor model is two tables, ``user_id, features`` and
``anime_id, features``; a prediction is their dot product. Trained, saved,
folded-in or fixed factors all serve through the same operators.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratewise.functions import vectors
from ratewise.operators.topk import top_matches

USER, ITEM = "user_id", "anime_id"


def candidate_titles(item_factors: DataFrame, catalog: DataFrame) -> DataFrame:
    """Titles with factors that are also in the catalog."""
    ids = catalog.select(ITEM).distinct()
    return item_factors.join(ids, ITEM, "left_semi")


def rank_rows(df: DataFrame, part: str, score: str, tie: str, n: int | None = None,
              rank_col: str = "rank") -> DataFrame:
    """``row_number`` per ``part`` by ``score`` descending, ties by ``tie``; keep ``n``.

    A filter on ``row_number`` lets Spark apply a group limit on the map side
    of the shuffle, so a heavy group sends at most ``n`` rows per task.
    """
    w = Window.partitionBy(part).orderBy(F.desc(score), F.asc(tie))
    out = df.withColumn(rank_col, F.row_number().over(w))
    if n is not None:
        out = out.filter(F.col(rank_col) <= F.lit(n))
    return out


def score_pairs(pairs: DataFrame, user_factors: DataFrame, item_factors: DataFrame) -> DataFrame:
    """Add ``prediction`` to (user, title) pairs; pairs without both factors drop out."""
    uf = user_factors.select(USER, F.col("features").alias("_u"))
    itf = item_factors.select(ITEM, F.col("features").alias("_v"))
    return (
        pairs.join(uf, USER)
        .join(itf, ITEM)
        .withColumn("prediction", vectors.dot("_u", "_v"))
        .drop("_u", "_v")
    )


def recommend_all(user_factors: DataFrame, item_factors: DataFrame, n: int = 20) -> DataFrame:
    """Top ``n`` titles per user by prediction, rated or not."""
    return top_matches(user_factors, item_factors, query_id=USER, cand_id=ITEM, k=n).select(
        USER, ITEM, F.col("score").alias("prediction"), "rank"
    )


def recommend_unseen(
    user_factors: DataFrame,
    candidates: DataFrame,
    rated: DataFrame,
    n: int = 20,
) -> DataFrame:
    """Each user's ``n`` best candidates that they have not rated.

    The scorer gets each user's rated candidates as an array, at most one
    element per title, and leaves them out, so only the list itself comes
    back. Output: ``user_id, anime_id, prediction, rank``.
    """
    known = rated.select(USER, ITEM).join(candidates.select(ITEM), ITEM, "left_semi")
    queries = user_factors.join(known.groupBy(USER).agg(F.collect_set(ITEM).alias("_rated")), USER, "left")
    return top_matches(queries, candidates, query_id=USER, cand_id=ITEM, k=n, skip_col="_rated").select(
        USER, ITEM, F.col("score").alias("prediction"), "rank"
    )


def with_details(recs: DataFrame, catalog: DataFrame, cols: tuple[str, ...] = ("name", "genres", "synopsis"),
                 how: str = "inner") -> DataFrame:
    """Attach catalog text to ranked rows; done after ranking so long text is not shuffled."""
    details = catalog.select(ITEM, *cols)
    return recs.join(details, ITEM, how)


def titles_together(recs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Ranked rows with the titles' details, in an order that keeps the rows of a title together.

    A title is on many lists. With its rows in one run, a file holds its long
    texts about once, not once a list. Only the short ranked rows are sorted.
    """
    return with_details(recs, catalog.hint("merge"))
