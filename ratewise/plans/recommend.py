"""Jobs that train, serve and evaluate the factor model.

Each job takes the Spark session and the folder of raw tables, runs on the
cluster, and returns its result as a DataFrame. Jobs whose result is a
deliverable table write it to a fresh folder under the shared checkpoint
folder and return the stored copy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.functions import records
from ratewise.operators import cleaning, recommend
from ratewise.operators.models import (
    error_metrics,
    metrics_json,
    split_errors,
    split_labels,
    train_als,
)
from ratewise.operators.neighbors import nearest_neighbors
from ratewise.operators.topk import top_rows_per_candidate
from ratewise.plans.common import catalog_rows, clean_ratings, log, store, tables
from ratewise.session import run_dir, write_table

LIST_COLUMNS = ["user_id", "anime_id", "name", "genres", "synopsis", "prediction", "rank"]


def unseen_titles(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """``user_id, anime_id, prediction, rank``: each user's ``n`` best unrated catalog titles by the saved factor model."""
    t = tables(spark, data_dir)
    candidates = recommend.candidate_titles(t.item_factors, catalog_rows(spark, data_dir))
    return recommend.recommend_unseen(t.user_factors, candidates, cleaning.rated_pairs(t.user_scores), n)


def unseen_lists(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The lists of :func:`unseen_titles` with the titles' details (not stored)."""
    return recommend.titles_together(unseen_titles(spark, data_dir, n), catalog_rows(spark, data_dir)).select(*LIST_COLUMNS)


def unseen_top20_from_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve the top-20 unrated titles of every user from the saved factor model, stored as a table."""
    return store(spark, unseen_lists(spark, data_dir, 20), "unseen_top20_from_factors")


def recommend_unseen_top20(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Whole job: clean ratings, split 70/5/25, train rank-10 ALS, save it, list 20 unrated titles per user.

    Validation and test RMSE, with the RMSE of predicting the training mean
    on the same pairs, are logged and stored next to the model.
    """
    out = run_dir(spark, "recommend_unseen_top20")
    labelled = split_labels(clean_ratings(spark, data_dir), {"train": 0.70, "validation": 0.05, "test": 0.25}, seed)
    labelled = write_table(labelled, f"{out}/split", partition_by=["split"])
    train = labelled.filter(F.col("split") == "train").drop("split")
    fm = train_als(train, rank=10, max_iter=10, reg=0.1, seed=seed)
    fm.save(f"{out}/model")
    mean = train.agg(F.avg("rating").alias("m")).first()["m"]
    report = {}
    for part, m in split_errors(fm, labelled, ("validation", "test"), mean).items():
        report[f"{part}_rmse"] = m["rmse"]
        report[f"{part}_scored"] = m["n"]
        report[f"{part}_mean_rmse"] = m["baseline_rmse"]
    log.info("recommend_unseen_top20 metrics %s", metrics_json(**report))
    spark.createDataFrame([(metrics_json(**report),)], "metrics string").write.text(f"{out}/metrics")
    user_factors = spark.read.parquet(_store_factors(fm.user_factors, f"{out}/user_factors"))
    item_factors = spark.read.parquet(_store_factors(fm.item_factors, f"{out}/item_factors"))
    catalog = catalog_rows(spark, data_dir)
    candidates = recommend.candidate_titles(item_factors, catalog)
    rated = labelled.select("user_id", "anime_id")
    recs = recommend.recommend_unseen(user_factors, candidates, rated, 20)
    lists = recommend.titles_together(recs, catalog).select(*LIST_COLUMNS)
    return write_table(lists, f"{out}/lists")


def _store_factors(df: DataFrame, path: str) -> str:
    df.write.parquet(path)
    return path


def recommend_all_from_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 20 titles per user of the saved model, rated titles included."""
    t = tables(spark, data_dir)
    return recommend.recommend_all(t.user_factors, t.item_factors, 20)


def score_pairs_from_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved-model prediction for every clean rating whose user and title have factors."""
    t = tables(spark, data_dir)
    return recommend.score_pairs(clean_ratings(spark, data_dir), t.user_factors, t.item_factors).select(
        "user_id", "anime_id", "rating", "prediction"
    )


def factor_model_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE, MAE and MSE of the saved model on all clean ratings it can score."""
    return error_metrics(score_pairs_from_factors(spark, data_dir))


ACTIVITY_BUCKETS = ((1, 9), (10, 49), (50, None))


def rmse_by_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error of the saved model per bucket of user activity (1-9, 10-49, 50+ clean ratings).

    Shows whether the factor model serves light users worse than heavy ones;
    pairs the model cannot score are left out.
    """
    t = tables(spark, data_dir)
    ratings = clean_ratings(spark, data_dir)
    activity = ratings.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    bucket = None
    for lo, hi in ACTIVITY_BUCKETS:
        name = f"{lo}+" if hi is None else f"{lo}-{hi}"
        cond = F.col("n") >= F.lit(lo) if hi is None else F.col("n").between(lo, hi)
        bucket = F.when(cond, F.lit(name)) if bucket is None else bucket.when(cond, F.lit(name))
    scored = recommend.score_pairs(ratings, t.user_factors, t.item_factors).join(activity, "user_id")
    d = F.col("prediction") - F.col("rating")
    return scored.groupBy(bucket.alias("activity")).agg(
        F.count_distinct("user_id").alias("users"),
        F.count(F.lit(1)).alias("pairs"),
        F.sqrt(F.avg(d * d)).alias("rmse"),
        F.avg(F.abs(d)).alias("mae"),
    )


def cold_start_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users and titles of the clean ratings that the saved model cannot score."""
    t = tables(spark, data_dir)
    ratings = clean_ratings(spark, data_dir)
    sides = []
    for side, key, factors in (("user", "user_id", t.user_factors), ("item", "anime_id", t.item_factors)):
        per_id = ratings.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
        known = factors.select(key).distinct().withColumn("has", F.lit(True))
        flagged = per_id.join(known, key, "left")
        sides.append(
            flagged.agg(
                F.lit(side).alias("side"),
                F.count(F.lit(1)).alias("ids"),
                F.count_if(F.col("has").isNotNull()).alias("with_factors"),
                F.try_divide(
                    F.sum(F.when(F.col("has").isNull(), F.col("n")).otherwise(0)), F.sum("n")
                ).cast("double").alias("cold_share"),
            )
        )
    return sides[0].unionByName(sides[1])


def refresh_lists_for_active_users(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Top-10 unrated lists only for users who wrote ratings to the store; those writes count as rated."""
    t = tables(spark, data_dir)
    writes = records.decode(t.rating_records, keep=())
    users = writes.select("user_id").distinct()
    active = t.user_factors.join(users, "user_id", "left_semi")
    # Only the active users' ratings matter, which are few of all.
    rated = cleaning.rated_pairs(t.user_scores).join(users, "user_id", "left_semi").unionByName(writes.select("user_id", "anime_id"))
    candidates = recommend.candidate_titles(t.item_factors, catalog_rows(spark, data_dir))
    return recommend.recommend_unseen(active, candidates, rated, n)


def audience_for_upcoming_titles(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """For each not-yet-aired title with factors, the 10 users predicted to like it most."""
    t = tables(spark, data_dir)
    upcoming = (
        catalog_rows(spark, data_dir).filter(F.col("status") == F.lit("Not yet aired")).select("anime_id")
    )
    titles = t.item_factors.join(upcoming, "anime_id", "left_semi")
    top = top_rows_per_candidate(t.user_factors, titles, row_id="user_id", cand_id="anime_id", k=n)
    return top.select("anime_id", "user_id", F.col("score").alias("prediction"), "rank")


def rank_rated_history(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Each user's already rated catalog titles ranked by prediction; the top 10 with names."""
    t = tables(spark, data_dir)
    catalog = catalog_rows(spark, data_dir)
    items = recommend.candidate_titles(t.item_factors, catalog)
    scored = recommend.score_pairs(clean_ratings(spark, data_dir), t.user_factors, items)
    top = recommend.rank_rows(scored, "user_id", "prediction", "anime_id", n)
    return recommend.with_details(top, catalog, ("name",)).select(
        "user_id", "anime_id", "name", "rating", "prediction", "rank"
    )


def similar_users(spark: SparkSession, data_dir: str, n: int = 10, min_sim: float = 0.4) -> DataFrame:
    """The 10 most similar other users by cosine of factors, for users whose nearest is above 0.4."""
    users = tables(spark, data_dir).user_factors
    top = nearest_neighbors(users, "user_id", "similar_user_id", n, min_sim)
    return top.select("user_id", "similar_user_id", F.col("score").alias("similarity"), "rank")


def farthest_users(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The 10 other users whose factors differ most in direction, for every user with any."""
    top = nearest_neighbors(tables(spark, data_dir).user_factors, "user_id", "far_user_id", n, farthest=True)
    return top.select("user_id", "far_user_id", F.col("score").alias("similarity"), "rank")


def _display_name() -> Column:
    english = F.col("english_name")
    return F.when(english.isNull() | (english == F.lit("UNKNOWN")), F.col("name")).otherwise(english)


def similar_titles(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The 10 most similar catalog titles by cosine of factors, with display name and percentage."""
    t = tables(spark, data_dir)
    catalog = catalog_rows(spark, data_dir)
    titles = recommend.candidate_titles(t.item_factors, catalog)
    top = nearest_neighbors(titles, "anime_id", "similar_id", n)
    names = catalog.select(F.col("anime_id").alias("similar_id"), _display_name().alias("display_name"))
    return top.join(names, "similar_id").select(
        "anime_id",
        "similar_id",
        F.col("score").alias("similarity"),
        F.format_string("%.2f%%", F.col("score") * F.lit(100.0)).alias("similarity_text"),
        "display_name",
        "rank",
    )


def titles_near_and_far(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """For looking up a title by name: its 10 most and its 10 least similar other titles, with details."""
    t = tables(spark, data_dir)
    catalog = catalog_rows(spark, data_dir)
    titles = recommend.candidate_titles(t.item_factors, catalog)
    found = []
    for direction in ("nearest", "farthest"):
        top = nearest_neighbors(titles, "anime_id", "other_id", n, farthest=direction == "farthest")
        found.append(top.withColumnRenamed("score", "similarity").withColumn("direction", F.lit(direction)))
    own = catalog.select("anime_id", F.col("name").alias("search_name"))
    other = catalog.select(F.col("anime_id").alias("other_id"), _display_name().alias("display_name"), "genres", "synopsis")
    return found[0].unionByName(found[1]).join(own, "anime_id").join(other, "other_id").select(
        "search_name", "anime_id", "direction", "rank", "other_id", "similarity", "display_name", "genres", "synopsis")


# Reference SQL (DuckDB, tables registered as views under their names) stating
# what each serving job returns; the test suite compares the jobs with it.

_RATED = """rated AS (
  SELECT DISTINCT user_id, anime_id FROM user_scores
  WHERE user_id IS NOT NULL AND anime_id IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating))"""

_CLEAN = """clean AS (
  SELECT user_id, anime_id, avg(rating) AS rating FROM user_scores
  WHERE user_id IS NOT NULL AND anime_id IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating)
  GROUP BY user_id, anime_id)"""

_CAT = "cat AS (SELECT DISTINCT * FROM anime_catalog)"

_DOT = "list_dot_product(CAST(u.features AS DOUBLE[]), CAST(v.features AS DOUBLE[]))"

UNSEEN_TOP20_FROM_FACTORS_SQL = f"""WITH {_RATED}, {_CAT},
cand AS (SELECT * FROM item_factors WHERE anime_id IN (SELECT anime_id FROM cat)),
scored AS (
  SELECT u.user_id, v.anime_id, {_DOT} AS prediction
  FROM user_factors u, cand v
  WHERE NOT EXISTS (SELECT 1 FROM rated r WHERE r.user_id = u.user_id AND r.anime_id = v.anime_id)),
ranked AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY prediction DESC, anime_id) AS rank FROM scored)
SELECT r.user_id, r.anime_id, c.name, c.genres, c.synopsis, r.prediction, CAST(r.rank AS INTEGER) AS rank
FROM ranked r JOIN cat c USING (anime_id) WHERE r.rank <= 20"""

RECOMMEND_ALL_FROM_FACTORS_SQL = f"""WITH scored AS (
  SELECT u.user_id, v.anime_id, {_DOT} AS prediction FROM user_factors u, item_factors v),
ranked AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY prediction DESC, anime_id) AS rank FROM scored)
SELECT user_id, anime_id, prediction, CAST(rank AS INTEGER) AS rank FROM ranked WHERE rank <= 20"""

SCORE_PAIRS_FROM_FACTORS_SQL = f"""WITH {_CLEAN}
SELECT c.user_id, c.anime_id, c.rating, {_DOT} AS prediction
FROM clean c JOIN user_factors u USING (user_id) JOIN item_factors v USING (anime_id)"""

FACTOR_MODEL_ERROR_SQL = f"""WITH {_CLEAN},
s AS (SELECT c.rating, {_DOT} AS prediction
      FROM clean c JOIN user_factors u USING (user_id) JOIN item_factors v USING (anime_id))
SELECT count(*) AS n, sqrt(avg(pow(prediction - rating, 2))) AS rmse, avg(abs(prediction - rating)) AS mae,
       avg(pow(prediction - rating, 2)) AS mse FROM s"""

COLD_START_COVERAGE_SQL = f"""WITH {_CLEAN}
SELECT 'user' AS side, count(DISTINCT user_id) AS ids,
       count(DISTINCT user_id) FILTER (WHERE user_id IN (SELECT user_id FROM user_factors)) AS with_factors,
       count(*) FILTER (WHERE user_id NOT IN (SELECT user_id FROM user_factors)) / count(*) AS cold_share
FROM clean
UNION ALL
SELECT 'item', count(DISTINCT anime_id),
       count(DISTINCT anime_id) FILTER (WHERE anime_id IN (SELECT anime_id FROM item_factors)),
       count(*) FILTER (WHERE anime_id NOT IN (SELECT anime_id FROM item_factors)) / count(*)
FROM clean"""

_WRITES = r"""writes AS (
  SELECT TRY_CAST(split_part(key, '_', 1) AS BIGINT) AS user_id, TRY_CAST(split_part(key, '_', 2) AS BIGINT) AS anime_id
  FROM rating_records
  WHERE regexp_full_match(key, '[0-9]+_[0-9]+')
    AND regexp_full_match(trim(value, ' '), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
    AND isfinite(TRY_CAST(trim(value, ' ') AS DOUBLE))
    AND TRY_CAST(split_part(key, '_', 1) AS BIGINT) IS NOT NULL
    AND TRY_CAST(split_part(key, '_', 2) AS BIGINT) IS NOT NULL)"""

REFRESH_LISTS_FOR_ACTIVE_USERS_SQL = f"""WITH {_WRITES}, {_CAT},
rated AS (SELECT user_id, anime_id FROM user_scores
          WHERE user_id IS NOT NULL AND anime_id IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating)
          UNION SELECT user_id, anime_id FROM writes),
active AS (SELECT * FROM user_factors WHERE user_id IN (SELECT user_id FROM writes)),
cand AS (SELECT * FROM item_factors WHERE anime_id IN (SELECT anime_id FROM cat)),
scored AS (
  SELECT u.user_id, v.anime_id, {_DOT} AS prediction FROM active u, cand v
  WHERE NOT EXISTS (SELECT 1 FROM rated r WHERE r.user_id = u.user_id AND r.anime_id = v.anime_id)),
ranked AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY prediction DESC, anime_id) AS rank FROM scored)
SELECT user_id, anime_id, prediction, CAST(rank AS INTEGER) AS rank FROM ranked WHERE rank <= 10"""

AUDIENCE_FOR_UPCOMING_TITLES_SQL = f"""WITH {_CAT},
titles AS (SELECT * FROM item_factors WHERE anime_id IN (SELECT anime_id FROM cat WHERE status = 'Not yet aired')),
scored AS (SELECT v.anime_id, u.user_id, {_DOT} AS prediction FROM titles v, user_factors u),
ranked AS (SELECT *, row_number() OVER (PARTITION BY anime_id ORDER BY prediction DESC, user_id) AS rank FROM scored)
SELECT anime_id, user_id, prediction, CAST(rank AS INTEGER) AS rank FROM ranked WHERE rank <= 10"""

RANK_RATED_HISTORY_SQL = f"""WITH {_CLEAN}, {_CAT},
scored AS (
  SELECT c.user_id, c.anime_id, k.name, c.rating, {_DOT} AS prediction
  FROM clean c JOIN user_factors u USING (user_id) JOIN item_factors v USING (anime_id) JOIN cat k USING (anime_id)),
ranked AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY prediction DESC, anime_id) AS rank FROM scored)
SELECT user_id, anime_id, name, rating, prediction, CAST(rank AS INTEGER) AS rank FROM ranked WHERE rank <= 10"""

_COS = f"{_DOT} / nullif(sqrt(list_dot_product(CAST(u.features AS DOUBLE[]), CAST(u.features AS DOUBLE[]))) * sqrt(list_dot_product(CAST(v.features AS DOUBLE[]), CAST(v.features AS DOUBLE[]))), 0)"

SIMILAR_USERS_SQL = f"""WITH scored AS (
  SELECT u.user_id, v.user_id AS similar_user_id, {_COS} AS similarity
  FROM user_factors u, user_factors v WHERE u.user_id <> v.user_id),
ranked AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY similarity DESC NULLS LAST, similar_user_id) AS rank
           FROM scored WHERE similarity IS NOT NULL),
best AS (SELECT user_id FROM ranked WHERE rank = 1 AND similarity > 0.4)
SELECT user_id, similar_user_id, similarity, CAST(rank AS INTEGER) AS rank
FROM ranked WHERE rank <= 10 AND user_id IN (SELECT user_id FROM best)"""

FARTHEST_USERS_SQL = f"""WITH scored AS (
  SELECT u.user_id, v.user_id AS far_user_id, {_COS} AS similarity FROM user_factors u, user_factors v WHERE u.user_id <> v.user_id),
ranked AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY similarity, far_user_id) AS rank
           FROM scored WHERE similarity IS NOT NULL)
SELECT user_id, far_user_id, similarity, CAST(rank AS INTEGER) AS rank FROM ranked WHERE rank <= 10"""

SIMILAR_TITLES_SQL = f"""WITH {_CAT},
titles AS (SELECT * FROM item_factors WHERE anime_id IN (SELECT anime_id FROM cat)),
scored AS (
  SELECT u.anime_id, v.anime_id AS similar_id, {_COS} AS similarity
  FROM titles u, titles v WHERE u.anime_id <> v.anime_id),
ranked AS (SELECT *, row_number() OVER (PARTITION BY anime_id ORDER BY similarity DESC NULLS LAST, similar_id) AS rank
           FROM scored WHERE similarity IS NOT NULL)
SELECT r.anime_id, r.similar_id, r.similarity, printf('%.2f%%', 100 * r.similarity) AS similarity_text,
       CASE WHEN c.english_name IS NULL OR c.english_name = 'UNKNOWN' THEN c.name ELSE c.english_name END AS display_name,
       CAST(r.rank AS INTEGER) AS rank
FROM ranked r JOIN cat c ON c.anime_id = r.similar_id WHERE r.rank <= 10"""

TITLES_NEAR_AND_FAR_SQL = f"""WITH {_CAT},
titles AS (SELECT * FROM item_factors WHERE anime_id IN (SELECT anime_id FROM cat)),
scored AS (SELECT u.anime_id, v.anime_id AS other_id, {_COS} AS similarity FROM titles u, titles v WHERE u.anime_id <> v.anime_id),
ranked AS (
  SELECT *, 'nearest' AS direction, row_number() OVER (PARTITION BY anime_id ORDER BY similarity DESC, other_id) AS rank
  FROM scored WHERE similarity IS NOT NULL
  UNION ALL
  SELECT *, 'farthest', row_number() OVER (PARTITION BY anime_id ORDER BY similarity, other_id) FROM scored WHERE similarity IS NOT NULL)
SELECT own.name AS search_name, r.anime_id, r.direction, CAST(r.rank AS INTEGER) AS rank, r.other_id, r.similarity,
       CASE WHEN c.english_name IS NULL OR c.english_name = 'UNKNOWN' THEN c.name ELSE c.english_name END AS display_name,
       c.genres, c.synopsis
FROM ranked r JOIN cat own ON own.anime_id = r.anime_id JOIN cat c ON c.anime_id = r.other_id WHERE r.rank <= 10"""

RMSE_BY_ACTIVITY_SQL = f"""WITH {_CLEAN},
act AS (SELECT user_id, count(*) AS n FROM clean GROUP BY user_id),
s AS (SELECT c.user_id, c.rating, {_DOT} AS prediction, a.n
      FROM clean c JOIN user_factors u USING (user_id) JOIN item_factors v USING (anime_id) JOIN act a USING (user_id))
SELECT CASE WHEN n <= 9 THEN '1-9' WHEN n <= 49 THEN '10-49' ELSE '50+' END AS activity,
       count(DISTINCT user_id) AS users, count(*) AS pairs, sqrt(avg(pow(prediction - rating, 2))) AS rmse,
       avg(abs(prediction - rating)) AS mae
FROM s GROUP BY 1"""
