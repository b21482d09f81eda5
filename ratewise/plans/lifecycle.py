"""Jobs that keep a recommender in service: check its lists against later ratings, retrain it, publish the better model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.functions import records
from ratewise.operators import backtest, cleaning, recommend
from ratewise.operators.models import train_als
from ratewise.plans.common import catalog_rows, clean_ratings, log, tables
from ratewise.plans.recommend import LIST_COLUMNS, UNSEEN_TOP20_FROM_FACTORS_SQL
from ratewise.plans.records import DECODE_RATING_RECORDS_SQL, SNAPSHOT_EPOCH, latest_writes, merge_ratings
from ratewise.session import run_dir, write_table


def backtest_recommendations(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """Hits of the saved model's lists, and of a plain popularity list, among the pairs rated in the write log since.

    A pair that the ratings dump already holds is not new. Only users with
    new ratings need lists, so nobody else's are computed.
    """
    t = tables(spark, data_dir)
    out = run_dir(spark, "backtest_recommendations")
    candidates = recommend.candidate_titles(t.item_factors, catalog_rows(spark, data_dir))
    rated = write_table(cleaning.rated_pairs(t.user_scores), f"{out}/rated")
    later = latest_writes(records.decode(t.rating_records)).join(rated, ["user_id", "anime_id"], "left_anti")
    later = write_table(later.join(t.user_factors, "user_id", "left_semi").select("user_id", "anime_id", "rating"), f"{out}/later")
    users = t.user_factors.join(later, "user_id", "left_semi")
    own = rated.join(users, "user_id", "left_semi")
    model = write_table(recommend.recommend_unseen(users, candidates, own, n).select("user_id", "anime_id", "rank"), f"{out}/model")
    listed = model.select("user_id").distinct()
    popular = backtest.popular_unseen(listed, candidates, rated, n)
    lists = model.withColumn("method", F.lit("model")).unionByName(popular.withColumn("method", F.lit("popular")))
    return backtest.list_hits(lists, later.join(listed, "user_id", "left_semi"), ("model", "popular"))


def compare_on_pairs(pairs: DataFrame, models: dict[str, tuple[DataFrame, DataFrame]]) -> tuple[int, dict[str, float | None]]:
    """Number and RMSE by model of the ``pairs`` for which every model has both factors."""
    for name, (users, items) in models.items():
        pairs = recommend.score_pairs(pairs, users, items).withColumnRenamed("prediction", name)
    errors = [F.sqrt(F.avg((F.col(name) - F.col("rating")) ** 2)).alias(name) for name in models]
    row = pairs.agg(F.count(F.lit(1)).alias("n"), *errors).first()
    return row["n"], {name: row[name] for name in models}


def better_model(saved: float | None, retrained: float | None) -> str:
    """The model to publish: the retrained one only if its error is lower. Without errors the saved one stays."""
    return "retrained" if saved is not None and retrained is not None and retrained < saved else "saved"


def retrain_and_promote(spark: SparkSession, data_dir: str, since: int = SNAPSHOT_EPOCH, seed: int = 42) -> DataFrame:
    """Merge the write log into the ratings, retrain, and publish the lists of the model that predicts the newest ratings better.

    Ratings last written at or after ``since`` (epoch seconds) test both
    models; the retrained one learns from the others. The run's folder gets
    ``ratings`` (by split), ``retrained`` (the model and its factors),
    ``lists`` (20 unrated titles a user, the new writes counted as rated) and
    ``report``, which is returned. Without training ratings nothing is
    retrained, and the saved model's lists are published.
    """
    t = tables(spark, data_dir)
    out = run_dir(spark, "retrain_and_promote")
    merged = merge_ratings(clean_ratings(spark, data_dir), records.decode(t.rating_records, keep=("seq", "written_at")))
    new = F.coalesce(F.unix_seconds("written_at") >= F.lit(since), F.lit(False))
    merged = write_table(merged.withColumn("split", F.when(new, "test").otherwise("train")), f"{out}/ratings", partition_by=["split"])
    train = merged.where("split = 'train'").select("user_id", "anime_id", "rating")
    models = {"saved": (t.user_factors, t.item_factors)}
    n, errors = 0, {}
    if not train.isEmpty():
        fitted = train_als(train, rank=10, max_iter=10, reg=0.1, seed=seed)
        fitted.save(f"{out}/retrained")
        models["retrained"] = (write_table(fitted.user_factors, f"{out}/retrained/user_factors"),
                               write_table(fitted.item_factors, f"{out}/retrained/item_factors"))
        n, errors = compare_on_pairs(merged.where("split = 'test'").select("user_id", "anime_id", "rating"), models)
    winner = better_model(errors.get("saved"), errors.get("retrained"))
    users, items = models[winner]
    catalog = catalog_rows(spark, data_dir)
    best = recommend.recommend_unseen(users, recommend.candidate_titles(items, catalog), merged.select("user_id", "anime_id"), 20)
    write_table(recommend.titles_together(best, catalog).select(*LIST_COLUMNS), f"{out}/lists")
    log.info("retrain_and_promote: %s of %d pairs, published %s in %s", errors, n, winner, out)
    rows = [(name, n, errors.get(name), name == winner) for name in ("saved", "retrained")]
    return write_table(spark.createDataFrame(rows, "model string, n bigint, rmse double, promoted boolean").coalesce(1), f"{out}/report")


# Reference SQL (DuckDB, tables registered as views under their names).

_RATED = """rated AS (SELECT DISTINCT user_id, anime_id FROM user_scores
  WHERE user_id IS NOT NULL AND anime_id IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating))"""

BACKTEST_RECOMMENDATIONS_SQL = f"""WITH {_RATED},
model AS ({UNSEEN_TOP20_FROM_FACTORS_SQL}),
later AS (
  SELECT user_id, anime_id, arg_max(rating, seq) AS rating FROM ({DECODE_RATING_RECORDS_SQL}) w
  WHERE user_id IN (SELECT user_id FROM model) AND NOT EXISTS (SELECT 1 FROM rated r WHERE r.user_id = w.user_id AND r.anime_id = w.anime_id)
  GROUP BY 1, 2),
counts AS (SELECT anime_id, count(*) AS n FROM rated GROUP BY 1),
titles AS (SELECT i.anime_id, coalesce(n, 0) AS n FROM item_factors i LEFT JOIN counts USING (anime_id)
           WHERE i.anime_id IN (SELECT anime_id FROM anime_catalog)),
popular AS (
  SELECT u.user_id, t.anime_id, row_number() OVER (PARTITION BY u.user_id ORDER BY t.n DESC, t.anime_id) AS rank
  FROM (SELECT DISTINCT user_id FROM later) u, titles t
  WHERE NOT EXISTS (SELECT 1 FROM rated r WHERE r.user_id = u.user_id AND r.anime_id = t.anime_id)),
lists AS (SELECT 'model' AS method, user_id, anime_id, rank FROM model WHERE user_id IN (SELECT user_id FROM later)
          UNION ALL SELECT 'popular', user_id, anime_id, rank FROM popular),
grid AS (SELECT * FROM (VALUES ('model'), ('popular')) m(method), (VALUES (5), (10), (20)) k(k)),
facts AS (SELECT method, k, count(*) AS rows, count(l.rating) AS hits, avg(l.rating) AS mean_hit_rating
          FROM grid JOIN lists USING (method) LEFT JOIN later l USING (user_id, anime_id) WHERE rank <= k GROUP BY 1, 2)
SELECT method, k, (SELECT count(DISTINCT user_id) FROM later) AS users, coalesce(hits, 0) AS hits, hits / rows AS precision,
       coalesce(hits, 0) / nullif((SELECT count(*) FROM later), 0) AS recall, mean_hit_rating
FROM grid LEFT JOIN facts USING (method, k)"""

SAVED_MODEL_ON_NEW_RATINGS_SQL = f"""WITH writes AS (
  SELECT w.*, written_at FROM ({DECODE_RATING_RECORDS_SQL}) w JOIN (SELECT DISTINCT seq, written_at FROM rating_records) USING (seq)),
latest AS (SELECT user_id, anime_id, arg_max(rating, seq) AS rating, arg_max(written_at, seq) AS written_at FROM writes GROUP BY 1, 2),
test AS (SELECT * FROM latest WHERE written_at >= TIMESTAMPTZ '2024-03-16 00:00:00+00'),
train AS (
  SELECT user_id, anime_id FROM latest WHERE written_at < TIMESTAMPTZ '2024-03-16 00:00:00+00'
  UNION SELECT user_id, anime_id FROM user_scores s
  WHERE anime_id IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating)
    AND NOT EXISTS (SELECT 1 FROM latest l WHERE l.user_id = s.user_id AND l.anime_id = s.anime_id))
SELECT count(*) AS n, sqrt(avg(pow(list_dot_product(CAST(u.features AS DOUBLE[]), CAST(v.features AS DOUBLE[])) - rating, 2))) AS rmse
FROM test JOIN user_factors u USING (user_id) JOIN item_factors v USING (anime_id)
WHERE user_id IN (SELECT user_id FROM train) AND anime_id IN (SELECT anime_id FROM train)"""
