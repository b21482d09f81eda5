"""Jobs over the key-value write log of rating updates and key-value exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ratewise.functions import records, vectors
from ratewise.operators import cleaning
from ratewise.operators.indexing import dense_index
from ratewise.plans.common import clean_ratings, log, store, tables

SNAPSHOT_EPOCH = 1710547200  # 2024-03-16 00:00:00 UTC


def decode_rating_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rating rows from the write log, each write once; skipped records are counted."""
    raw = tables(spark, data_dir).rating_records
    flagged = records.with_decoded(raw)
    counts = flagged.agg(
        F.count(F.lit(1)).alias("records"), F.count_if(~F.col("valid")).alias("skipped")
    ).first()
    log.info("decode_rating_records: %d records, %d skipped", counts["records"], counts["skipped"])
    return (
        flagged.filter(F.col("valid"))
        .select("seq", "user_id", "anime_id", "rating")
        .dropDuplicates(["seq"])
    )


def latest_writes(decoded: DataFrame) -> DataFrame:
    """Per (user, title), the rating of the write with the largest ``seq``, and what else ``decoded`` says of it.

    ``max_by`` is a partial aggregate, so repeated writes of a hot key
    collapse on the map side before the shuffle.
    """
    others = [c for c in decoded.columns if c not in ("user_id", "anime_id", "rating", "seq")]
    return decoded.groupBy("user_id", "anime_id").agg(
        F.max_by("rating", "seq").alias("rating"), F.max("seq").alias("seq"), *[F.max_by(c, "seq").alias(c) for c in others]
    )


def merge_ratings(clean: DataFrame, decoded: DataFrame) -> DataFrame:
    """Clean ratings updated by decoded writes; the latest write wins (``last_seq`` NULL if none).

    Other columns of ``decoded`` come along, NULL for ratings that no write changed.
    """
    latest = latest_writes(decoded).withColumnsRenamed({"rating": "_w", "seq": "last_seq"})
    others = [c for c in latest.columns if c not in ("user_id", "anime_id", "_w", "last_seq")]
    return clean.join(latest, ["user_id", "anime_id"], "full").select(
        "user_id", "anime_id", F.coalesce(F.col("_w"), F.col("rating")).alias("rating"), "last_seq", *others
    )


def upsert_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge decoded rating writes into the clean ratings and store the merged table."""
    decoded = records.decode(tables(spark, data_dir).rating_records)
    return store(spark, merge_ratings(clean_ratings(spark, data_dir), decoded), "upsert_ratings")


def new_record_keys(spark: SparkSession, data_dir: str, snapshot_epoch: int = SNAPSHOT_EPOCH) -> DataFrame:
    """Keys present now that were absent from the snapshot taken at ``snapshot_epoch``."""
    log_rows = tables(spark, data_dir).rating_records
    before = log_rows.filter(F.unix_seconds("written_at") < F.lit(snapshot_epoch)).select("key")
    return log_rows.select("key").subtract(before)


def entity_records(df: DataFrame, prefix: str, id_col: str) -> DataFrame:
    """One ``<prefix>:<id>`` key per row with a map of its other non-NULL fields as text."""
    pairs = []
    for f in df.schema.fields:
        if f.name == id_col:
            continue
        value = F.col(f.name) if isinstance(f.dataType, StringType) else F.col(f.name).cast("string")
        pairs += [F.lit(f.name), value]
    fields = F.map_filter(F.create_map(*pairs), lambda k, v: v.isNotNull())
    return df.select(
        F.concat(F.lit(prefix + ":"), F.col(id_col).cast("string")).alias("key"), fields.alias("fields")
    )


def export_entity_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every title and user as a key-value record, stored as a table."""
    t = tables(spark, data_dir)
    titles = entity_records(cleaning.dedupe_by_key(t.anime_catalog, "anime_id"), "anime", "anime_id")
    users = entity_records(cleaning.dedupe_by_key(t.user_details, "mal_id"), "user", "mal_id")
    return store(spark, titles.unionByName(users), "export_entity_records")


def invalid_factor_vectors(spark: SparkSession, data_dir: str, rank: int = 10) -> DataFrame:
    """Factor vectors of the wrong length or with NULL, NaN, infinite or negative elements."""
    t = tables(spark, data_dir)
    users = t.user_factors.filter(vectors.invalid_vector("features", rank)).select(
        F.lit("user").alias("side"), F.col("user_id").alias("id")
    )
    items = t.item_factors.filter(vectors.invalid_vector("features", rank)).select(
        F.lit("item").alias("side"), F.col("anime_id").alias("id")
    )
    return users.unionByName(items)


def assign_new_user_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model ids for newcomers: the largest rating user id plus their position by user id."""
    t = tables(spark, data_dir)
    top = t.user_scores.agg(F.max("user_id").alias("m")).first()["m"] or 0
    newcomers = t.newcomer_ratings.select("user_id").distinct()
    indexed = dense_index(newcomers, ["user_id"], "_k")
    return indexed.select("user_id", (F.lit(top) + F.col("_k").cast("bigint") + F.lit(1)).alias("new_id"))


# Reference SQL (DuckDB, tables registered as views under their names).

_VALID = r"""valid AS (
  SELECT seq, TRY_CAST(split_part(key, '_', 1) AS BIGINT) AS user_id,
         TRY_CAST(split_part(key, '_', 2) AS BIGINT) AS anime_id,
         TRY_CAST(trim(value, ' ') AS DOUBLE) AS rating
  FROM rating_records
  WHERE regexp_full_match(key, '[0-9]+_[0-9]+')
    AND regexp_full_match(trim(value, ' '), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
    AND isfinite(TRY_CAST(trim(value, ' ') AS DOUBLE))
    AND TRY_CAST(split_part(key, '_', 1) AS BIGINT) IS NOT NULL
    AND TRY_CAST(split_part(key, '_', 2) AS BIGINT) IS NOT NULL)"""

DECODE_RATING_RECORDS_SQL = f"WITH {_VALID} SELECT DISTINCT seq, user_id, anime_id, rating FROM valid"

UPSERT_RATINGS_SQL = f"""WITH {_VALID},
clean AS (SELECT user_id, anime_id, avg(rating) AS rating FROM user_scores
          WHERE user_id IS NOT NULL AND anime_id IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating)
          GROUP BY user_id, anime_id),
latest AS (SELECT user_id, anime_id, arg_max(rating, seq) AS rating, max(seq) AS last_seq FROM valid GROUP BY 1, 2)
SELECT coalesce(l.user_id, c.user_id) AS user_id, coalesce(l.anime_id, c.anime_id) AS anime_id,
       coalesce(l.rating, c.rating) AS rating, l.last_seq
FROM clean c FULL OUTER JOIN latest l ON c.user_id = l.user_id AND c.anime_id = l.anime_id"""

NEW_RECORD_KEYS_SQL = """SELECT DISTINCT key FROM rating_records
EXCEPT SELECT key FROM rating_records WHERE written_at < TIMESTAMPTZ '2024-03-16 00:00:00+00'"""

INVALID_FACTOR_VECTORS_SQL = """SELECT 'user' AS side, user_id AS id FROM user_factors
WHERE features IS NULL OR len(features) <> 10
   OR len(list_filter(features, lambda x: x IS NULL OR isnan(x) OR isinf(x) OR x < 0)) > 0
UNION ALL
SELECT 'item', anime_id FROM item_factors
WHERE features IS NULL OR len(features) <> 10
   OR len(list_filter(features, lambda x: x IS NULL OR isnan(x) OR isinf(x) OR x < 0)) > 0"""

ASSIGN_NEW_USER_IDS_SQL = """WITH n AS (SELECT DISTINCT user_id FROM newcomer_ratings)
SELECT user_id, (SELECT max(user_id) FROM user_scores) + row_number() OVER (ORDER BY user_id) AS new_id FROM n"""
