"""Feature jobs: fit specs, apply them to profiles, titles and newcomers, build model inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ratewise.functions import vectors
from ratewise.functions.randomness import unit_draw_sql
from ratewise.operators import cleaning, features
from ratewise.operators.indexing import frequency_index
from ratewise.operators.models import shuffled_positions, split_labels
from ratewise.operators.topk import spread
from ratewise.plans.common import clean_ratings, log, store, tables
from ratewise.session import run_dir, write_table

USER_SPEC_FEATURES = ["gender", "birthday", "days_watched", "completed", "episodes_watched", "mean_score"]
ITEM_SPEC_FEATURES = [
    "genres", "type", "status", "source", "studios", "score", "episodes", "premiered", "duration",
    "favorites", "members",
]


def _user_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.user_inputs(cleaning.profiles(tables(spark, data_dir).user_details))


def _item_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    parsed = cleaning.parsed_catalog(tables(spark, data_dir).anime_catalog)
    return features.item_inputs(parsed)


def fit_user_feature_spec(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the user spec (gender vocabulary, bounds in raw units) and store it for serving."""
    rows = features.fit_user_spec(spark, _user_inputs(spark, data_dir))
    return store(spark, features.spec_frame(spark, rows), "fit_user_feature_spec")


def fit_item_feature_spec(spark: SparkSession, data_dir: str, min_support: int = 100) -> DataFrame:
    """Fit the title spec (vocabularies at their support, bounds) and store it for serving."""
    inputs = _item_inputs(spark, data_dir).filter(F.col("type").isNotNull())
    rows = features.fit_item_spec(spark, inputs, min_support)
    return store(spark, features.spec_frame(spark, rows), "fit_item_feature_spec")


def _spec_rows(spark: SparkSession, data_dir: str, names: list[str]) -> list[features.SpecRow]:
    return [r for r in features.read_spec(tables(spark, data_dir).embed_spec) if r.feature in names]


def user_feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The saved spec applied to every profile, one row per user and spec slot."""
    rows = _spec_rows(spark, data_dir, USER_SPEC_FEATURES)
    return features.apply_long(_user_inputs(spark, data_dir), "user_id", rows)


def item_feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The saved spec applied to every catalog title, one row per title and spec slot."""
    rows = _spec_rows(spark, data_dir, ITEM_SPEC_FEATURES)
    return features.apply_long(_item_inputs(spark, data_dir), "anime_id", rows)


def packed_user_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each profile's scaled features packed into one vector in slot order, missing values as 0."""
    rows = _spec_rows(spark, data_dir, USER_SPEC_FEATURES)
    return features.pack(_user_inputs(spark, data_dir), "user_id", rows)


def embed_users(history: DataFrame, profiles: DataFrame, spec: list[features.SpecRow]) -> DataFrame:
    """Feature rows for users' rating histories with a saved spec.

    ``history`` is ``user_id, anime_id, rating``; one row per rated title
    with the centred rating and the user's scaled profile features, in the
    spec's column order. Users without a profile keep NULL features.
    """
    center = next((r for r in spec if r.kind == "center"), None)
    user_rows = [r for r in spec if r.feature in USER_SPEC_FEATURES]
    out_cols = features.column_names(user_rows)
    means = history.groupBy("user_id").agg(F.avg("rating").alias("_user_mean"))
    inputs = features.user_inputs(profiles).withColumn("_profile_mean", F.col("mean_score"))
    scaled = inputs.select(
        "user_id", "_profile_mean", *[features.feature_value(r).alias(n) for r, n in zip(user_rows, out_cols)]
    )
    joined = history.join(means, "user_id").join(scaled, "user_id", "left")
    onehots = {n for r, n in zip(user_rows, out_cols) if r.kind == "onehot"}
    return joined.select(
        "user_id",
        "anime_id",
        features.centered_rating(joined, center).alias("rating"),
        *[
            F.coalesce(F.col(c), F.lit(0.0)).cast("int").alias(c) if c in onehots else F.col(c)
            for c in out_cols
        ],
    )


def embed_new_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Featurise newcomers' histories with the saved spec and store the rows."""
    t = tables(spark, data_dir)
    history = (
        t.newcomer_ratings.filter(F.col("rating").isNotNull())
        .groupBy("user_id", "anime_id")
        .agg(F.avg("rating").alias("rating"))
    )
    spec = features.read_spec(t.embed_spec)
    rows = embed_users(history, cleaning.profiles(t.user_details), spec)
    return store(spark, rows, "embed_new_users")


def fit_wide_specs(spark: SparkSession, data_dir: str, spec_dir: str, min_support: int = 100) -> None:
    """Fit the user and the title spec of the wide table on all profiles and titles, and save them in ``spec_dir``."""
    features.save_spec(features.spec_frame(spark, features.fit_user_spec(spark, _user_inputs(spark, data_dir))), f"{spec_dir}/user_spec")
    titles = _item_inputs(spark, data_dir).filter(F.col("type").isNotNull())
    features.save_spec(features.spec_frame(spark, features.fit_item_spec(spark, titles, min_support)), f"{spec_dir}/item_spec")


def wide_rows(spark: SparkSession, data_dir: str, ratings: DataFrame, spec_dir: str, how: str = "inner") -> DataFrame:
    """Each rating with the user and title features of the specs saved in ``spec_dir``, in their order.

    Ratings are centred on the profile's mean score, or on the mean of the
    user's ratings if the profile has none. A join ``how`` of ``left`` keeps
    ratings without a profile or a title, with NULL features.
    """
    user_spec, item_spec = (features.read_spec(features.load_spec(spark, f"{spec_dir}/{s}_spec")) for s in ("user", "item"))
    user_rows = [r for r in user_spec if r.kind != "center"]
    users_in = _user_inputs(spark, data_dir)
    items_in = _item_inputs(spark, data_dir).filter(F.col("type").isNotNull())
    user_wide = features.apply_wide(users_in, "user_id", user_rows, F.col("mean_score").alias("_profile_mean"))
    # One exchange by user serves the means and both joins, and keeps the many columns from being built in a few tasks.
    ratings = spread(ratings, "user_id")
    means = ratings.groupBy("user_id").agg(F.avg("rating").alias("_user_mean"))
    joined = ratings.join(means, "user_id").join(user_wide, "user_id", how).join(
        features.apply_wide(items_in, "anime_id", item_spec), "anime_id", how)
    names = features.column_names(user_rows) + features.column_names(item_spec)
    return joined.select("anime_id", "user_id", *names, features.centered_rating(joined, user_spec[0]).alias("rating"))


def wide_training_table(spark: SparkSession, data_dir: str, min_support: int = 100) -> DataFrame:
    """Clean ratings joined with scaled one-hot user and title features, plus the fitted specs.

    The specs are stored next to the table, so the same columns can be
    produced at serving time. Ratings without both a profile and a catalog
    row drop out.
    """
    out = run_dir(spark, "wide_training_table")
    fit_wide_specs(spark, data_dir, out, min_support)
    return write_table(wide_rows(spark, data_dir, clean_ratings(spark, data_dir), out), f"{out}/table")


def newcomer_wide_rows(spark: SparkSession, data_dir: str, spec_dir: str | None = None) -> DataFrame:
    """Newcomers' ratings with the features a model trained on the wide table expects, packed into one array.

    ``spec_dir`` holds the specs saved with the training table; without it
    they are fitted and saved first. The flat table, with the training
    table's columns in its order, is written beside the result.
    """
    out = run_dir(spark, "newcomer_wide_rows")
    if spec_dir is None:
        fit_wide_specs(spark, data_dir, out)
    history = cleaning.clean_ratings(tables(spark, data_dir).newcomer_ratings)
    flat = write_table(wide_rows(spark, data_dir, history, spec_dir or out, "left"), f"{out}/table")
    values = [F.col(c).cast("double") for c in flat.columns if c not in ("anime_id", "user_id", "rating")]
    return flat.select("user_id", "anime_id", F.array(*values).alias("features"), "rating")


def training_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense user and title indexes (most active first) and the rating scaled to 0-1.

    The id-to-index maps are stored next to the examples for reverse lookup.
    """
    out = run_dir(spark, "training_examples")
    ratings = write_table(clean_ratings(spark, data_dir), f"{out}/clean")
    users = write_table(frequency_index(ratings, "user_id", "user_index"), f"{out}/user_index")
    items = write_table(frequency_index(ratings, "anime_id", "item_index"), f"{out}/item_index")
    examples = ratings.join(users.select("user_id", "user_index"), "user_id").join(
        items.select("anime_id", "item_index"), "anime_id"
    )
    return write_table(
        examples.select(
            "user_id", "anime_id", "user_index", "item_index",
            ((F.col("rating") - F.lit(1.0)) / F.lit(9.0)).alias("label"),
        ),
        f"{out}/examples",
    )


def neural_training_vectors(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Every clean rating with its user's and its title's vector, a 0-1 label and a train or test mark.

    The vectors hold the saved spec's values in slot order, unclipped; users
    without a profile and titles outside the catalog get zeros, so no rating
    is lost. How many vectors hold a value outside 0 to 1 is counted while
    the table is written, logged, and stored next to it as ``report``.
    """
    out = run_dir(spark, "neural_training_vectors")
    rows = split_labels(clean_ratings(spark, data_dir), {"train": 0.8, "test": 0.2}, seed, salt="neural")
    sides = (("anime_id", "title_vector", _item_inputs(spark, data_dir), ITEM_SPEC_FEATURES),
             ("user_id", "user_vector", _user_inputs(spark, data_dir), USER_SPEC_FEATURES))
    for key, name, inputs, names in sides:
        spec = _spec_rows(spark, data_dir, names)
        packed = features.pack(inputs, key, spec).withColumnRenamed("features", name)
        rows = rows.join(packed, key, "left").withColumn(name, F.coalesce(name, F.lit([0.0] * len(spec)).cast("array<double>")))
    seen = Observation("vectors outside 0 to 1")
    rows = rows.select("user_id", "anime_id", "user_vector", "title_vector", ((F.col("rating") - F.lit(1.0)) / F.lit(9.0)).alias("label"), "split").observe(
        seen, F.count(F.lit(1)).alias("ratings"), *[F.count_if(vectors.out_of_range(c)).alias(c) for c in ("user_vector", "title_vector")])
    table = write_table(rows, f"{out}/table")
    report = seen.get
    log.info("neural_training_vectors: %d ratings; values outside 0 to 1 in %d user and %d title vectors",
             report["ratings"], report["user_vector"], report["title_vector"])
    write_table(spark.createDataFrame([tuple(report.values())], ", ".join(f"{c} bigint" for c in report)), f"{out}/report")
    return table


def shuffled_training_batches(spark: SparkSession, data_dir: str, size: int = 1000, seed: int = 100) -> DataFrame:
    """The training examples in a repeatable random order, cut into batches of ``size`` rows and stored in that order."""
    placed = shuffled_positions(training_examples(spark, data_dir), "position", seed)
    return store(spark, placed.withColumn("batch", F.floor(F.col("position") / F.lit(size))), "shuffled_training_batches")


# Reference SQL (DuckDB, tables registered as views under their names).

_PROFILES = "profiles AS (SELECT DISTINCT * FROM user_details)"
_BIRTHDAY = (
    "CASE WHEN regexp_full_match(split_part(birthday, 'T', 1), '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
    "THEN epoch(TRY_CAST(split_part(birthday, 'T', 1) AS DATE)) END"
)


def _scaled(x: str) -> str:
    return f"({x} - s.lo) / nullif(s.hi - s.lo, 0)"


_USER_VALUE = f"""CASE
  WHEN s.kind = 'onehot' AND s.feature = 'gender' THEN CASE WHEN p.gender = s.token THEN 1.0 ELSE 0.0 END
  WHEN s.feature = 'birthday' THEN {_scaled(_BIRTHDAY)}
  WHEN s.kind = 'logminmax' THEN {_scaled("log10(CASE s.feature WHEN 'days_watched' THEN p.days_watched WHEN 'completed' THEN p.completed WHEN 'episodes_watched' THEN p.episodes_watched END + 1)")}
  WHEN s.feature = 'mean_score' THEN {_scaled("p.mean_score")}
END"""

USER_FEATURE_ROWS_SQL = f"""WITH {_PROFILES}
SELECT p.mal_id AS user_id, s.slot, CAST({_USER_VALUE} AS DOUBLE) AS value
FROM profiles p, embed_spec s
WHERE s.feature IN ('gender', 'birthday', 'days_watched', 'completed', 'episodes_watched', 'mean_score')"""

PACKED_USER_VECTORS_SQL = f"""WITH {_PROFILES},
v AS (SELECT p.mal_id AS user_id, s.slot, CAST({_USER_VALUE} AS DOUBLE) AS value
      FROM profiles p, embed_spec s
      WHERE s.feature IN ('gender', 'birthday', 'days_watched', 'completed', 'episodes_watched', 'mean_score'))
SELECT user_id, list(CASE WHEN value IS NULL OR isnan(value) THEN 0.0 ELSE value END ORDER BY slot) AS features
FROM v GROUP BY user_id"""

EMBED_NEW_USERS_SQL = f"""WITH {_PROFILES},
h AS (SELECT user_id, anime_id, avg(rating) AS rating FROM newcomer_ratings WHERE rating IS NOT NULL GROUP BY 1, 2),
m AS (SELECT user_id, avg(rating) AS own FROM h GROUP BY user_id),
sp AS (SELECT feature, token, lo, hi FROM embed_spec)
SELECT h.user_id, h.anime_id,
  h.rating - CASE WHEN p.mean_score IS NOT NULL AND p.mean_score > 0 THEN p.mean_score ELSE m.own END AS rating,
  CAST(coalesce(p.gender = 'Male', false) AS INTEGER) AS gender_male,
  CAST(coalesce(p.gender = 'Female', false) AS INTEGER) AS gender_female,
  CAST(coalesce(p.gender = 'Non-Binary', false) AS INTEGER) AS gender_non_binary,
  ({_BIRTHDAY} - b.lo) / nullif(b.hi - b.lo, 0) AS birthday,
  (log10(p.days_watched + 1) - d.lo) / nullif(d.hi - d.lo, 0) AS days_watched,
  (log10(p.completed + 1) - c.lo) / nullif(c.hi - c.lo, 0) AS completed,
  (log10(p.episodes_watched + 1) - e.lo) / nullif(e.hi - e.lo, 0) AS episodes_watched,
  (p.mean_score - ms.lo) / nullif(ms.hi - ms.lo, 0) AS mean_score
FROM h JOIN m USING (user_id) LEFT JOIN profiles p ON p.mal_id = h.user_id,
  (SELECT * FROM sp WHERE feature = 'birthday') b, (SELECT * FROM sp WHERE feature = 'days_watched') d,
  (SELECT * FROM sp WHERE feature = 'completed') c, (SELECT * FROM sp WHERE feature = 'episodes_watched') e,
  (SELECT * FROM sp WHERE feature = 'mean_score') ms"""

TRAINING_EXAMPLES_SQL = """WITH clean AS (
  SELECT user_id, anime_id, avg(rating) AS rating FROM user_scores
  WHERE user_id IS NOT NULL AND anime_id IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating)
  GROUP BY user_id, anime_id),
u AS (SELECT user_id, CAST(row_number() OVER (ORDER BY count(*) DESC, user_id) - 1 AS INTEGER) AS user_index
      FROM clean GROUP BY user_id),
i AS (SELECT anime_id, CAST(row_number() OVER (ORDER BY count(*) DESC, anime_id) - 1 AS INTEGER) AS item_index
      FROM clean GROUP BY anime_id)
SELECT c.user_id, c.anime_id, u.user_index, i.item_index, (c.rating - 1) / 9 AS label
FROM clean c JOIN u USING (user_id) JOIN i USING (anime_id)"""

FIT_USER_FEATURE_SPEC_SQL = f"""WITH {_PROFILES},
b AS (SELECT CAST({_BIRTHDAY} AS DOUBLE) AS birthday, gender, days_watched, completed, episodes_watched, mean_score
      FROM profiles),
rows AS (
  SELECT 0 AS ord, 'rating' AS feature, 'center' AS kind, 'profile' AS token, CAST(NULL AS DOUBLE) AS lo,
         CAST(NULL AS DOUBLE) AS hi
  UNION ALL SELECT DISTINCT 1, 'gender', 'onehot', gender, NULL, NULL FROM b
            WHERE gender IN ('Male', 'Female', 'Non-Binary')
  UNION ALL SELECT 2, 'birthday', 'minmax', NULL, min(birthday), max(birthday) FROM b
  UNION ALL SELECT 3, 'days_watched', 'logminmax', NULL, min(log10(days_watched + 1)), max(log10(days_watched + 1)) FROM b
  UNION ALL SELECT 4, 'completed', 'logminmax', NULL, min(log10(completed + 1)), max(log10(completed + 1)) FROM b
  UNION ALL SELECT 5, 'episodes_watched', 'logminmax', NULL, min(log10(episodes_watched + 1)),
                   max(log10(episodes_watched + 1)) FROM b
  UNION ALL SELECT 6, 'mean_score', 'minmax', NULL, min(mean_score), max(mean_score) FROM b)
SELECT CAST(row_number() OVER (ORDER BY ord, token) - 1 AS INTEGER) AS slot, feature, kind, token, lo, hi FROM rows"""


def _item_sql_parts() -> tuple[str, str]:
    from ratewise.plans.profile import _CATALOG, _CATALOG_NULLED, _DURATION, _PREMIERED

    def tokens(c: str) -> str:
        return (
            f"SELECT anime_id, '{c}' AS feature, trim(t.tag, ' ') AS token FROM nulled, "
            f"unnest(string_split({c}, ',')) AS t(tag) WHERE trim(t.tag, ' ') <> ''"
        )

    single = " UNION ALL ".join(
        f"SELECT anime_id, '{c}' AS feature, {c} AS token FROM nulled WHERE {c} IS NOT NULL"
        for c in ("type", "status", "source")
    )
    lists = " UNION ALL ".join(tokens(c) for c in ("genres", "producers", "licensors", "studios"))
    values = (
        f"vals AS (SELECT anime_id, TRY_CAST(score AS DOUBLE) AS score, TRY_CAST(episodes AS DOUBLE) AS episodes, "
        f"{_PREMIERED} AS premiered, CAST({_DURATION} AS DOUBLE) AS duration, CAST(favorites AS DOUBLE) AS favorites, "
        f"TRY_CAST(scored_by AS DOUBLE) AS scored_by, CAST(members AS DOUBLE) AS members, "
        f"genres, studios, type, status, source FROM nulled)"
    )
    return f"{_CATALOG}, {_CATALOG_NULLED}, toks AS ({lists} UNION ALL {single}), {values}", values


def _fit_item_sql() -> str:
    head, _ = _item_sql_parts()
    order = {"genres": 0, "type": 1, "status": 2, "producers": 3, "licensors": 4, "studios": 5, "source": 6}
    case = "CASE feature " + " ".join(f"WHEN '{k}' THEN {v}" for k, v in order.items()) + " END"
    minmax = " UNION ALL ".join(
        f"SELECT {10 + i} AS ord, '{c}' AS feature, 'minmax' AS kind, NULL AS token, min({c}) AS lo, max({c}) AS hi "
        f"FROM vals WHERE type IS NOT NULL"
        for i, c in enumerate(("score", "episodes", "premiered", "duration"))
    )
    logs = " UNION ALL ".join(
        f"SELECT {20 + i}, '{c}', 'logminmax', NULL, min(log10({c} + 1)), max(log10({c} + 1)) FROM vals "
        f"WHERE type IS NOT NULL"
        for i, c in enumerate(("favorites", "scored_by", "members"))
    )
    return f"""WITH {head},
kept AS (SELECT feature, token, count(DISTINCT anime_id) AS titles FROM toks
         WHERE anime_id IN (SELECT anime_id FROM nulled WHERE type IS NOT NULL) GROUP BY 1, 2),
rows AS (
  SELECT {case} AS ord, feature, 'onehot' AS kind, token, CAST(NULL AS DOUBLE) AS lo, CAST(NULL AS DOUBLE) AS hi
  FROM kept WHERE feature IN ('genres', 'type', 'status') OR titles >= 100
  UNION ALL {minmax} UNION ALL {logs})
SELECT CAST(row_number() OVER (ORDER BY ord, token) - 1 AS INTEGER) AS slot, feature, kind, token, lo, hi FROM rows"""


FIT_ITEM_FEATURE_SPEC_SQL = _fit_item_sql()


def _item_rows_sql() -> str:
    head, _ = _item_sql_parts()
    x = (
        "CASE s.feature WHEN 'score' THEN v.score WHEN 'episodes' THEN v.episodes WHEN 'premiered' THEN v.premiered "
        "WHEN 'duration' THEN v.duration WHEN 'favorites' THEN v.favorites WHEN 'members' THEN v.members END"
    )
    return f"""WITH {head}
SELECT v.anime_id, s.slot, CAST(CASE
  WHEN s.kind = 'onehot' THEN CASE WHEN EXISTS (
      SELECT 1 FROM toks t WHERE t.anime_id = v.anime_id AND t.feature = s.feature AND t.token = s.token)
    THEN 1.0 ELSE 0.0 END
  WHEN s.kind = 'minmax' THEN ({x} - s.lo) / nullif(s.hi - s.lo, 0)
  WHEN s.kind = 'logminmax' THEN (log10({x} + 1) - s.lo) / nullif(s.hi - s.lo, 0)
END AS DOUBLE) AS value
FROM vals v, embed_spec s
WHERE s.feature IN ({", ".join(f"'{f}'" for f in ITEM_SPEC_FEATURES)})"""


ITEM_FEATURE_ROWS_SQL = _item_rows_sql()


def _packed_sql(rows_sql: str, key: str) -> str:
    value = "CASE WHEN value IS NULL OR isnan(value) THEN 0.0 ELSE value END"
    return f"SELECT {key}, list({value} ORDER BY slot) AS v FROM ({rows_sql}) GROUP BY {key}"


def _zeros_sql(names: list[str]) -> str:
    listed = ", ".join(f"'{n}'" for n in names)
    return f"(SELECT list(CAST(0 AS DOUBLE)) FROM embed_spec WHERE feature IN ({listed}))"


NEURAL_TRAINING_VECTORS_SQL = f"""WITH clean AS (
  SELECT user_id, anime_id, avg(rating) AS rating FROM user_scores
  WHERE user_id IS NOT NULL AND anime_id IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating)
  GROUP BY user_id, anime_id),
u AS ({_packed_sql(USER_FEATURE_ROWS_SQL, "user_id")}),
t AS ({_packed_sql(ITEM_FEATURE_ROWS_SQL, "anime_id")})
SELECT c.user_id, c.anime_id, coalesce(u.v, {_zeros_sql(USER_SPEC_FEATURES)}) AS user_vector,
       coalesce(t.v, {_zeros_sql(ITEM_SPEC_FEATURES)}) AS title_vector, (rating - 1) / 9 AS label,
       CASE WHEN {unit_draw_sql("neural:42", "c.user_id", "c.anime_id")} < 0.8 THEN 'train' ELSE 'test' END AS split
FROM clean c LEFT JOIN u USING (user_id) LEFT JOIN t USING (anime_id)"""

SHUFFLED_TRAINING_BATCHES_SQL = f"""WITH placed AS (
  SELECT *, row_number() OVER (ORDER BY {unit_draw_sql("order:100", "user_id", "anime_id")}, user_id, anime_id) - 1 AS position
  FROM ({TRAINING_EXAMPLES_SQL}))
SELECT *, position // 1000 AS batch FROM placed"""
