"""Cleaning and profiling jobs over the raw ratings dump, profiles and catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ratewise.operators import cleaning, profiling, ranking
from ratewise.operators.models import split_labels
from ratewise.plans.common import catalog_rows, clean_ratings as _clean, log, store, tables
from ratewise.plans.sampling import SPLIT_WEIGHTS, TRAIN_TEST_SPLIT_SQL
from ratewise.session import run_dir, write_table
from ratewise.sources.csv import import_csv

PROFILE_COUNTERS = ["days_watched", "mean_score", "completed", "episodes_watched"]
ALL_COUNTERS = [
    "days_watched", "mean_score", "watching", "completed", "on_hold", "dropped",
    "plan_to_watch", "total_entries", "rewatched", "episodes_watched",
]
RATING_GRID = [round(1.0 + i / 10, 1) for i in range(91)]
LIST_COLUMNS = ["genres", "producers", "licensors", "studios"]


def _stored_clean(spark: SparkSession, data_dir: str, job: str) -> DataFrame:
    """Clean ratings written once, for profiles that scan them more than once."""
    return write_table(_clean(spark, data_dir), f"{run_dir(spark, job)}/clean_ratings")


def clean_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the ratings dump, report total and eligible rows, and store the result."""
    scores = tables(spark, data_dir).user_scores
    counts = cleaning.row_counts(scores).first()
    log.info("clean_ratings: %d rows, %d eligible", counts["rows"], counts["eligible"])
    return store(spark, cleaning.clean_ratings(scores), "clean_ratings")


def clean_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw catalog into typed columns and store it."""
    return store(spark, cleaning.clean_catalog(tables(spark, data_dir).anime_catalog), "clean_catalog")


def clean_user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw profiles (gender, epoch days, counters) and store them."""
    return store(spark, cleaning.clean_profiles(tables(spark, data_dir).user_details), "clean_user_profiles")


def popular_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog titles with at least 50 members."""
    return cleaning.popular_titles(tables(spark, data_dir).anime_catalog, 50)


def ratings_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: rows, eligible rows, distinct users, titles and pairs, rating range, sparsity."""
    scores = tables(spark, data_dir).user_scores
    counts = cleaning.row_counts(scores)
    clean = cleaning.clean_ratings(scores)
    dims = clean.agg(
        F.count_distinct("user_id").alias("users"),
        F.count_distinct("anime_id").alias("titles"),
        F.count(F.lit(1)).alias("pairs"),
        F.min("rating").alias("min_rating"),
        F.max("rating").alias("max_rating"),
    )
    c, d = counts.first(), dims.first()
    users, titles, pairs = d["users"], d["titles"], d["pairs"]
    sparsity = None if not users or not titles else 1.0 - pairs / (users * titles)
    pct = None if not c["rows"] else 100.0 * c["eligible"] / c["rows"]
    return spark.createDataFrame(
        [(c["rows"], c["eligible"], pct, users, titles, pairs, d["min_rating"], d["max_rating"], sparsity)],
        "rows bigint, eligible bigint, eligible_pct double, users bigint, titles bigint, pairs bigint, "
        "min_rating double, max_rating double, sparsity double",
    )


def column_fill_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing count and fill rate of every column of the ratings dump, profiles and catalog."""
    t = tables(spark, data_dir)
    parts = [
        profiling.fill_rates(t.user_scores, "user_scores"),
        profiling.fill_rates(t.user_details, "user_details"),
        profiling.fill_rates(t.anime_catalog, "anime_catalog"),
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def catalog_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles per value of type, status, source and age rating, missing values included."""
    cat = cleaning.catalog(tables(spark, data_dir).anime_catalog)
    return profiling.value_counts(cat, ["type", "status", "source", "age_rating"])


def _catalog_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.parsed_catalog(tables(spark, data_dir).anime_catalog)


def tag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles per tag of the catalog's list columns."""
    return profiling.tag_counts(_catalog_lists(spark, data_dir), LIST_COLUMNS)


def tag_support_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vocabulary size of each list column at minimum supports 30, 50, 100, 150 and 200."""
    tags = profiling.tag_counts(_catalog_lists(spark, data_dir), LIST_COLUMNS)
    return profiling.support_sweep(tags, LIST_COLUMNS, [30, 50, 100, 150, 200])


def rating_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, stddev, range, median and mode of the clean rating and main profile counters."""
    t = tables(spark, data_dir)
    rating = profiling.describe(_stored_clean(spark, data_dir, "rating_describe"), ["rating"])
    counters = profiling.describe(cleaning.profiles(t.user_details), PROFILE_COUNTERS)
    return rating.unionByName(counters)


def profile_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact quantiles of profile counters at 0.1, 0.25, 0.5, 0.75 and 0.9."""
    prof = cleaning.profiles(tables(spark, data_dir).user_details)
    return profiling.exact_quantiles(prof, PROFILE_COUNTERS, [0.1, 0.25, 0.5, 0.75, 0.9])


def approx_rating_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percentiles 1..99 of every stored valid rating, from a sketch with rank error under 1%."""
    scores = tables(spark, data_dir).user_scores
    probs = [round(i / 100, 2) for i in range(1, 100)]
    return profiling.approx_quantiles(scores, "rating", probs, accuracy=10000)


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot numbers of profile counters."""
    prof = cleaning.profiles(tables(spark, data_dir).user_details)
    return profiling.box_stats(prof, PROFILE_COUNTERS)


def histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty equal-width bins of the clean rating and the profile counters."""
    prof = cleaning.profiles(tables(spark, data_dir).user_details)
    ratings = _stored_clean(spark, data_dir, "histograms")
    return profiling.histograms(spark, [(ratings, ["rating"]), (prof, PROFILE_COUNTERS)], 20)


def density_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian kernel density of the clean ratings on the grid 1.0, 1.1, ..., 10.0."""
    return profiling.kernel_density(_stored_clean(spark, data_dir, "density_estimates"), "rating", RATING_GRID).select("x", "density")


def split_rating_density(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Rating density of the train, validation and test splits on a common grid, to see whether they are alike."""
    labelled = split_labels(_stored_clean(spark, data_dir, "split_rating_density"), SPLIT_WEIGHTS, seed)
    return profiling.kernel_density(labelled, "rating", RATING_GRID, ("split",))


def unfinished_list_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each user leaves unfinished: a weighted sum of paused, planned and dropped titles.

    Profiles without one of the counters drop out; their number is logged.
    """
    weights = {"on_hold": 0.25, "plan_to_watch": 0.25, "dropped": 0.5}
    prof = cleaning.dedupe_by_key(tables(spark, data_dir).user_details, "mal_id").select(F.col("mal_id").alias("user_id"), *weights)
    score = F.nanvl(cleaning.weighted_blend(weights), F.lit(None))
    seen = Observation("unfinished_list_score")
    scored = prof.select("user_id", score.alias("score")).observe(seen, F.count_if(F.col("score").isNull()).alias("dropped"))
    result = store(spark, scored.where("score is not null"), "unfinished_list_score")
    log.info("unfinished_list_score: %d profiles without one of the counters", seen.get["dropped"])
    return result


def audit_table_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings whose user or title is unknown, or goes by another name than in the profiles or the catalog.

    Rows are counted per id and name before the join, so a hot title costs one row for each of its names.
    """
    t = tables(spark, data_dir)
    sides = []
    for key, name, known, missing, differs in (
        ("user_id", "username", t.user_details.select(F.col("mal_id").alias("id"), F.col("username").alias("known")), "no_profile", "other_username"),
        ("anime_id", "anime_title", t.anime_catalog.select(F.col("anime_id").alias("id"), F.col("name").alias("known")), "not_in_catalog", "other_title"),
    ):
        named = t.user_scores.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("id"), F.col(name).alias("name")).agg(F.count(F.lit(1)).alias("n"))
        found = named.join(known.dropDuplicates(["id"]).withColumn("found", F.lit(True)), "id", "left")
        issue = F.when(F.col("found").isNull(), missing).when(F.col("name") != F.col("known"), differs)
        sides.append(found.select(issue.alias("issue"), "id", "n").where("issue is not null"))
    return sides[0].unionByName(sides[1]).groupBy("issue", "id").agg(F.sum("n").alias("rows"))


def counter_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every pair of profile counters."""
    prof = cleaning.profiles(tables(spark, data_dir).user_details)
    return profiling.correlations(prof, ALL_COUNTERS)


def user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles rated and mean rating per user."""
    return ranking.activity(_clean(spark, data_dir), "user_id")


def title_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raters and mean rating per title, with the catalog name when known."""
    act = ranking.activity(_clean(spark, data_dir), "anime_id")
    names = catalog_rows(spark, data_dir).select("anime_id", "name")
    return act.join(names, "anime_id", "left").select("anime_id", "name", "n_ratings", "mean_rating")


def rating_heatmap(spark: SparkSession, data_dir: str, n_users: int = 100, n_titles: int = 20) -> DataFrame:
    """Mean ratings of the most active users on the most rated catalog titles."""
    ratings = _clean(spark, data_dir)
    catalog = catalog_rows(spark, data_dir).select("anime_id", F.col("name").alias("anime_name"))
    users = (
        ratings.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.desc("n"), F.asc("user_id")).limit(n_users).select("user_id")
    )
    titles = (
        ratings.join(catalog.select("anime_id"), "anime_id", "left_semi")
        .groupBy("anime_id").agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.desc("n"), F.asc("anime_id")).limit(n_titles).select("anime_id")
    )
    # Both key lists are bounded by the requested sizes, so broadcasting them is safe.
    cells = ratings.join(F.broadcast(users), "user_id", "left_semi").join(F.broadcast(titles), "anime_id", "left_semi")
    return cells.join(catalog, "anime_id").select(
        "user_id", "anime_id", "anime_name", F.col("rating").alias("avg_rating")
    )


def user_favorites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's ratings at or above their own 75th percentile, ranked."""
    return ranking.favorites(_clean(spark, data_dir), 0.75).select("user_id", "anime_id", "rating", "rank")


def centered_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean ratings minus the user's mean rating."""
    return ranking.centered(_clean(spark, data_dir))


def top_titles(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The 20 catalog titles with most members."""
    cat = catalog_rows(spark, data_dir).select("anime_id", "name", "members")
    top = ranking.top_k(cat, [F.desc_nulls_last("members"), F.asc("anime_id")], k)
    return top.select("rank", "anime_id", "name", "members")


def unknown_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every spelling of 'unknown' in the catalog's text columns, with row counts."""
    cat = tables(spark, data_dir).anime_catalog
    text_cols = [f.name for f in cat.schema.fields if isinstance(f.dataType, StringType)]
    long = cat.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in text_cols])).alias("s")
    ).select("s.*")
    return (
        long.filter(F.lower(F.col("value")).contains("unknown"))
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def star_join_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean ratings joined to profiles and catalog titles; ratings without both drop out."""
    t = tables(spark, data_dir)
    prof = cleaning.profiles(t.user_details).select(F.col("mal_id").alias("user_id"), "gender", "mean_score")
    cat = catalog_rows(spark, data_dir).select("anime_id", "name", "type")
    return _clean(spark, data_dir).join(prof, "user_id").join(cat, "anime_id").select(
        "user_id", "anime_id", "rating", "gender", "mean_score", "name", "type"
    )


def import_csv_dump(spark: SparkSession, path: str) -> DataFrame:
    """Import raw CSV files from elsewhere: every record once, damaged ones with only ``raw``, the text as it stands in the file."""
    found = import_csv(spark, path, run_dir(spark, "import_csv_dump"))
    log.info("import_csv_dump: %d good and %d damaged records in %s", found.good_count, found.damaged_count, found.folder)
    return found.good.unionByName(found.damaged, allowMissingColumns=True)


# Reference SQL (DuckDB, tables registered as views under their names) stating
# what each profile returns; the test suite compares the jobs with it.

_CLEAN = """clean AS (
  SELECT user_id, anime_id, avg(rating) AS rating FROM user_scores
  WHERE user_id IS NOT NULL AND anime_id IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating)
  GROUP BY user_id, anime_id)"""

_PROFILES = "profiles AS (SELECT DISTINCT * FROM user_details)"

_CATALOG = """catalog AS (SELECT DISTINCT * FROM anime_catalog)"""


def _nullify(c: str) -> str:
    return f"CASE WHEN {c} IN ('UNKNOWN', 'Unknown') THEN NULL ELSE {c} END"


def _tags(c: str) -> str:
    return (
        f"SELECT anime_id, '{c}' AS column_name, trim(t.tag, ' ') AS tag FROM catalog, "
        f"unnest(string_split({_nullify(c)}, ',')) AS t(tag) WHERE trim(t.tag, ' ') <> ''"
    )


CLEAN_RATINGS_SQL = f"WITH {_CLEAN} SELECT * FROM clean"

POPULAR_TITLES_SQL = "SELECT DISTINCT anime_id, name, members FROM anime_catalog WHERE members >= 50"

RATINGS_SUMMARY_SQL = f"""WITH {_CLEAN},
c AS (SELECT count(*) AS rows,
             count(*) FILTER (WHERE user_id IS NOT NULL AND anime_id IS NOT NULL AND rating IS NOT NULL
                              AND NOT isnan(rating)) AS eligible FROM user_scores),
d AS (SELECT count(DISTINCT user_id) AS users, count(DISTINCT anime_id) AS titles, count(*) AS pairs,
             min(rating) AS min_rating, max(rating) AS max_rating FROM clean)
SELECT rows, eligible, 100.0 * eligible / rows AS eligible_pct, users, titles, pairs, min_rating, max_rating,
       1 - pairs / (users * titles) AS sparsity FROM c, d"""


def _fill_rate_sql() -> str:
    from ratewise.sources.tables import SCHEMAS

    parts = []
    for table in ("user_scores", "user_details", "anime_catalog"):
        for spec in SCHEMAS[table].split(","):
            name, typ = spec.split()
            if typ == "STRING":
                miss = f"{name} IS NULL OR regexp_matches({name}, '^\\s*$') OR {name} IN ('UNKNOWN', 'Unknown')"
            elif typ == "DOUBLE":
                miss = f"{name} IS NULL OR isnan({name})"
            else:
                miss = f"{name} IS NULL"
            parts.append(
                f"SELECT '{table}' AS table_name, '{name}' AS column_name, count(*) AS rows, "
                f"count(*) FILTER (WHERE {miss}) AS missing, "
                f"1 - count(*) FILTER (WHERE {miss}) / count(*) AS fill_rate FROM {table}"
            )
    return "\nUNION ALL ".join(parts)


COLUMN_FILL_RATES_SQL = _fill_rate_sql()

CATALOG_VALUE_COUNTS_SQL = f"WITH {_CATALOG} " + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {_nullify(c)} AS value, count(*) AS titles FROM catalog GROUP BY 2"
    for c in ("type", "status", "source", "age_rating")
)

_TAG_COUNTS = "tag_rows AS (" + " UNION ALL ".join(_tags(c) for c in LIST_COLUMNS) + """),
tag_counts AS (SELECT column_name, tag, count(DISTINCT anime_id) AS titles FROM tag_rows GROUP BY 1, 2)"""

TAG_COUNTS_SQL = f"WITH {_CATALOG}, {_TAG_COUNTS} SELECT * FROM tag_counts"

TAG_SUPPORT_SWEEP_SQL = f"""WITH {_CATALOG}, {_TAG_COUNTS}
SELECT c.column_name, CAST(t.threshold AS INTEGER) AS threshold,
       count(tc.tag) FILTER (WHERE tc.titles >= t.threshold) AS vocabulary
FROM (VALUES ('genres'), ('producers'), ('licensors'), ('studios')) c(column_name)
CROSS JOIN (VALUES (30), (50), (100), (150), (200)) t(threshold)
LEFT JOIN tag_counts tc ON tc.column_name = c.column_name
GROUP BY 1, 2"""


def _describe_sql(source: str, col: str) -> str:
    vals = f"(SELECT CAST({col} AS DOUBLE) AS x FROM {source} WHERE {col} IS NOT NULL AND NOT isnan({col}))"
    return (
        f"SELECT '{col}' AS column_name, count(x) AS n, avg(x) AS mean, stddev_samp(x) AS stddev, "
        f"min(x) AS min, max(x) AS max, quantile_cont(x, 0.5) AS median, "
        f"(SELECT x FROM {vals} GROUP BY x ORDER BY count(*) DESC, x LIMIT 1) AS mode FROM {vals}"
    )


RATING_DESCRIBE_SQL = f"WITH {_CLEAN}, {_PROFILES} " + " UNION ALL ".join(
    [_describe_sql("clean", "rating")] + [_describe_sql("profiles", c) for c in PROFILE_COUNTERS]
)

PROFILE_QUANTILES_SQL = f"WITH {_PROFILES} " + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {p} AS prob, quantile_cont({c}, {p}) AS value FROM profiles"
    for c in PROFILE_COUNTERS
    for p in (0.1, 0.25, 0.5, 0.75, 0.9)
)

BOX_STATS_SQL = f"WITH {_PROFILES} " + " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, q1, med AS median, q3, q3 - q1 AS iqr,
  (SELECT min({c}) FROM profiles WHERE {c} >= q1 - 1.5 * (q3 - q1) AND {c} <= q3 + 1.5 * (q3 - q1)) AS lower_whisker,
  (SELECT max({c}) FROM profiles WHERE {c} >= q1 - 1.5 * (q3 - q1) AND {c} <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
  (SELECT count(*) FROM profiles WHERE {c} < q1 - 1.5 * (q3 - q1) OR {c} > q3 + 1.5 * (q3 - q1)) AS outliers
FROM (SELECT quantile_cont({c}, 0.25) AS q1, quantile_cont({c}, 0.5) AS med, quantile_cont({c}, 0.75) AS q3
      FROM profiles)"""
    for c in PROFILE_COUNTERS
)


def _histogram_sql(source: str, col: str) -> str:
    return f"""SELECT '{col}' AS column_name, CAST(b.bin AS INTEGER) AS bin,
  CASE WHEN s.hi = s.lo THEN s.lo ELSE s.lo + b.bin * (s.hi - s.lo) / 20 END AS bin_lo,
  CASE WHEN s.hi = s.lo THEN s.hi ELSE s.lo + (b.bin + 1) * (s.hi - s.lo) / 20 END AS bin_hi,
  (SELECT count(*) FROM {source} v WHERE v.{col} IS NOT NULL AND NOT isnan(v.{col}) AND (
     s.hi = s.lo OR (v.{col} >= s.lo + b.bin * (s.hi - s.lo) / 20
                     AND (v.{col} < s.lo + (b.bin + 1) * (s.hi - s.lo) / 20 OR (b.bin = 19 AND v.{col} <= s.hi))))) AS n
FROM (SELECT min({col}) AS lo, max({col}) AS hi FROM {source} WHERE {col} IS NOT NULL AND NOT isnan({col})) s,
     generate_series(0, 19) b(bin)
WHERE s.lo IS NOT NULL AND (s.hi > s.lo OR b.bin = 0)"""


HISTOGRAMS_SQL = f"WITH {_CLEAN}, {_PROFILES} " + " UNION ALL ".join(
    [_histogram_sql("clean", "rating")] + [_histogram_sql("profiles", c) for c in PROFILE_COUNTERS]
)

DENSITY_ESTIMATES_SQL = f"""WITH {_CLEAN},
s AS (SELECT count(*) AS n, stddev_samp(rating) * pow(count(*), -0.2) AS h FROM clean),
g AS (SELECT round(1 + i / 10.0, 1) AS x FROM generate_series(0, 90) t(i))
SELECT g.x, sum(exp(-pow((g.x - c.rating) / s.h, 2) / 2)) / (s.n * s.h * sqrt(2 * pi())) AS density
FROM g, clean c, s WHERE s.n >= 2 AND s.h > 0 GROUP BY g.x, s.n, s.h"""


SPLIT_RATING_DENSITY_SQL = f"""WITH labelled AS ({TRAIN_TEST_SPLIT_SQL}),
s AS (SELECT stddev_samp(rating) * pow(count(*), -0.2) AS h FROM labelled),
g AS (SELECT round(1 + i / 10.0, 1) AS x FROM generate_series(0, 90) t(i))
SELECT l.split, g.x, count(*) AS n, sum(exp(-pow((g.x - l.rating) / s.h, 2) / 2)) / (count(*) * s.h * sqrt(2 * pi())) AS density
FROM labelled l, g, s WHERE s.h > 0 GROUP BY l.split, g.x, s.h"""

UNFINISHED_LIST_SCORE_SQL = """SELECT DISTINCT mal_id AS user_id, 0.25 * on_hold + 0.25 * plan_to_watch + 0.5 * dropped AS score
FROM user_details WHERE NOT isnan(on_hold) AND NOT isnan(plan_to_watch) AND NOT isnan(dropped)"""

AUDIT_TABLE_LINKS_SQL = """WITH people AS (SELECT DISTINCT mal_id, username FROM user_details),
titles AS (SELECT DISTINCT anime_id, name FROM anime_catalog)
SELECT 'no_profile' AS issue, user_id AS id, count(*) AS rows FROM user_scores
WHERE user_id NOT IN (SELECT mal_id FROM people) GROUP BY user_id
UNION ALL SELECT 'other_username', user_id, count(*) FROM user_scores s JOIN people p ON s.user_id = p.mal_id
WHERE s.username <> p.username GROUP BY user_id
UNION ALL SELECT 'not_in_catalog', anime_id, count(*) FROM user_scores
WHERE anime_id NOT IN (SELECT anime_id FROM titles) GROUP BY anime_id
UNION ALL SELECT 'other_title', s.anime_id, count(*) FROM user_scores s JOIN titles t ON s.anime_id = t.anime_id
WHERE s.anime_title <> t.name GROUP BY s.anime_id"""


def _corr_sql() -> str:
    from itertools import combinations as _comb

    parts = []
    for a, b in _comb(ALL_COUNTERS, 2):
        parts.append(
            f"SELECT '{a}' AS col_a, '{b}' AS col_b, count(*) AS n, "
            f"covar_samp({a}, {b}) / nullif(stddev_samp({a}) * stddev_samp({b}), 0) AS correlation "
            f"FROM profiles WHERE {a} IS NOT NULL AND {b} IS NOT NULL AND NOT isnan({a}) AND NOT isnan({b})"
        )
    return f"WITH {_PROFILES} " + " UNION ALL ".join(parts)


COUNTER_CORRELATIONS_SQL = _corr_sql()

USER_ACTIVITY_SQL = f"""WITH {_CLEAN}
SELECT user_id, count(*) AS n_ratings, avg(rating) AS mean_rating FROM clean GROUP BY user_id"""

TITLE_ACTIVITY_SQL = f"""WITH {_CLEAN}, names AS (SELECT DISTINCT anime_id, name FROM anime_catalog)
SELECT c.anime_id, n.name, count(*) AS n_ratings, avg(c.rating) AS mean_rating
FROM clean c LEFT JOIN names n USING (anime_id) GROUP BY c.anime_id, n.name"""

RATING_HEATMAP_SQL = f"""WITH {_CLEAN}, names AS (SELECT DISTINCT anime_id, name FROM anime_catalog),
u AS (SELECT user_id FROM clean GROUP BY user_id ORDER BY count(*) DESC, user_id LIMIT 100),
t AS (SELECT anime_id FROM clean WHERE anime_id IN (SELECT anime_id FROM names)
      GROUP BY anime_id ORDER BY count(*) DESC, anime_id LIMIT 20)
SELECT c.user_id, c.anime_id, n.name AS anime_name, c.rating AS avg_rating
FROM clean c JOIN u USING (user_id) JOIN t USING (anime_id) JOIN names n USING (anime_id)"""

USER_FAVORITES_SQL = f"""WITH {_CLEAN},
s AS (SELECT *, cume_dist() OVER (PARTITION BY user_id ORDER BY rating) AS cd FROM clean)
SELECT user_id, anime_id, rating,
       CAST(row_number() OVER (PARTITION BY user_id ORDER BY rating DESC, anime_id) AS INTEGER) AS rank
FROM s WHERE cd >= 0.75"""

CENTERED_RATINGS_SQL = f"""WITH {_CLEAN}
SELECT user_id, anime_id, rating, rating - avg(rating) OVER (PARTITION BY user_id) AS centered FROM clean"""

TOP_TITLES_SQL = f"""WITH {_CATALOG}
SELECT CAST(row_number() OVER (ORDER BY members DESC NULLS LAST, anime_id) AS INTEGER) AS rank,
       anime_id, name, members
FROM catalog ORDER BY members DESC NULLS LAST, anime_id LIMIT 20"""


def _unknown_sql() -> str:
    from ratewise.sources.tables import SCHEMAS

    cols = [s.split()[0] for s in SCHEMAS["anime_catalog"].split(",") if s.split()[1] == "STRING"]
    return " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, {c} AS value, count(*) AS n FROM anime_catalog "
        f"WHERE lower({c}) LIKE '%unknown%' GROUP BY {c}"
        for c in cols
    )


UNKNOWN_VARIANTS_SQL = _unknown_sql()

STAR_JOIN_RATINGS_SQL = f"""WITH {_CLEAN}, {_PROFILES}, {_CATALOG}
SELECT c.user_id, c.anime_id, c.rating, p.gender, p.mean_score, k.name, k.type
FROM clean c JOIN profiles p ON p.mal_id = c.user_id JOIN catalog k ON k.anime_id = c.anime_id"""


def _tag_list(c: str) -> str:
    trimmed = f"list_filter(list_transform(string_split({_nullify(c)}, ','), lambda t: trim(t, ' ')), lambda t: t <> '')"
    return f"list_filter({trimmed}, lambda x, i: list_position({trimmed}, x) = i)"


def _air_half(i: int) -> str:
    half = f"trim(split_part(aired, ' to ', {i}), ' ')"
    return (
        f"CASE WHEN regexp_full_match({half}, '[A-Z][a-z]{{2}} [0-9]{{1,2}}, [0-9]{{4}}') "
        f"THEN CAST(TRY_STRPTIME({half}, '%b %d, %Y') AS DATE) END"
    )


_PREMIERED = (
    "CASE WHEN regexp_full_match(premiered, '(spring|summer|fall|winter) [0-9]+') THEN "
    "CAST(split_part(premiered, ' ', 2) AS DOUBLE) + CASE split_part(premiered, ' ', 1) "
    "WHEN 'spring' THEN 0 WHEN 'summer' THEN 0.25 WHEN 'fall' THEN 0.5 ELSE 0.75 END END"
)

_DURATION = (
    "CASE WHEN regexp_matches(duration, '[0-9]+\\s*(hr|min|sec)') THEN CAST("
    "coalesce(TRY_CAST(regexp_extract(duration, '([0-9]+)\\s*hr', 1) AS BIGINT), 0) * 3600 + "
    "coalesce(TRY_CAST(regexp_extract(duration, '([0-9]+)\\s*min', 1) AS BIGINT), 0) * 60 + "
    "coalesce(TRY_CAST(regexp_extract(duration, '([0-9]+)\\s*sec', 1) AS BIGINT), 0) AS BIGINT) END"
)

_CATALOG_NULLED = "nulled AS (SELECT anime_id, " + ", ".join(
    f"{_nullify(c)} AS {c}"
    for c in ("name", "english_name", "score", "genres", "type", "episodes", "aired", "premiered", "status",
              "producers", "licensors", "studios", "source", "duration", "age_rating", "scored_by")
) + ", members, favorites, popularity FROM catalog)"

CLEAN_CATALOG_SQL = f"""WITH {_CATALOG}, {_CATALOG_NULLED}
SELECT anime_id, name, english_name, TRY_CAST(score AS DOUBLE) AS score, TRY_CAST(episodes AS DOUBLE) AS episodes,
       {_tag_list("genres")} AS genres, {_tag_list("studios")} AS studios, type, status, source, age_rating,
       {_air_half(1)} AS aired_start, CASE WHEN contains(aired, ' to ') THEN {_air_half(2)} END AS aired_end,
       {_PREMIERED} AS premiered, {_DURATION} AS duration_seconds, members, favorites
FROM nulled"""

_DAY = (
    "CASE WHEN regexp_full_match(split_part({c}, 'T', 1), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
    "THEN CAST(epoch(TRY_CAST(split_part({c}, 'T', 1) AS DATE)) AS BIGINT) END"
)

CLEAN_USER_PROFILES_SQL = f"""WITH {_PROFILES}
SELECT mal_id AS user_id, username,
       CASE WHEN gender IN ('Male', 'Female', 'Non-Binary') THEN gender END AS gender,
       {_DAY.format(c="birthday")} AS birthday_epoch, {_DAY.format(c="joined")} AS joined_epoch,
       days_watched, mean_score, completed, on_hold, dropped, plan_to_watch, episodes_watched
FROM profiles"""
