"""Cleaning of the raw ratings dump, title catalog and user profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ratewise.functions import parse

USER, ITEM, RATING = "user_id", "anime_id", "rating"


def eligible_ratings(scores: DataFrame, user: str = USER, item: str = ITEM, rating: str = RATING) -> DataFrame:
    """Rows with both ids and a rating that is neither NULL nor NaN."""
    r = F.col(rating)
    return scores.filter(
        F.col(user).isNotNull() & F.col(item).isNotNull() & r.isNotNull() & ~F.isnan(r)
    )


def clean_ratings(scores: DataFrame, user: str = USER, item: str = ITEM, rating: str = RATING) -> DataFrame:
    """One row per (user, title) with the mean of its eligible ratings.

    Every stored row counts, repeats too. The average is a partial
    aggregate, so repeated rows collapse on the map side before the
    shuffle on the pair key.
    """
    return (
        eligible_ratings(scores, user, item, rating)
        .groupBy(user, item)
        .agg(F.avg(rating).alias(rating))
    )


def rated_pairs(scores: DataFrame, user: str = USER, item: str = ITEM, rating: str = RATING) -> DataFrame:
    """Distinct (user, title) pairs that hold an eligible rating."""
    return eligible_ratings(scores, user, item, rating).select(user, item).distinct()


def row_counts(scores: DataFrame) -> DataFrame:
    """One row: all stored rows and the eligible ones, in one scan."""
    r = F.col(RATING)
    ok = F.col(USER).isNotNull() & F.col(ITEM).isNotNull() & r.isNotNull() & ~F.isnan(r)
    return scores.agg(F.count(F.lit(1)).alias("rows"), F.count_if(ok).alias("eligible"))


def drop_missing(df: DataFrame, cols: list[str]) -> DataFrame:
    """Drop rows where a listed column is missing: NULL, NaN for floats, blank or a sentinel for text."""
    kinds = dict(df.dtypes)
    cond = F.lit(False)
    for c in cols:
        if kinds[c] == "string":
            cond = cond | parse.is_missing_text(c)
        elif kinds[c] in ("double", "float"):
            cond = cond | parse.is_missing_double(c)
        else:
            cond = cond | F.col(c).isNull()
    return df.filter(~cond)


def dedupe_by_key(df: DataFrame, key: str) -> DataFrame:
    """Drop repeated rows of a table whose rows with equal ``key`` are copies.

    Hashing one key column is much cheaper than comparing whole rows with
    long text in them.
    """
    return df.dropDuplicates([key])


def nullify_sentinels(df: DataFrame, values: tuple[str, ...] = parse.SENTINELS) -> DataFrame:
    """Turn whole-cell sentinel words into NULL in every string column."""
    cols = [
        parse.nullify_sentinel(F.col(f.name), values).alias(f.name)
        if isinstance(f.dataType, StringType)
        else F.col(f.name)
        for f in df.schema.fields
    ]
    return df.select(*cols)


def catalog(raw: DataFrame) -> DataFrame:
    """The catalog with repeated rows once and sentinel cells as NULL."""
    return nullify_sentinels(dedupe_by_key(raw, ITEM))


def parsed_catalog(raw: DataFrame) -> DataFrame:
    """Typed catalog: numbers from text, tag lists, air dates, premiere year, duration."""
    cat = catalog(raw)
    return cat.select(
        ITEM,
        "name",
        "english_name",
        parse.to_double("score").alias("score"),
        parse.to_double("episodes").alias("episodes"),
        parse.split_tags("genres").alias("genres"),
        parse.split_tags("producers").alias("producers"),
        parse.split_tags("licensors").alias("licensors"),
        parse.split_tags("studios").alias("studios"),
        "type",
        "status",
        "source",
        "age_rating",
        parse.date_range_part("aired", 0).alias("aired_start"),
        parse.date_range_part("aired", 1).alias("aired_end"),
        parse.season_year("premiered").alias("premiered"),
        parse.duration_seconds("duration").alias("duration_seconds"),
        parse.to_double("scored_by").alias("scored_by"),
        "members",
        "favorites",
        "synopsis",
    )


CLEAN_CATALOG_COLUMNS = [
    "anime_id", "name", "english_name", "score", "episodes", "genres", "studios", "type",
    "status", "source", "age_rating", "aired_start", "aired_end", "premiered",
    "duration_seconds", "members", "favorites",
]


def clean_catalog(raw: DataFrame) -> DataFrame:
    return parsed_catalog(raw).select(*CLEAN_CATALOG_COLUMNS)


VALID_GENDERS = ("Male", "Female", "Non-Binary")


def profiles(raw: DataFrame) -> DataFrame:
    """User profiles with repeated rows once, keyed by ``mal_id``."""
    return dedupe_by_key(raw, "mal_id")


def clean_profiles(raw: DataFrame) -> DataFrame:
    """Typed profiles: gender normalised, ISO days as epoch seconds, counters kept."""
    g = F.col("gender")
    return profiles(raw).select(
        F.col("mal_id").alias(USER),
        "username",
        F.when(g.isin(*VALID_GENDERS), g).alias("gender"),
        parse.iso_day_epoch("birthday").alias("birthday_epoch"),
        parse.iso_day_epoch("joined").alias("joined_epoch"),
        "days_watched",
        "mean_score",
        "completed",
        "on_hold",
        "dropped",
        "plan_to_watch",
        "episodes_watched",
    )


def popular_titles(raw_catalog: DataFrame, min_members: int = 50) -> DataFrame:
    """Titles with at least ``min_members`` members."""
    return (
        dedupe_by_key(raw_catalog, ITEM)
        .filter(F.col("members") >= F.lit(min_members))
        .select(ITEM, "name", "members")
    )


def fill_schedule(df: DataFrame, start: str, end: str, n: str, period: int = parse.SECONDS_PER_WEEK) -> DataFrame:
    """Fill a missing end, then start, then episode count, assuming one episode per period."""
    s, e, k = F.col(start), F.col(end), F.col(n)
    df = df.withColumn(end, F.coalesce(e, s + (k - 1) * F.lit(period)))
    e = F.col(end)
    df = df.withColumn(start, F.coalesce(s, e - (k - 1) * F.lit(period)))
    s = F.col(start)
    return df.withColumn(n, F.coalesce(k, (e - s) / F.lit(float(period)) + 1))


def fill_mean(df: DataFrame, cols: list[str]) -> DataFrame:
    """Fill NULLs with the column mean over non-NULL values.

    All means come from one aggregate; the one-row result becomes literals,
    so the fill is a plain projection with no join.
    """
    means = df.agg(*[F.avg(c).alias(c) for c in cols]).first()
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(means[c])) for c in cols})


def fill_mode(df: DataFrame, col: str) -> DataFrame:
    """Fill NULLs with the most frequent value, the smallest on a tie."""
    mode = df.agg(F.mode(col, deterministic=True).alias("m")).first()["m"]
    return df.withColumn(col, F.coalesce(F.col(col), F.lit(mode)))


# Characters removed from column names; spaces become underscores and hyphens stay.
NAME_STRIP = "!@#$%^&*().,'"


def sanitize_columns(df: DataFrame, strip: str = NAME_STRIP) -> DataFrame:
    """Rename columns: spaces to ``_``, the ``strip`` characters removed.

    Spark resolves names without regard to case, so two columns that would
    collide that way are an error rather than a silent overwrite.
    """
    table = str.maketrans({" ": "_", **{ch: None for ch in strip}})
    names = [c.translate(table) for c in df.columns]
    seen: dict[str, str] = {}
    for old, new in zip(df.columns, names):
        low = new.lower()
        if low in seen:
            raise ValueError(f"columns {seen[low]!r} and {old!r} both become {new!r}")
        seen[low] = old
    return df.toDF(*names)


def cast_columns(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Cast columns to numbers; text that is not a number becomes NULL.

    Integer targets go through double, since text such as ``12.0`` does not
    cast to an integer directly.
    """
    out = {}
    for c, t in types.items():
        x = F.col(c).try_cast("double")
        out[c] = x.try_cast(t) if t in ("int", "bigint", "smallint", "tinyint") else x.cast(t)
    return df.withColumns(out)


def fill_constants(df: DataFrame, values: dict[str, object]) -> DataFrame:
    """Fill NULLs of each listed column with its constant."""
    return df.na.fill(values)


def weighted_blend(weights: dict[str, float]):
    """``sum(w * column)``; a NULL in any column gives NULL."""
    total = None
    for c, w in weights.items():
        term = F.lit(w) * F.col(c)
        total = term if total is None else total + term
    return total
