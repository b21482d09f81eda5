"""Feature specs: fit on training data, apply the same way in training and serving.

A spec is a small table ``slot, feature, kind, token, lo, hi``:

- ``center``: feature ``rating``; token ``profile`` subtracts the profile's
  mean score (falling back to the user's own mean), ``ratings`` the user's mean;
- ``onehot``: 1 when the list or text column ``feature`` holds ``token``;
- ``minmax``: ``(x - lo) / (hi - lo)`` in raw units;
- ``logminmax``: the same on ``log10(x + 1)``.

Fitting is one aggregate whose result (vocabularies and bounds) is small;
applying a spec is a single projection built from its rows, so serving many
users at once needs no join against the spec.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.functions import parse

SPEC_SCHEMA = "slot int, feature string, kind string, token string, lo double, hi double"

USER_LOG_FEATURES = ["days_watched", "completed", "episodes_watched"]
ITEM_ALL_TOKENS = ["genres", "type", "status"]
ITEM_SUPPORTED_TOKENS = ["producers", "licensors", "studios", "source"]
ITEM_MINMAX = ["score", "episodes", "premiered", "duration"]
ITEM_LOGMINMAX = ["favorites", "scored_by", "members"]
SINGLE_TOKEN = {"type", "status", "source", "gender"}


@dataclass(frozen=True)
class SpecRow:
    slot: int
    feature: str
    kind: str
    token: str | None
    lo: float | None
    hi: float | None


def spec_frame(spark: SparkSession, rows: list[SpecRow]) -> DataFrame:
    return spark.createDataFrame([(r.slot, r.feature, r.kind, r.token, r.lo, r.hi) for r in rows], SPEC_SCHEMA)


def read_spec(spec: DataFrame) -> list[SpecRow]:
    """The spec's rows in slot order (a spec is small: one row per output column)."""
    return [
        SpecRow(r["slot"], r["feature"], r["kind"], r["token"], r["lo"], r["hi"])
        for r in spec.orderBy("slot").collect()
    ]


def user_inputs(profiles: DataFrame) -> DataFrame:
    """Raw user feature inputs from deduplicated profiles."""
    return profiles.select(
        F.col("mal_id").alias("user_id"),
        "gender",
        parse.iso_day_epoch("birthday").cast("double").alias("birthday"),
        *USER_LOG_FEATURES,
        "mean_score",
    )


def item_inputs(parsed_catalog: DataFrame) -> DataFrame:
    """Raw title feature inputs from the parsed catalog."""
    return parsed_catalog.select(
        "anime_id", "genres", "producers", "licensors", "studios", "type", "status", "source",
        "score", "episodes", "premiered",
        F.col("duration_seconds").cast("double").alias("duration"),
        F.col("favorites").cast("double").alias("favorites"),
        "scored_by",
        F.col("members").cast("double").alias("members"),
    )


def _tokens(feature: str) -> Column:
    c = F.col(feature)
    return F.when(c.isNotNull(), F.array(c)) if feature in SINGLE_TOKEN else c


def fit_user_spec(spark: SparkSession, inputs: DataFrame, center: str = "profile") -> list[SpecRow]:
    """Gender vocabulary and scaling bounds from user feature inputs."""
    g = F.col("gender")
    aggs = [F.collect_set(F.when(g.isin("Male", "Female", "Non-Binary"), g)).alias("genders")]
    aggs += [F.min("birthday").alias("birthday__lo"), F.max("birthday").alias("birthday__hi")]
    for c in USER_LOG_FEATURES:
        aggs += [F.min(parse.log_scale(c)).alias(f"{c}__lo"), F.max(parse.log_scale(c)).alias(f"{c}__hi")]
    aggs += [F.min("mean_score").alias("mean_score__lo"), F.max("mean_score").alias("mean_score__hi")]
    stats = inputs.agg(*aggs).first()
    rows = [SpecRow(0, "rating", "center", center, None, None)]
    for tok in sorted(stats["genders"]):
        rows.append(SpecRow(len(rows), "gender", "onehot", tok, None, None))
    rows.append(SpecRow(len(rows), "birthday", "minmax", None, stats["birthday__lo"], stats["birthday__hi"]))
    for c in USER_LOG_FEATURES:
        rows.append(SpecRow(len(rows), c, "logminmax", None, stats[f"{c}__lo"], stats[f"{c}__hi"]))
    rows.append(SpecRow(len(rows), "mean_score", "minmax", None, stats["mean_score__lo"], stats["mean_score__hi"]))
    return rows


def fit_item_spec(spark: SparkSession, inputs: DataFrame, min_support: int = 100) -> list[SpecRow]:
    """Tag vocabularies (all tokens, or those in ``min_support`` titles) and scaling bounds."""
    features = ITEM_ALL_TOKENS + ITEM_SUPPORTED_TOKENS
    long = inputs.select(
        "anime_id",
        F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), _tokens(f).alias("toks")) for f in features])).alias("s"),
    ).select("anime_id", "s.feature", F.explode("s.toks").alias("token"))
    # One row per title and its tags already distinct, so a plain count counts titles.
    counts = long.groupBy("feature", "token").agg(F.count(F.lit(1)).alias("titles"))
    kept = counts.filter(
        F.col("feature").isin(*ITEM_ALL_TOKENS) | (F.col("titles") >= F.lit(min_support))
    ).select("feature", "token")
    vocab: dict[str, list[str]] = {f: [] for f in features}
    for r in kept.collect():
        vocab[r["feature"]].append(r["token"])
    aggs = []
    for c in ITEM_MINMAX:
        aggs += [F.min(c).alias(f"{c}__lo"), F.max(c).alias(f"{c}__hi")]
    for c in ITEM_LOGMINMAX:
        aggs += [F.min(parse.log_scale(c)).alias(f"{c}__lo"), F.max(parse.log_scale(c)).alias(f"{c}__hi")]
    stats = inputs.agg(*aggs).first()
    rows: list[SpecRow] = []
    for f in features:
        for tok in sorted(vocab[f]):
            rows.append(SpecRow(len(rows), f, "onehot", tok, None, None))
    for c in ITEM_MINMAX:
        rows.append(SpecRow(len(rows), c, "minmax", None, stats[f"{c}__lo"], stats[f"{c}__hi"]))
    for c in ITEM_LOGMINMAX:
        rows.append(SpecRow(len(rows), c, "logminmax", None, stats[f"{c}__lo"], stats[f"{c}__hi"]))
    return rows


def feature_value(row: SpecRow) -> Column:
    """The scaled value of one spec row, as a double column expression."""
    if row.kind == "onehot":
        if row.token is None:
            # A vocabulary entry without a token matches nothing.
            return F.lit(0.0)
        has = F.array_contains(_tokens(row.feature), F.lit(row.token))
        return F.when(has, F.lit(1.0)).otherwise(F.lit(0.0))
    x = F.col(row.feature).cast("double")
    if row.kind == "logminmax":
        x = parse.log_scale(x)
    if row.kind in ("minmax", "logminmax"):
        return parse.min_max(x, F.lit(row.lo).cast("double"), F.lit(row.hi).cast("double"))
    raise ValueError(f"no column value for spec kind {row.kind}")


def column_name(row: SpecRow) -> str:
    """Output column name of a spec row: ``<feature>`` or ``<feature>_<token>``, lower snake case."""
    base = row.feature if row.kind != "onehot" else f"{row.feature}_{row.token}"
    return re.sub(r"[^0-9a-z]+", "_", base.lower()).strip("_")


def column_names(rows: list[SpecRow]) -> list[str]:
    """The rows' column names; those that several tags would share get their slot at the end."""
    names = [column_name(r) for r in rows]
    return [n if names.count(n) == 1 else f"{n}_{r.slot}" for n, r in zip(names, rows)]


def apply_long(inputs: DataFrame, id_col: str, rows: list[SpecRow]) -> DataFrame:
    """One row per id and spec row: ``id_col, slot, value``."""
    structs = [F.struct(F.lit(r.slot).alias("slot"), feature_value(r).alias("value")) for r in rows]
    return inputs.select(id_col, F.explode(F.array(*structs)).alias("s")).select(id_col, "s.slot", "s.value")


def apply_wide(inputs: DataFrame, id_col: str, rows: list[SpecRow], *more: Column) -> DataFrame:
    """One column per spec row, in slot order, after those in ``more``."""
    return inputs.select(id_col, *more, *[feature_value(r).alias(n) for r, n in zip(rows, column_names(rows))])


def pack(inputs: DataFrame, id_col: str, rows: list[SpecRow]) -> DataFrame:
    """One fixed-length vector per id, in slot order, with NULL and NaN as 0."""
    vals = []
    for r in rows:
        v = feature_value(r)
        vals.append(F.when(v.isNull() | F.isnan(v), F.lit(0.0)).otherwise(v))
    return inputs.select(id_col, F.array(*vals).alias("features"))


def centered_rating(ratings: DataFrame, center: SpecRow | None, profile_mean: str = "_profile_mean") -> Column:
    """The rating minus the baseline named by the spec's center row.

    ``profile``: the profile's mean score when present and above 0, else the
    user's own mean rating; ``ratings``: always the user's own mean.
    ``ratings`` must carry ``_user_mean`` (and ``profile_mean`` for ``profile``).
    """
    own = F.col("_user_mean")
    if center is not None and center.token == "profile":
        pm = F.col(profile_mean)
        base = F.when(pm.isNotNull() & (pm > F.lit(0)), pm).otherwise(own)
    else:
        base = own
    return F.col("rating") - base


def save_spec(spec: DataFrame, path: str) -> None:
    """Store a spec as JSON lines, the format serving jobs read back."""
    spec.coalesce(1).write.mode("errorifexists").json(path)


def load_spec(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored spec with its declared schema."""
    return spark.read.schema(SPEC_SCHEMA).json(path)
