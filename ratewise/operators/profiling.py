"""Profiles of tables: counts, fill rates, distributions, quantiles, correlations.

Every profile over several columns is one aggregate over the wide table,
so the data is scanned once and partial aggregation runs on the map side;
the small one-row result is then reshaped into long form.
"""

from __future__ import annotations

import math
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType

from ratewise.functions import parse
from ratewise.operators.indexing import running_total
from ratewise.session import pin


def _num(c: str) -> Column:
    """The column with NaN as NULL, so statistics skip both."""
    x = F.col(c).cast("double")
    return F.when(~F.isnan(x), x)


def stack_row(row_df: DataFrame, groups: list[str], fields: list[str], key: str = "column_name") -> DataFrame:
    """Reshape a one-row frame with columns ``<group>__<field>`` into one row per group."""
    structs = [
        F.struct(F.lit(g).alias(key), *[F.col(f"{g}__{f}").alias(f) for f in fields]) for g in groups
    ]
    return row_df.select(F.explode(F.array(*structs)).alias("s")).select("s.*")


def fill_rates(df: DataFrame, table_name: str) -> DataFrame:
    """Missing cells and fill rate of every column of ``df``.

    Missing is NULL, a NaN double, or text that is blank or a sentinel word.
    """
    exprs = [F.count(F.lit(1)).alias("__rows")]
    names = []
    for i, f in enumerate(df.schema.fields):
        c = F.col(f.name)
        if isinstance(f.dataType, StringType):
            missing = c.isNull() | c.rlike(r"^\s*$") | c.isin(*parse.SENTINELS)
        elif isinstance(f.dataType, (DoubleType, FloatType)):
            missing = c.isNull() | F.isnan(c)
        else:
            missing = c.isNull()
        exprs.append(F.count_if(missing).alias(f"c{i}__missing"))
        names.append((f"c{i}", f.name))
    row = df.agg(*exprs)
    structs = [
        F.struct(
            F.lit(table_name).alias("table_name"),
            F.lit(name).alias("column_name"),
            F.col("__rows").alias("rows"),
            F.col(f"{alias}__missing").alias("missing"),
        )
        for alias, name in names
    ]
    return (
        row.select(F.explode(F.array(*structs)).alias("s"))
        .select("s.*")
        .withColumn("fill_rate", F.lit(1.0) - F.try_divide(F.col("missing"), F.col("rows")).cast("double"))
    )


def value_counts(df: DataFrame, cols: list[str]) -> DataFrame:
    """Rows per (column, value), NULL being a value; one scan for all columns."""
    long = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in cols])
        ).alias("s")
    ).select("s.*")
    return long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("titles"))


def tag_counts(df: DataFrame, list_cols: list[str], id_col: str = "anime_id") -> DataFrame:
    """Distinct ids per (list column, tag); ``df`` holds ``array<string>`` columns, one row per id.

    Each id's lists hold every tag once, so a plain count (a partial
    aggregate, safe for a tag that most titles carry) counts distinct ids.
    """
    long = df.select(
        id_col,
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("tags")) for c in list_cols])).alias("s"),
    ).select(id_col, "s.column_name", F.explode("s.tags").alias("tag"))
    return long.groupBy("column_name", "tag").agg(F.count(F.lit(1)).alias("titles"))


def support_sweep(tags: DataFrame, list_cols: list[str], thresholds: list[int]) -> DataFrame:
    """Vocabulary size of each list column at each minimum support."""
    exprs = [
        F.count_if((F.col("column_name") == F.lit(c)) & (F.col("titles") >= F.lit(t))).alias(f"{c}__{t}")
        for c in list_cols
        for t in thresholds
    ]
    row = tags.agg(*exprs)
    structs = [
        F.struct(
            F.lit(c).alias("column_name"), F.lit(t).cast("int").alias("threshold"),
            F.col(f"`{c}__{t}`").alias("vocabulary"),
        )
        for c in list_cols
        for t in thresholds
    ]
    return row.select(F.explode(F.array(*structs)).alias("s")).select("s.*")


def describe(df: DataFrame, cols: list[str]) -> DataFrame:
    """Count, mean, sample stddev, min, max, median and mode of each column (NULL and NaN skipped).

    The mode is the most frequent value, the smallest on a tie.
    """
    counts = pin(counted_values(df, cols))
    medians = _quantiles_of_counts(counts, cols, [0.5])
    top = counts.groupBy("column_name").agg(F.max(F.struct("n", (-F.col("v")).alias("v"))).alias("top"))
    modes = {r["column_name"]: 0.0 - r["top"]["v"] for r in top.collect()}  # one row per column
    exprs = []
    for c in cols:
        x = _num(c)
        exprs += [
            F.count(x).alias(f"{c}__n"),
            F.avg(x).alias(f"{c}__mean"),
            F.stddev_samp(x).alias(f"{c}__stddev"),
            F.min(x).alias(f"{c}__min"),
            F.max(x).alias(f"{c}__max"),
            F.lit(medians[c][0]).cast("double").alias(f"{c}__median"),
            F.lit(modes.get(c)).cast("double").alias(f"{c}__mode"),
        ]
    return stack_row(df.agg(*exprs), cols, ["n", "mean", "stddev", "min", "max", "median", "mode"])


def counted_values(df: DataFrame, cols: list[str]) -> DataFrame:
    """``column_name, v, n``: how often each column holds each number; one scan for all columns."""
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), _num(c).alias("v")) for c in cols])
    return (df.select(F.explode(cells).alias("s")).select("s.*").where("v is not null")
            .groupBy("column_name", "v").agg(F.count(F.lit(1)).alias("n")))


def quantile_values(df: DataFrame, cols: list[str], probs: list[float]) -> dict[str, list[float | None]]:
    """Exact, linearly interpolated quantiles of each column."""
    return _quantiles_of_counts(pin(counted_values(df, cols)), cols, probs)


def _quantiles_of_counts(counts: DataFrame, cols: list[str], probs: list[float]) -> dict[str, list[float | None]]:
    """Quantiles from counts per value.

    Running counts over the sorted values say which places each value takes.
    Only the two neighbours of each quantile's place are fetched.
    """
    sizes = {r["column_name"]: r["n"] for r in counts.groupBy("column_name").agg(F.sum("n").alias("n")).collect()}
    first, places = 0, {}
    for c in sorted(sizes):  # the columns follow each other in one sorted order
        places[c] = [(first + math.floor(p * (sizes[c] - 1)), first + math.ceil(p * (sizes[c] - 1)), p * (sizes[c] - 1) % 1) for p in probs]
        first += sizes[c]
    wanted = sorted({place for spots in places.values() for low, high, _ in spots for place in (low, high)})
    if not wanted:
        return {c: [None] * len(probs) for c in cols}
    taken = F.filter(F.array(*map(F.lit, wanted)), lambda w: (w >= F.col("before")) & (w < F.col("before") + F.col("n")))
    found = running_total(counts, ["column_name", "v"], "n", "before").select("v", F.explode(taken).alias("place")).collect()
    at = {r["place"]: r["v"] for r in found}

    def between(low: int, high: int, part: float) -> float:
        a, b = at[low], at[high]
        return a if a == b else (1 - part) * a + part * b

    return {c: [between(*spot) for spot in places[c]] if c in places else [None] * len(probs) for c in cols}


def exact_quantiles(df: DataFrame, cols: list[str], probs: list[float]) -> DataFrame:
    """Linearly interpolated quantiles: ``column_name, prob, value``."""
    values = quantile_values(df, cols, probs)
    rows = [(c, float(p), None if v is None else float(v)) for c in cols for p, v in zip(probs, values[c])]
    return df.sparkSession.createDataFrame(rows, "column_name string, prob double, value double")


def approx_quantiles(values: DataFrame, col: str, probs: list[float], accuracy: int = 10000) -> DataFrame:
    """Percentiles from a mergeable sketch; rank error at most ``1/accuracy`` of the count."""
    row = values.agg(F.percentile_approx(_num(col), probs, accuracy).alias("q"))
    return row.select(
        F.explode(F.arrays_zip(F.array(*[F.lit(p) for p in probs]).alias("prob"), F.col("q").alias("value"))).alias("z")
    ).select(F.col("z.prob").alias("prob"), F.col("z.value").alias("value"))


def box_stats(df: DataFrame, cols: list[str]) -> DataFrame:
    """Quartiles, whiskers at 1.5 interquartile ranges and outlier counts of each column."""
    found = quantile_values(df, cols, [0.25, 0.5, 0.75])
    q = {c: None if found[c][0] is None else found[c] for c in cols}
    exprs = []
    for c in cols:
        if q[c] is None:
            q1 = med = q3 = None
            lo_f = hi_f = None
        else:
            q1, med, q3 = q[c]
            iqr = q3 - q1
            lo_f, hi_f = q1 - 1.5 * iqr, q3 + 1.5 * iqr
        x = _num(c)
        inside = (x >= F.lit(lo_f)) & (x <= F.lit(hi_f))
        exprs += [
            F.lit(q1).cast("double").alias(f"{c}__q1"),
            F.lit(med).cast("double").alias(f"{c}__median"),
            F.lit(q3).cast("double").alias(f"{c}__q3"),
            F.lit(None if q1 is None else q3 - q1).cast("double").alias(f"{c}__iqr"),
            F.min(F.when(inside, x)).alias(f"{c}__lower_whisker"),
            F.max(F.when(inside, x)).alias(f"{c}__upper_whisker"),
            F.count_if(x.isNotNull() & ~inside).alias(f"{c}__outliers"),
        ]
    fields = ["q1", "median", "q3", "iqr", "lower_whisker", "upper_whisker", "outliers"]
    return stack_row(df.agg(*exprs), cols, fields)


def histograms(spark: SparkSession, sources: list[tuple[DataFrame, list[str]]], bins: int = 20) -> DataFrame:
    """Equal-width histograms with empty bins; the last bin is closed; a constant column is one bin.

    ``sources`` pairs a frame with the columns to bin. Bounds come from one
    aggregate per frame; values are then binned by a projection and counted.
    """
    grid_rows = []
    counted = []
    for df, cols in sources:
        stats = df.agg(*[F.min(_num(c)).alias(f"{c}__lo") for c in cols],
                       *[F.max(_num(c)).alias(f"{c}__hi") for c in cols]).first()
        structs = []
        for c in cols:
            lo, hi = stats[f"{c}__lo"], stats[f"{c}__hi"]
            if lo is None:
                continue
            x = _num(c)
            if hi == lo:
                grid_rows.append((c, 0, float(lo), float(hi)))
                b = F.when(x.isNotNull(), F.lit(0))
            else:
                w = (hi - lo) / bins
                for i in range(bins):
                    grid_rows.append((c, i, lo + i * w, lo + (i + 1) * w))
                raw = F.floor((x - F.lit(lo)) / F.lit(w)).cast("int")
                raw = F.least(F.greatest(raw, F.lit(0)), F.lit(bins - 1))
                # Settle values that sit on an edge by the interval rule itself.
                down = x < F.lit(lo) + raw.cast("double") * F.lit(w)
                up = x >= F.lit(lo) + (raw + 1).cast("double") * F.lit(w)
                b = F.when(down, raw - 1).when(up, raw + 1).otherwise(raw)
                # greatest/least skip NULLs, so keep NULL input NULL explicitly.
                b = F.when(x.isNotNull(), F.least(F.greatest(b, F.lit(0)), F.lit(bins - 1)))
            structs.append(F.struct(F.lit(c).alias("column_name"), b.alias("bin")))
        if structs:
            counted.append(
                df.select(F.explode(F.array(*structs)).alias("s"))
                .select("s.*")
                .filter(F.col("bin").isNotNull())
                .groupBy("column_name", "bin")
                .agg(F.count(F.lit(1)).alias("n"))
            )
    grid = spark.createDataFrame(grid_rows, "column_name string, bin int, bin_lo double, bin_hi double")
    if not counted:
        return grid.withColumn("n", F.lit(0).cast("bigint"))
    counts = counted[0]
    for c in counted[1:]:
        counts = counts.unionByName(c)
    return grid.join(counts, ["column_name", "bin"], "left").select(
        "column_name", "bin", "bin_lo", "bin_hi", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")
    )


def kernel_density(values: DataFrame, col: str, grid: list[float], groups: tuple[str, ...] = ()) -> DataFrame:
    """``groups, x, n, density``: Gaussian kernel density on ``grid``, one curve for each group.

    All curves share one bandwidth, Scott's ``s * n^(-1/5)`` over all values,
    so that they can be compared. Values are first counted per distinct
    value; each distinct value then adds to every grid point through an
    array expression: no join, no pair table.
    """
    present = values.select(*groups, _num(col).alias("v")).where("v is not null")
    stats = present.agg(F.count("v").alias("n"), F.stddev_samp("v").alias("s")).first()
    # Without a bandwidth there is no curve.
    h = (stats["s"] or 0.0) * max(stats["n"], 1) ** -0.2
    g = F.array(*[F.lit(float(x)) for x in grid])
    heights = F.transform(g, lambda x: F.col("c") * F.exp(-F.pow((x - F.col("v")) / F.lit(h), 2) / F.lit(2.0)))
    per_value = present.where(F.lit(h > 0)).groupBy(*groups, "v").agg(F.count(F.lit(1)).alias("c"))
    sums = per_value.select(*groups, "c", F.posexplode(heights).alias("i", "d")).groupBy(*groups, "i").agg(
        F.sum("c").alias("n"), F.sum("d").alias("d"))
    return sums.select(*groups, F.get(g, F.col("i")).alias("x"), "n", (F.col("d") / (F.col("n") * F.lit(h * math.sqrt(2 * math.pi)))).alias("density"))


def correlations(df: DataFrame, cols: list[str]) -> DataFrame:
    """Pearson correlation of each column pair over rows where both are present.

    NULL when fewer than two such rows or a column is constant on them.
    """
    exprs = []
    pairs = list(combinations(cols, 2))
    for i, (a, b) in enumerate(pairs):
        both = F.col(a).isNotNull() & F.col(b).isNotNull() & ~F.isnan(a) & ~F.isnan(b)
        xa, xb = F.when(both, F.col(a)), F.when(both, F.col(b))
        exprs += [
            F.count_if(both).alias(f"p{i}__n"),
            F.try_divide(F.covar_samp(xa, xb), F.stddev_samp(xa) * F.stddev_samp(xb)).alias(f"p{i}__r"),
        ]
    row = df.agg(*exprs)
    structs = [
        F.struct(
            F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), F.col(f"p{i}__n").alias("n"),
            F.col(f"p{i}__r").cast("double").alias("correlation"),
        )
        for i, (a, b) in enumerate(pairs)
    ]
    return row.select(F.explode(F.array(*structs)).alias("s")).select("s.*")
