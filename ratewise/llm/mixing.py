"""Mix sources to target weights by weighted fair queueing.

Each source is shuffled and laid end to end. A document's virtual finish time
is the source's words up to its end divided by the source's target, so at any
virtual time every source has delivered the same share of its target. Sorted
by finish time, the documents form the mix; at time 1 the budget is used up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Every source is laid out in parts, so many that one of them holds about so many documents of all sources.
PART_DOCS = 2_000
WORD = r"[^\x20\x09-\x0D]+"


def targets(sizes: DataFrame, max_repeats: int, budget: int | None = None) -> DataFrame:
    """Add ``target`` to ``source, weight, source_size``: words in proportion to the weights.

    No target exceeds ``max_repeats`` times the source's size; what is over
    goes to the other sources by their weights. The budget is the size of all
    sources unless given.
    """
    everything = Window.partitionBy()
    by_limit = Window.orderBy("_full", F.col("source").asc_nulls_last())
    from_here = by_limit.rowsBetween(0, Window.unboundedFollowing)
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    limit = F.col("source_size") * F.lit(max_repeats)
    # A source is full once the words per unit of weight reach _full. Sources fill up in that order.
    return (sizes.withColumn("_full", limit / F.col("weight"))
            .withColumn("_budget", F.lit(budget).cast("double") if budget is not None else F.sum("source_size").over(everything))
            .withColumn("_level", (F.col("_budget") - F.coalesce(F.sum(limit).over(before), F.lit(0))) / F.sum("weight").over(from_here))
            .withColumn("_level", F.min(F.when(F.col("_level") <= F.col("_full"), F.struct("_full", "_level"))).over(everything)["_level"])
            .withColumn("target", F.least(limit.cast("double"), F.col("_level") * F.col("weight")))
            .drop("_full", "_budget", "_level"))


def rank_weights(docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3), source_col: str = "source") -> DataFrame:
    """``source, weight``: the sources in code point order, null last, take the weights in turn."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return docs.select(F.col(source_col).alias("source")).distinct().select(
        "source", F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int")).cast("double").alias("weight"))


def schedule(docs: DataFrame, weights: DataFrame, max_repeats: int = 3, budget: int | None = None, seed: int = 11,
             id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """``docs`` with their place in the mix, sorted by it.

    Adds ``size`` (words between white space; 0 for null), ``source_size``,
    ``target``, ``begin`` (the source's words before the document), ``taken``
    (words that the mix takes of it, repeats counted) and ``finish`` (virtual
    time of its first copy's end; null if its source's target is 0). The
    document that is being served when the budget ends is taken in part.
    Null is a source like any other; one without a weight is left out of the
    mix. The order depends on ids and ``seed`` alone. Existing columns with
    the new names are replaced.
    """
    queue = _place(docs, weights, max_repeats, budget, seed, id_col, text_col, source_col)
    return queue.orderBy(F.col("finish").asc_nulls_last(), id_col)


def _place(docs: DataFrame, weights: DataFrame, max_repeats: int, budget: int | None, seed: int,
           id_col: str, text_col: str, source_col: str) -> DataFrame:
    """The rows of :func:`schedule` in no order."""
    words = F.size(F.regexp_extract_all(text_col, F.lit(WORD), F.lit(0)))
    docs = docs.withColumn("size", F.when(F.col(text_col).isNull(), 0).otherwise(words).cast("long"))
    sizes = docs.groupBy(F.col(source_col).alias("source")).agg(F.sum("size").alias("source_size"))
    weighed = sizes.join(weights, sizes.source.eqNullSafe(weights.source)).select(sizes.source, "weight", "source_size")
    # Never null, so that the join with the parts and the window can share one exchange of the texts.
    name = lambda source: F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit("")).alias("_queue")
    plan = targets(weighed, max_repeats, budget).select(name("source"), "source_size", "target")
    at = F.xxhash64(F.lit(seed), id_col)
    part = F.pmod(at, F.lit(-(-docs.count() // PART_DOCS) or 1))
    docs = docs.drop("source_size", "target", "begin", "taken", "finish").select("*", at.alias("_at"), part.alias("_part"), name(source_col))
    before = F.sum("_words").over(Window.partitionBy("_queue").orderBy("_part")) - F.col("_words")
    parts = docs.groupBy("_queue", "_part").agg(F.sum("size").alias("_words")).withColumn("_before", before).join(plan, "_queue").drop("_words")
    within = Window.partitionBy("_queue", "_part").orderBy("_at", id_col, "size").rowsBetween(Window.unboundedPreceding, 0)
    placed = docs.join(parts, ["_queue", "_part"]).withColumn("begin", F.col("_before") + F.sum("size").over(within) - F.col("size"))
    served = sum((F.greatest(F.lit(0), F.least("size", F.floor("target") - F.col("begin") - F.col("source_size") * k))
                  for k in range(max_repeats)), F.lit(0))
    return placed.withColumn("taken", served.cast("long")).withColumn(
        "finish", F.when(F.col("target") > 0, (F.col("begin") + F.col("size")) / F.col("target"))
    ).drop("_queue", "_part", "_before", "_at")


def mixed(docs: DataFrame, weights: DataFrame, max_repeats: int = 3, budget: int | None = None, seed: int = 11,
          id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The documents of the mix in its order, with the columns of ``docs``.

    Documents are repeated or left out as :func:`schedule` says. One that is
    taken in part keeps its first words, joined by spaces.
    """
    queue = _place(docs, weights, max_repeats, budget, seed, id_col, text_col, source_col).where("taken > 0")
    copies = queue.withColumn("_copy", F.explode(F.sequence(F.lit(0).cast("long"), F.ceil(F.col("taken") / F.col("size")) - 1)))
    words = F.least("size", F.col("taken") - F.col("_copy") * F.col("size")).cast("int")
    cut = F.array_join(F.slice(F.regexp_extract_all(text_col, F.lit(WORD), F.lit(0)), F.lit(1), words), " ")
    finish = (F.col("_copy") * F.col("source_size") + F.col("begin") + words) / F.col("target")
    return (copies.withColumn("finish", finish).withColumn(text_col, F.when(words < F.col("size"), cut).otherwise(F.col(text_col)))
            .orderBy("finish", id_col).select(*docs.columns))
