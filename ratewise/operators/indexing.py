"""Dense 0-based indexes over a global order, computed in parallel.

A window ``row_number()`` without a partition key runs in one task. Here the
keys are range-partitioned by a distributed sort, the sorted result is
checkpointed so its partitions are fixed, and each row's index is its
partition's offset (from a tiny table of partition sizes) plus its position
inside the partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratewise.session import pin


def dense_index(keys: DataFrame, order: list[Column | str] | None, index_col: str) -> DataFrame:
    """Add ``index_col`` numbering the rows 0..n-1 in ``order`` (which must be a total order).

    With ``order`` None the numbering is dense but arbitrary, and no sort is needed.
    """
    ordered = pin(keys.orderBy(*order) if order else keys)
    tagged = ordered.withColumn("_pid", F.spark_partition_id()).withColumn(
        "_pos", F.monotonically_increasing_id()
    )
    sizes = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first"))
    # One row per partition of the sorted keys, so this window is tiny.
    running = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "_pid", "_first", F.coalesce(F.sum("_n").over(running), F.lit(0)).alias("_offset")
    )
    return (
        tagged.join(F.broadcast(offsets), "_pid")
        .withColumn(index_col, (F.col("_offset") + F.col("_pos") - F.col("_first")).cast("bigint"))
        .drop("_pid", "_pos", "_first", "_offset")
    )


def running_total(df: DataFrame, order: list[str], amount: str, out: str) -> DataFrame:
    """Add ``out``: the sum of ``amount`` over all rows before this one in ``order`` (a total order)."""
    ordered = pin(df.orderBy(*order)).withColumn("_pid", F.spark_partition_id())
    # One row per partition of the sorted rows, so this window is tiny.
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ordered.groupBy("_pid").agg(F.sum(amount).alias("_sum")).select(
        "_pid", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy("_pid").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (ordered.withColumn("_before", F.coalesce(F.sum(amount).over(within), F.lit(0)))
            .join(F.broadcast(offsets), "_pid")
            .withColumn(out, F.col("_offset") + F.col("_before"))
            .drop("_pid", "_before", "_offset"))


def frequency_index(pairs: DataFrame, id_col: str, index_col: str) -> DataFrame:
    """Index distinct ``id_col`` values from 0 by row count descending, ties by id ascending.

    Returns ``id_col, index_col, n``: the mapping table for reverse lookup.
    """
    counts = pairs.groupBy(id_col).agg(F.count(F.lit(1)).alias("n"))
    return dense_index(counts, [F.desc("n"), F.asc(id_col)], index_col).withColumn(index_col, F.col(index_col).cast("int"))
