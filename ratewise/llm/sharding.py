"""Divide documents into shards of bounded size by extendible hashing.

A shard holds all documents whose hash starts with its bits. The directory
starts with one shard; only a shard over the limit is split on one more bit.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewise.session import pin

#: Bits by which the directory's cells are finer than an average shard.
SPARE_BITS = 6
HASH_BITS = 63


def _prefix(value: Column, have: int, want: Column | int) -> Column:
    """The first ``want`` of ``have`` bits."""
    return F.call_function("shiftright", value, (F.lit(have) - want).cast("int"))


def directory(sizes: DataFrame, limit_bytes: int) -> list[tuple[int, DataFrame]]:
    """The directory for ``hash, bytes`` rows: pairs of a cell width in bits and its ``cell, depth, shard_bytes`` table.

    Nearly always there is one table. A cell that is itself over the limit is
    looked up in the next, finer table.
    """
    tables, width, rest = [], 0, sizes
    while width < HASH_BITS:
        total = rest.agg(F.sum("bytes")).first()[0]
        if not total:
            break
        last, width = width, min(HASH_BITS, width + max(0, math.ceil(math.log2(max(1, total / limit_bytes)))) + SPARE_BITS)
        cells = rest.groupBy(_prefix(F.col("hash"), HASH_BITS, width).alias("cell")).agg(F.sum("bytes").alias("bytes"))
        tried = cells.select("cell", "bytes", F.explode(F.sequence(F.lit(last), F.lit(width))).alias("depth")).withColumn(
            "node", _prefix(F.col("cell"), width, F.col("depth")))
        fits = tried.groupBy("depth", "node").agg(F.sum("bytes").alias("shard_bytes")).where(
            (F.col("shard_bytes") <= limit_bytes) | (F.col("depth") == HASH_BITS))
        table = tried.join(fits, ["depth", "node"]).groupBy("cell").agg(F.min(F.struct("depth", "shard_bytes")).alias("leaf")).select("cell", "leaf.*")
        table = pin(table)
        tables.append((width, table))
        rest = pin(rest.withColumn("cell", _prefix(F.col("hash"), HASH_BITS, width)).join(table, "cell", "left_anti").drop("cell"))
    return tables


def shard(docs: DataFrame, limit_bytes: int = 64 << 20, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with ``shard`` (its bits, after a ``b``), ``shard_bytes`` and ``bytes`` (the row's UTF-8 text).

    No shard's texts exceed ``limit_bytes`` together, with two exceptions: a
    longer text has a shard of its own, and equal rows, which no hash can part,
    stay in one. Null texts have 0 bytes. A row's shard depends on its id and
    text, not on the order or number of partitions. Existing columns with the
    new names are replaced.
    """
    docs = docs.withColumns({
        "bytes": F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long"),
        "shard": F.call_function("shiftrightunsigned", F.xxhash64(id_col, text_col), F.lit(64 - HASH_BITS)),
    })
    large = F.col("bytes") > limit_bytes
    out = docs.withColumn("_leaf", F.when(large, F.struct(F.lit(HASH_BITS).alias("depth"), F.col("bytes").alias("shard_bytes"))))
    for width, table in directory(docs.where(~large).select(F.col("shard").alias("hash"), "bytes"), limit_bytes):
        found = table.select(F.col("cell").alias("_cell"), F.struct("depth", "shard_bytes").alias("_found"))
        out = (out.withColumn("_cell", _prefix(F.col("shard"), HASH_BITS, width)).join(found, "_cell", "left")
               .withColumn("_leaf", F.coalesce("_leaf", "_found")).drop("_cell", "_found"))
    leaf = F.coalesce("_leaf", F.struct(F.lit(0).alias("depth"), F.lit(0).cast("long").alias("shard_bytes")))
    bits = F.lpad(F.bin("shard"), HASH_BITS, "0").substr(F.lit(1), leaf["depth"])
    return out.withColumns({"shard": F.concat(F.lit("b"), bits), "shard_bytes": leaf["shard_bytes"]}).drop("_leaf")
