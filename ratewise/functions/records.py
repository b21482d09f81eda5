"""Decoding of key-value rating writes.

A rating write has the key ``<user_id>_<anime_id>`` and the rating as text
in its value. Entity keys (``user:<id>``, ``anime:<id>``), malformed keys
and values that are not finite decimal numbers are not ratings. The same
expressions serve batch tables and streams.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# \z is the very end; $ would also match before a final line break.
RATING_KEY = r"^[0-9]+_[0-9]+\z"
DECIMAL = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)\z"


def key_user(key: Column) -> Column:
    return F.when(key.rlike(RATING_KEY), F.substring_index(key, "_", 1).try_cast("bigint"))


def key_item(key: Column) -> Column:
    return F.when(key.rlike(RATING_KEY), F.substring_index(key, "_", -1).try_cast("bigint"))


def value_rating(value: Column) -> Column:
    v = F.trim(value)
    num = v.try_cast("double")
    finite = num.isNotNull() & ~F.isnan(num) & (F.abs(num) < F.lit(float("inf")))
    return F.when(v.rlike(DECIMAL) & finite, num)


def with_decoded(records: DataFrame, key: str = "key", value: str = "value") -> DataFrame:
    """Add ``user_id, anime_id, rating`` and a ``valid`` flag to raw records."""
    k, v = F.col(key), F.col(value)
    out = records.withColumns(
        {"user_id": key_user(k), "anime_id": key_item(k), "rating": value_rating(v)}
    )
    return out.withColumn(
        "valid",
        F.col("user_id").isNotNull() & F.col("anime_id").isNotNull() & F.col("rating").isNotNull(),
    )


def decode(records: DataFrame, keep: tuple[str, ...] = ("seq",)) -> DataFrame:
    """Only the valid rating writes, typed: ``*keep, user_id, anime_id, rating``."""
    return (
        with_decoded(records)
        .filter(F.col("valid"))
        .select(*keep, "user_id", "anime_id", "rating")
    )
