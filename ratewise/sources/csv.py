"""Headered CSV that survives long free text.

Fields are quoted where needed, quotes inside fields are doubled and line
breaks stay inside quoted fields, so synopsis text with commas, quotes,
blank lines and non-ASCII letters reads back unchanged. Writing is
parallel: one file per partition, never funnelled through one task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ratewise.operators.cleaning import sanitize_columns

_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "encoding": "UTF-8",
    # NULL is written as \N, so that an empty string ("") and NULL read back differently.
    "nullValue": "\\N",
    "lineSep": "\n",
    # Both default to true when writing, which would cut white space off the ends of a text.
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists", compression: str = "none") -> None:
    """Write ``df`` as a headered CSV folder, one file per partition.

    The default refuses to replace an existing folder; pass ``mode="overwrite"``
    only for a folder this run created itself.

    Doubles are first rendered as text that parses back to the same value,
    so no precision is lost in the file. Files compressed with ``gzip`` are
    read like plain ones.
    """
    from pyspark.sql.types import DoubleType, FloatType

    cols = []
    for field in df.schema.fields:
        if isinstance(field.dataType, (DoubleType, FloatType)):
            # Spark renders doubles with the shortest text that round-trips.
            cols.append(F.col(field.name).cast("string").alias(field.name))
        else:
            cols.append(F.col(field.name))
    (
        df.select(*cols)
        .write.mode(mode)
        .options(**_OPTIONS)
        .option("quoteAll", "false")
        .option("compression", compression)
        .csv(path)
    )


def read_csv(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """Read a headered, multi-line CSV folder; all strings unless ``schema`` is given."""
    reader = spark.read.options(**_OPTIONS)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read a headered, multi-line CSV folder and infer the column types."""
    return spark.read.options(**_OPTIONS).option("inferSchema", "true").csv(path)


#: Parts in which two tables are compared before their rows are.
PARTS = 4096


def _digests(df: DataFrame, key: list[str], others: list[str]) -> DataFrame:
    """``part, n, low, high``: how many rows each part of the keys has, and the sums of the halves of their hashes."""
    # A hash passes over NULLs, so where they stand is hashed too.
    hashed = F.xxhash64(*key, *others, *[F.col(c).isNull() for c in others])
    rows = df.select(_part(key).alias("part"), hashed.alias("hash"))
    return rows.groupBy("part").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("hash").bitwiseAND(F.lit(0xFFFFFFFF))).alias("low"), F.sum(F.shiftrightunsigned("hash", 32)).alias("high"))


def _part(key: list[str]) -> Column:
    return F.pmod(F.xxhash64(*key), F.lit(PARTS))


def differences(expected: DataFrame, actual: DataFrame, key: list[str]) -> int:
    """Rows missing on either side or differing in any column, matched by a unique ``key``.

    Both tables are first summed up in parts, which moves no rows. Parts whose
    sums agree are equal. Only the rows of the others meet in a full outer join on
    the key, with NULL-safe comparisons of the other columns.
    """
    others = [c for c in expected.columns if c not in key]
    a, b = (_digests(df, key, others).withColumnsRenamed({c: f"{c}_{side}" for c in ("n", "low", "high")}) for df, side in ((expected, "a"), (actual, "b")))
    equal = F.lit(True)
    for c in ("n", "low", "high"):
        equal = equal & F.col(f"{c}_a").eqNullSafe(F.col(f"{c}_b"))
    unlike = [r["part"] for r in a.join(b, "part", "full").where(~equal).select("part").collect()]  # at most PARTS values
    if not unlike:
        return 0
    expected, actual = (df.where(_part(key).isin(unlike)) for df in (expected, actual))
    a = expected.select(*key, *[F.col(c).alias(f"a_{c}") for c in others], F.lit(True).alias("_in_a"))
    b = actual.select(*key, *[F.col(c).alias(f"b_{c}") for c in others], F.lit(True).alias("_in_b"))
    joined = a.join(b, key, "full")
    differs = F.col("_in_a").isNull() | F.col("_in_b").isNull()
    for c in others:
        differs = differs | ~F.col(f"a_{c}").eqNullSafe(F.col(f"b_{c}"))
    # Repeated keys on one side would hide in the join; the row counts catch them.
    return joined.filter(differs).count() + abs(expected.count() - actual.count())


#: Files from elsewhere: an empty field is NULL, and a record that does not fit the columns is kept as it stands.
_FOREIGN = {**_OPTIONS, "nullValue": "", "emptyValue": "", "mode": "PERMISSIVE", "columnPruning": "false"}


@dataclass
class Import:
    """What an import stored: both kinds of records in ``folder``, by the column ``damaged``, and how many there are."""

    folder: str
    good: DataFrame
    damaged: DataFrame
    good_count: int
    damaged_count: int


def infer_types(texts: DataFrame, number_share: float = 0.9) -> dict[str, str]:
    """A type for every text column, from all of its values.

    A column holds numbers if at least ``number_share`` of its non-empty
    values do, so a few damaged values don't turn it into text. It is
    ``bigint`` if all its numbers are whole and have no decimal point.
    """

    def counts(c: str) -> Column:
        number = F.col(f"`{c}`").try_cast("double").isNotNull()
        whole = F.col(f"`{c}`").try_cast("bigint").isNotNull() & ~F.contains(F.col(f"`{c}`"), F.lit("."))
        return F.struct(F.count(f"`{c}`").alias("values"), F.count_if(number).alias("numbers"), F.count_if(whole).alias("whole")).alias(c)

    found = texts.agg(*map(counts, texts.columns)).first()
    types = {}
    for name, n in zip(texts.columns, found):
        if not n["values"] or n["numbers"] < number_share * n["values"]:
            types[name] = "string"
        else:
            types[name] = "bigint" if n["whole"] == n["numbers"] else "double"
    return types


def import_csv(spark: SparkSession, path: str, out: str, raw_col: str = "raw") -> Import:
    """Import a folder of headered CSV files from elsewhere into the new folder ``out``, without losing a record.

    Column types are inferred from the files and column names cleaned. A
    record is damaged if its number of fields is not the header's, or if it
    has text where a column holds numbers. Good records are stored in
    ``out/damaged=false``, damaged ones, as they stand in the file, in
    ``out/damaged=true``. All files must have the same header.
    """
    texts = spark.read.options(**_FOREIGN).csv(path)
    types = infer_types(texts)
    schema = StructType.fromDDL(", ".join(f"`{c}` {t}" for c, t in types.items())).add(raw_col, "string")
    records = spark.read.schema(schema).options(**_FOREIGN, columnNameOfCorruptRecord=raw_col).csv(path)
    damaged = F.col(raw_col).isNotNull()
    seen = Observation("imported records")
    clean = sanitize_columns(records)
    rows = clean.select(*[F.when(~damaged, F.col(c)).alias(c) for c in clean.columns[:-1]], raw_col, damaged.alias("damaged"))
    rows.observe(seen, F.count_if(~damaged).alias("good"), F.count_if(damaged).alias("damaged")).write.partitionBy("damaged").parquet(out)
    stored = spark.read.schema(rows.schema).parquet(out)
    return Import(out, stored.where("not damaged").drop("damaged", raw_col), stored.where("damaged").select(raw_col), seen.get["good"], seen.get["damaged"])
