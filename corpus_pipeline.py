"""Turn raw documents into packed training sequences.

Each stage takes ``(spark, docs, tables_folder)`` and returns the documents
that it keeps, with the same columns; the last returns sequences. ``run``
stores every stage's result, so a lost executor costs no more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.llm import language, mixing, packing
from ratewise.llm.near_duplicates import near_duplicates
from ratewise.llm.repeats import remove_repeats
from ratewise.session import run_dir, write_table

#: Texts below this score are in no known language, or no prose. Shorter ones than ``TELLING_LENGTH`` characters don't tell.
LEAST_LANGUAGE_SCORE, TELLING_LENGTH = 0.3, 100


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents in a language that the labelled ones teach; a missing label is filled in."""
    found = language.identify(docs, language.fit(docs))
    clear = (F.col("score") >= LEAST_LANGUAGE_SCORE) | (F.length("text") < TELLING_LENGTH)
    return found.where((F.col("lang_pred") != "und") & clear).withColumn("lang", F.coalesce("lang", "lang_pred")).select(*docs.columns)


def first_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each class of near duplicates. Rows without an id stay."""
    first = near_duplicates(docs).where("doc_id = class_id").select("doc_id").distinct()
    kept = docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return kept.select(*docs.columns).unionByName(docs.where("doc_id is null"))


def without_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that an earlier document holds; documents of which nothing is left go."""
    kept = remove_repeats(docs).where("n_removed = 0 or n_removed < n_words")
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mix_of_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat and leave out documents until the sources weigh 1, 2, 3, 1, 2, 3 and so on."""
    return mixing.mixed(docs, mixing.rank_weights(docs)).withColumn("n_chars", F.length("text").cast("long"))


def sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents into sequences of 1024 tokens."""
    return packing.pack(docs)


STAGES = [
    ("language", known_language),
    ("near duplicates", first_of_near_duplicates),
    ("repeated passages", without_repeated_passages),
    ("mix", mix_of_sources),
    ("pack", sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's ``documents`` table."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, folder), run_dir(spark, f"corpus-{name}".replace(" ", "-")))
    return docs
