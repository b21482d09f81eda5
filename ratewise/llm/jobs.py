"""Each text operator applied to a folder of tables: ``job(spark, tables_folder)`` returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.llm import centroids, language, mixing, packing, quality, sharding, urls
from ratewise.llm.infill import fill_in_middle, restore
from ratewise.llm.near_duplicates import near_duplicates
from ratewise.llm.near_vectors import near_vectors
from ratewise.llm.repeats import remove_repeats
from ratewise.llm.search import top_inner_products

#: Host, start of the path, and what becomes of the pages there.
SITES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"), ("com", "/fr/", "allow"), ("com", "/de/", "block")]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard of at most 64 MiB of text."""
    return sharding.shard(_table(spark, folder, "documents")).select("doc_id", "shard", "bytes", "shard_bytes")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learnt from three quarters of those with a known one."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    found = language.identify(docs, language.fit(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document go into a mix in which the sources weigh 1, 2, 3, 1, 2, 3 and so on."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "source")
    return mixing.schedule(docs, mixing.rank_weights(docs)).select("doc_id", "size", "source_size", "target", "taken")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 1024 tokens, with a checksum of its ids."""
    return packing.pack(_table(spark, folder, "documents")).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five vectors with the highest inner product for every fiftieth vector."""
    return top_inner_products(_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's class of near duplicates and its number of links to others."""
    return near_duplicates(_table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document lie in passages of 50 words or more that an earlier document holds."""
    docs = remove_repeats(_table(spark, folder, "documents").select("doc_id", "text"))
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return docs.select("doc_id", "n_words", "n_removed", F.sha2(words.cast("binary"), 256).alias("kept_sha256"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality from its text and its site: the source, with a section for each language."""
    docs = _table(spark, folder, "documents")
    return quality.classify(docs, quality.fit(docs, _table(spark, folder, "labels")), F.col("source"), F.col("lang"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages the URL rules allow."""
    pages = _table(spark, folder, "pages").select("page_id", "url")
    return urls.judge(pages, urls.rule_table(spark, urls.site_rules(SITES))).select("page_id", "host", "path", "rule", "verdict")


def infill_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as a fill-in-the-middle example, with checksums of it and of the text rebuilt from it."""
    examples = fill_in_middle(_table(spark, folder, "documents"))
    back = restore(F.col("output"), F.col("form"))
    return examples.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2(F.col("output").cast("binary"), 256).alias("output_sha256"),
                           F.sha2(back.cast("binary"), 256).alias("restored_sha256"))


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector's cluster among eight, and how closely the clusters fit."""
    return centroids.cluster(_table(spark, folder, "embeddings"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector's number of near duplicates, and which of them stands for the group."""
    return near_vectors(_table(spark, folder, "embeddings"))
