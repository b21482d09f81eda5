"""Identify the language of texts with one bit-sliced Bloom filter for all languages.

Slot s of the filter is a bit mask: bit l is set if an n-gram of language l
hashes to s. The slots of an n-gram, combined by AND, name every language
that holds it. A text's score for a language is the share of its n-grams in
that language's filter, corrected for the filter's false positives.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratewise.llm.text import mix, slices, utf8
from ratewise.session import python_workers_see_package

#: Bytes of an n-gram. Accented letters take two.
GRAM = 5
SLOT_BITS = 18
#: Languages in one mask; more languages take more masks.
MASK = 64


@dataclass
class LanguageFilters:
    """``masks[m, slot]`` for languages 64*m to 64*m+63, and each language's rates of hits outside and inside it."""

    languages: list[str]
    masks: np.ndarray
    false_rate: np.ndarray
    own_rate: np.ndarray

    def hits(self, grams: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How many of each row's n-grams every language's filter holds."""
        one, two = _slots(grams)
        out = np.zeros((len(self.languages), len(at) - 1), np.int64)
        some = np.diff(at) > 0
        for m, masks in enumerate(self.masks):
            held = masks[one] & masks[two]
            for n in range(m * MASK, min(len(self.languages), (m + 1) * MASK)):
                if some.any():
                    bit = ((held >> np.uint64(n - m * MASK)) & np.uint64(1)).astype(np.int32)
                    out[n, some] = np.add.reduceat(bit, at[:-1][some])
        return out

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Each row's best language (a position in ``languages``) and score."""
        grams, at = ngrams(texts)
        share = self.hits(grams, at) / np.maximum(np.diff(at), 1)
        score = np.clip((share - self.false_rate[:, None]) / np.maximum(self.own_rate - self.false_rate, 1e-9)[:, None], 0, 1)
        best = np.argmax(np.where(score < 1, score, 1 + share), axis=0)
        return best, score[best, np.arange(len(best))]


def _slots(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    x = mix(grams)
    return (x >> np.uint64(64 - SLOT_BITS)).astype(np.int64), (x & np.uint64((1 << SLOT_BITS) - 1)).astype(np.int64)


#: Letters as they are, in lower case; bytes above 127 belong to letters; all else parts words.
_FOLD = np.array([b if b > 127 or chr(b).islower() else b + 32 if chr(b).isupper() else 32 for b in range(256)], np.uint8)


def ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The byte n-grams of each row's words, a space before and after each word, and the row offsets into them."""
    data, offsets = utf8(texts)
    # A space around every row keeps its first and last word apart from its neighbours'.
    body = np.full(len(data) + len(offsets), 32, np.uint8)
    row = np.repeat(np.arange(1, len(offsets)), np.diff(offsets))
    body[np.arange(len(data)) + row] = _FOLD[data]
    edge = offsets + np.arange(len(offsets))
    solid = body != 32
    keep = solid.copy()
    keep[1:] |= solid[:-1]  # one space after each word
    keep[0] = True
    at = np.concatenate(([0], np.cumsum(keep)))[edge]
    body = body[keep].astype(np.uint64)
    size = len(body) - GRAM + 1
    if size <= 0:
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    grams = body[:size].copy()
    for k in range(1, GRAM):
        grams |= body[k : k + size] << np.uint64(8 * k)
    first = np.minimum(at, size)
    last = np.minimum(np.maximum(at[1:] - GRAM + 2, at[:-1]), size)  # n-grams that end in the row's last space
    counts = np.maximum(last - first[:-1], 0)
    own = np.repeat(first[:-1] - np.concatenate(([0], np.cumsum(counts)[:-1])), counts) + np.arange(counts.sum())
    return grams[own], np.concatenate(([0], np.cumsum(counts)))


def fit(docs: DataFrame, sample: int = 500, size: int = 12_000, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> LanguageFilters:
    """Learn the filters from at most ``sample`` texts of each language, chosen by a hash of their ids.

    Null texts teach nothing, though they count towards ``sample``.
    A language's filter takes its ``size`` commonest n-grams, without those
    that are over four times as common in another language.
    """
    python_workers_see_package(docs.sparkSession)
    known = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    labelled = docs.where(F.col(lang_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.xxhash64(F.lit(3), id_col).alias("at"))
    # Only ids with low hashes, about four times as many as wanted, are sorted; so a common language fills no task.
    counts = F.broadcast(labelled.groupBy("lang").agg(F.count("*").alias("of")))  # one row a language
    low = labelled.join(counts, "lang").where(F.col("at") / 2.0**64 + 0.5 <= 4.0 * sample / F.col("of"))
    order = F.row_number().over(Window.partitionBy("lang").orderBy("at", "id"))
    chosen = low.withColumn("n", order).where(F.col("n") <= sample).select("id", "lang").distinct()
    texts = known.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).join(
        F.broadcast(chosen), ["id", "lang"])  # at most ``sample`` ids a language

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for b in batches for part in slices(b, "text")):
            grams, at = ngrams(batch.column("text"))
            langs = batch.column("lang").to_numpy(zero_copy_only=False)
            for lang in set(langs):
                found, n = np.unique(grams[np.repeat(langs == lang, np.diff(at))].view(np.int64), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(found), pa.string()), pa.array(found), pa.array(n)], ["lang", "gram", "n"])

    counts = texts.select("lang", "text").mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    rates = counts.withColumn("rate", F.col("n") / F.sum("n").over(Window.partitionBy("lang"))).withColumn(
        "most", F.max("rate").over(Window.partitionBy("gram"))).where("rate * 4 >= most")
    top = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("rate"), "gram"))
    # At most ``size`` rows a language come to Spark's driver.
    table = rates.withColumn("place", top).where(F.col("place") <= size).select("lang", "gram", "rate").toPandas()
    languages = sorted(table["lang"].unique())
    masks = np.zeros((max(1, -(-len(languages) // MASK)), 1 << SLOT_BITS), np.uint64)
    own = np.array([table.loc[table["lang"] == lang, "rate"].sum() for lang in languages])
    fill = np.zeros(len(languages))
    for n, lang in enumerate(languages):
        bit = np.uint64(1) << np.uint64(n % MASK)
        for slots in _slots(table.loc[table["lang"] == lang, "gram"].to_numpy(np.int64).view(np.uint64)):
            masks[n // MASK, slots] |= bit
        fill[n] = ((masks[n // MASK] & bit) > 0).mean()
    return LanguageFilters(languages, masks, fill**2, own)


def identify(docs: DataFrame, filters: LanguageFilters, text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1).

    ``und`` stands for texts that are null or have no letter, with score 0.
    The whole text counts, in any number of words. Texts whose n-grams no
    language holds get the first language with score 0, so a low score means
    an unknown language or no prose. Existing columns with the new names are
    replaced.
    """
    spark = docs.sparkSession
    python_workers_see_package(spark)
    shared = spark.sparkContext.broadcast(filters)  # 2 MB for every 64 languages

    @F.arrow_udf("lang string, score double")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        names = np.array([*shared.value.languages, "und"], object)
        for texts in batches:
            found = [shared.value.predict(part.column("text")) for part in slices(pa.record_batch([texts], ["text"]), "text")]
            best, score = (np.concatenate([f[i] for f in found]) if found else np.zeros(0, int) for i in (0, 1))
            yield pa.StructArray.from_arrays([pa.array(names[best], pa.string()), pa.array(score, pa.float64())], ["lang", "score"])

    text = F.col(text_col)
    letters = text.isNotNull() & text.rlike(r"\p{L}")
    known = letters & F.lit(bool(filters.languages))
    # Spark copies a deterministic function into filters on its result, and every text would be scored twice.
    return docs.withColumn("_found", predict.asNondeterministic()(text)).withColumns({
        "lang_pred": F.when(known, F.col("_found.lang")).otherwise("und"),
        "score": F.when(known, F.col("_found.score")).otherwise(0.0)}).drop("_found")
