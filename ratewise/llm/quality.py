"""Classify documents by quality from their text and from the site they come from.

A logistic regression on character statistics gives each text's own evidence.
Sites (hosts) and their sections (paths) get posterior rates of good documents
by hierarchical empirical Bayes: a section leans on its host, a host on the
whole corpus, and the fewer documents it has, the more. A document's final
probability combines its evidence with its section's rate.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewise.llm.text import Words, mix, slices
from ratewise.session import pin, python_workers_see_package

#: Hashed pairs of neighbouring bytes.
PAIRS = 512


def features(texts: pa.Array) -> np.ndarray:
    """Per row: log counts, words, shares of kinds of characters and of distinct words, and frequencies of byte pairs."""
    words = Words(texts)
    data, rows = words.data, len(words.offsets) - 1
    size, count = np.diff(words.offsets), np.diff(words.first)
    row = np.repeat(np.arange(rows), size)
    kinds = np.zeros(256, np.int64)  # 0: letters and the rest
    for n, chars in enumerate(("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " ", "\n\r\t", ".,;:'\"-?()"), 1):
        kinds[[ord(c) for c in chars]] = n
    kinds[[b for b in range(33, 127) if not chr(b).isalnum() and not kinds[b]]] = 6
    share = np.bincount(row * 7 + kinds[data], minlength=rows * 7).reshape(rows, 7)[:, 1:] / np.maximum(size, 1)[:, None]
    within = np.flatnonzero(row[:-1] == row[1:])  # a text's last byte and the next text's first are no pair
    pair = mix(data[within].astype(np.uint64) << np.uint64(8) | data[within + 1]) % np.uint64(PAIRS)
    pairs = np.bincount(row[within] * PAIRS + pair.astype(np.int64), minlength=rows * PAIRS).reshape(rows, PAIRS) / np.maximum(size, 1)[:, None]
    distinct = np.array([len(np.unique(words.hash[a:b])) for a, b in zip(words.first[:-1], words.first[1:])]) if rows else np.zeros(0)
    own = np.stack([np.log1p(size), np.log1p(count), size / np.maximum(count, 1) / 10, distinct / np.maximum(count, 1)], 1)
    return np.concatenate((own, share * 4, np.sqrt(pairs)), 1).astype(np.float32)


@dataclass
class TextClassifier:
    weights: np.ndarray
    bias: float

    def probability(self, texts: pa.Array) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(features(texts) @ self.weights + self.bias, -30, 30)))


def fit(docs: DataFrame, labels: DataFrame, sample: int = 20_000, id_col: str = "doc_id", text_col: str = "text",
        label_col: str = "quality") -> TextClassifier:
    """Fit on about ``sample`` labelled texts, chosen by a hash of their ids. Rows without text or label are left out."""
    python_workers_see_package(docs.sparkSession)
    known = labels.where(F.col(label_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("label"))
    share = sample / max(sample, known.count())
    chosen = known.where(F.pmod(F.xxhash64(F.lit(5), "id"), F.lit(1_000_000)) < int(share * 1_000_000))
    texts = docs.where(F.col(text_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(chosen, "id")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for b in batches for part in slices(b, "text", 1 << 20)):
            yield pa.RecordBatch.from_arrays([pa.array([*features(batch.column("text"))], pa.list_(pa.float32())), batch.column("label")], ["x", "label"])

    rows = pin(texts.select("text", "label").mapInArrow(measure, "x array<float>, label double"))
    seen = [r["label"] for r in rows.select("label").distinct().limit(2).collect()]
    if len(seen) < 2:  # nothing to tell apart
        return TextClassifier(np.zeros(len(features(pa.array([""]))[0])), 30.0 if seen == [1.0] else -30.0 if seen else 0.0)
    model = LogisticRegression(maxIter=60, regParam=1e-4).fit(rows.select(array_to_vector("x").alias("features"), "label"))
    return TextClassifier(model.coefficients.toArray(), model.intercept)


def _strength(groups: DataFrame, mean: Column) -> Column:
    """How many documents a group's parent is worth, from how far the groups' rates lie apart (method of moments)."""
    rate, n = F.col("good") / F.col("n"), F.col("n")
    spread = F.sum(n * (rate - mean) ** 2) - F.sum(F.col("noise") / n)
    between = F.greatest(spread / F.sum(n), F.lit(1e-6))
    return F.least(F.greatest(F.max(mean * (1 - mean)) / between - 1, F.lit(1.0)), F.lit(1e6))


def classify(docs: DataFrame, model: TextClassifier, host: Column, path: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, text_score, site_rate, quality, keep`` for every row.

    ``text_score`` is the text's own probability of being good, ``site_rate``
    the rate expected in its section from the other documents there, and
    ``quality`` both combined; rows of at least 0.5 are kept. Null and empty
    texts are scored as empty; null hosts and paths are groups like any other.
    Other columns are ignored.
    """
    spark = docs.sparkSession
    python_workers_see_package(spark)
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            parts = slices(pa.record_batch([texts], ["text"]), "text")
            yield pa.array([p for part in parts for p in shared.value.probability(part.column("text"))], pa.float64())

    key = F.struct(F.coalesce(host, F.lit("")).alias("host"), F.coalesce(path, F.lit("")).alias("path"))
    rows = pin(docs.select(F.col(id_col).alias("id"), key.alias("site"), score(text_col).alias("p")).select("id", "site.*", "p"))
    sections = rows.groupBy("host", "path").agg(F.count("*").alias("n"), F.sum("p").alias("good"), F.sum(F.col("p") * (1 - F.col("p"))).alias("noise"))
    hosts = sections.groupBy("host").agg(*(F.sum(c).alias(c) for c in ("n", "good", "noise")))
    total = hosts.agg(F.sum("good"), F.sum("n")).first()
    mean = (total[0] or 0.0) / (total[1] or 1)
    over_hosts = hosts.agg(_strength(hosts, F.lit(mean))).first()[0] or 1.0
    hosts = hosts.select("host", ((F.col("good") + over_hosts * mean) / (F.col("n") + over_hosts)).alias("host_rate"))
    sections = sections.join(hosts, "host")
    over_sections = sections.agg(_strength(sections, F.col("host_rate"))).first()[0] or 1.0
    # A document is no evidence about itself, so its own score is taken out of its section's.
    rate = (F.col("good") - F.col("p") + over_sections * F.col("host_rate")) / (F.col("n") - 1 + over_sections)
    bounded = lambda x: F.least(F.greatest(x, F.lit(1e-6)), F.lit(1 - 1e-6))
    odds = lambda x: F.log(bounded(x) / (1 - bounded(x)))
    logit = odds(F.col("p")) + odds(F.col("site_rate")) - odds(F.lit(mean))
    return (rows.join(sections, ["host", "path"]).withColumn("site_rate", rate).withColumn("quality", 1 / (1 + F.exp(-logit)))
            .select(F.col("id").alias(id_col), F.col("p").alias("text_score"), "site_rate", "quality", (F.col("quality") >= 0.5).alias("keep")))
