"""Remove passages that an earlier document already holds, by exact counts of word windows.

A window is ``window`` consecutive words. Its minimiser is the smallest hash
among its ``seed``-word spans, so equal windows have equal minimisers, and
neighbouring windows mostly share one. Windows that share a minimiser travel
as one packed string to the bucket named by it, where sorting brings equal
windows together. Minimisers that a single document holds can't be in a
repeated window, so nothing is sent for them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.llm.text import BYTE_BASE, Words, slices, starts_of_spans, whole_keys
from ratewise.session import python_workers_see_package

#: Documents that may send packed strings to one bucket. Windows of a commoner minimiser get a bucket each.
BUCKET_DOCS = 5_000


def _minimisers(words: Words, window: int, seed: int) -> np.ndarray:
    """The minimiser of the window from each word on."""
    least, width, wanted = words.spans(seed), 1, window - seed + 1
    while 2 * width <= wanted:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    return np.minimum(least[: len(least) - (wanted - width)], least[wanted - width :]) if wanted > width else least


def _runs(*same: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and lengths of the stretches in which each array is constant."""
    if not len(same[0]):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    new = np.ones(len(same[0]), bool)
    new[1:] = np.any([a[1:] != a[:-1] for a in same], axis=0)
    at = np.flatnonzero(new)
    return at, np.diff(np.append(at, len(new)))


def _later(doc: np.ndarray, *keys: np.ndarray) -> np.ndarray:
    """Which windows have an equal one (in all ``keys``) in a document of lower rank."""
    order = np.lexsort((doc, *keys))
    at, size = _runs(*(k[order] for k in keys))
    out = np.zeros(len(doc), bool)
    out[order] = doc[order] > np.repeat(doc[order][at], size)
    return out


def _ranks(ids: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.unique(ids.to_numpy(zero_copy_only=False) if isinstance(ids, pa.Array) else ids.to_numpy(), return_inverse=True)[1]


def remove_repeats(docs: DataFrame, window: int = 50, seed: int = 16, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with repeated passages cut from the text, and the columns ``n_words`` and ``n_removed``.

    A word goes if a window around it also occurs in a document with a smaller
    id. Windows are judged on the given texts, not on what is left of them.
    Words are split at ASCII white space and compared unchanged. What stays
    keeps its spacing; a line break marks each cut. Null texts stay null, with
    no words. Rows without an id, and texts shorter than a window, stay whole,
    as do repeats within one document or between rows with the same id.
    Existing columns named ``n_words`` or ``n_removed`` are replaced.
    """
    python_workers_see_package(docs.sparkSession)
    id_type = docs.schema[id_col].dataType.simpleString()
    rest = [c for c in docs.columns if c not in (text_col, "n_words", "n_removed")]
    rows = docs.select(F.struct(*rest).alias("row"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    texts = rows.where("id is not null and text is not null")
    row_type = rows.schema["row"].dataType.simpleString()

    def seeds(batches):
        for batch in (part for b in batches for part in slices(b, "text")):
            words = Words(batch.column("text"))
            row, _, least = _windows(words, window, seed)
            at, _ = _runs(row, least)
            yield pa.RecordBatch.from_arrays([batch.column("id").take(pa.array(row[at])), pa.array(least[at])], ["id", "seed"])

    found = texts.select("id", "text").mapInArrow(seeds, f"id {id_type}, seed long")
    shared = found.groupBy("seed").agg(F.min("id").alias("a"), F.max("id").alias("b"), F.count("*").alias("n")).where("a < b")
    wanted = (found.join(shared.select("seed", (F.col("n") > BUCKET_DOCS).alias("common")), "seed")
              .groupBy("id").agg(F.collect_set(F.when(~F.col("common"), F.col("seed"))).alias("seeds"),
                                 F.collect_set(F.when(F.col("common"), F.col("seed"))).alias("common")))
    # Both joins use one exchange of the texts, so neither may read fewer columns than the other.
    sent = texts.join(wanted, "id").mapInArrow(lambda batches: _pack(batches, window, seed), f"id {id_type}, {SENT}")
    repeated = (sent.repartition("bucket").sortWithinPartitions("bucket")
                .mapInArrow(lambda batches: _count(batches, window), f"id {id_type}, version long, first long, n long")
                .groupBy("id").agg(*(F.collect_list(c).alias(c) for c in ("version", "first", "n"))))
    kept = texts.join(repeated, "id", "left").mapInArrow(
        lambda batches: _cut(batches, window), f"row {row_type}, text string, n_words long, n_removed long")
    idle = rows.where("id is null or text is null").select(
        "row", "text", F.size(F.regexp_extract_all("text", F.lit(r"[^\x20\x09-\x0D]+"), F.lit(0))).cast("long").alias("n_words"),
        F.lit(0).cast("long").alias("n_removed"))
    idle = idle.withColumn("n_words", F.when(F.col("text").isNull(), 0).otherwise(F.col("n_words")))
    return kept.unionByName(idle).select(
        *(F.col("text").alias(c) if c == text_col else F.col("row").getField(c).alias(c) for c in docs.columns if c in (*rest, text_col)),
        "n_words", "n_removed")


#: What documents send to the buckets: ``n`` windows from word ``first`` on. ``settled`` ones are known to be repeats.
SENT = "version long, first long, n long, settled boolean, bucket long, window long, packed binary"


def _windows(words: Words, window: int, seed: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, first word and minimiser of every window."""
    at = starts_of_spans(words.first, window)
    return words.rows()[at], at, _minimisers(words, window, seed)[at].view(np.int64) if len(at) else at


def _pack(batches: Iterator[pa.RecordBatch], window: int, seed: int) -> Iterator[pa.RecordBatch]:
    """Send the windows whose minimiser other documents hold too."""
    for batch in (part for b in batches for part in slices(b, "text")):
        words, ids = Words(batch.column("text")), batch.column("id")
        versions = words.row_hashes().view(np.int64)
        row, at, least = _windows(words, window, seed)
        edge = np.searchsorted(row, np.arange(batch.num_rows + 1))
        sent, common = np.zeros(len(at), bool), np.zeros(len(at), bool)
        for flags, column in ((sent, "seeds"), (common, "common")):
            for r, values in enumerate(batch.column(column)):
                if len(values):
                    flags[edge[r] : edge[r + 1]] = np.isin(least[edge[r] : edge[r + 1]], values.values.to_numpy())
        some = np.flatnonzero(sent | common)
        if not len(some):
            continue
        row, at, least, common = row[some], at[some], least[some], common[some]
        windows, first = words.spans(window)[at].view(np.int64), at - words.first[row]
        # Equal windows that meet here are settled here, and only the earliest document's go on.
        later = _later(_ranks(ids)[row], windows)
        place = first - np.arange(len(first))

        def rows(some, n, bucket, window_hash=None, packed=None):
            return pa.RecordBatch.from_arrays([
                ids.take(pa.array(row[some])), pa.array(versions[row[some]]), pa.array(first[some]), pa.array(n), pa.array(later[some]),
                pa.array(bucket), pa.array(window_hash, pa.int64()) if window_hash is not None else pa.nulls(len(some), pa.int64()),
                pa.array(packed, pa.binary()) if packed is not None else pa.nulls(len(some), pa.binary()),
            ], ["id", "version", "first", "n", "settled", "bucket", "window", "packed"])

        start, size = _runs(row, place, later)
        on = later[start]
        yield rows(start[on], size[on], windows[start[on]] ^ versions[row[start[on]]])
        start, size = _runs(row, place, least, later | common)
        on = ~(later | common)[start]
        start, size = start[on], size[on]
        ends = words.end[at[start] + size + window - 2]
        yield rows(start, size, least[start], packed=[words.data[a:b].tobytes() for a, b in zip(words.start[at[start]], ends)])
        start = np.flatnonzero(common & ~later)
        yield rows(start, np.ones(len(start), np.int64), windows[start], words.spans(window, BYTE_BASE)[at[start]].view(np.int64))


def _count(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Find the windows in each bucket that a document with a smaller id has sent too."""
    columns = ["id", "version", "first", "n"]
    for table in whole_keys(batches, "bucket"):
        yield from table.filter(table.column("settled")).select(columns).to_batches()
        table = table.filter(pc.invert(table.column("settled"))).combine_chunks()
        if table.num_rows < 2:
            continue
        n, words = table.column("n").to_numpy(), Words(table.column("packed").cast(pa.string()))
        row = np.repeat(np.arange(len(n)), n)
        windows = table.column("window").fill_null(0).to_numpy()[row]
        packed = starts_of_spans(words.first, window)
        if len(packed):
            windows[np.repeat(np.diff(words.first) > 0, n)] = words.spans(window)[packed].view(np.int64)
        later = _later(_ranks(table.column("id"))[row], windows, table.column("bucket").to_numpy()[row])
        within = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
        start, size = _runs(row, later)
        start, size = start[later[start]], size[later[start]]
        found = table.select(["id", "version"]).take(pa.array(row[start]))
        first = table.column("first").to_numpy()[row[start]] + within[start]
        yield from found.append_column("first", pa.array(first)).append_column("n", pa.array(size)).to_batches()


def _cut(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Take the words under repeated windows out of the texts."""
    for batch in (part for b in batches for part in slices(b, "text")):
        words, texts = Words(batch.column("text")), batch.column("text").to_pylist()
        versions, count, removed = words.row_hashes().view(np.int64), np.diff(words.first), np.zeros(batch.num_rows, np.int64)
        for r in np.flatnonzero(batch.column("first").is_valid().to_numpy(zero_copy_only=False)):
            version, first, n = (batch.column(c)[r].values.to_numpy() for c in ("version", "first", "n"))
            own = version == versions[r]  # rows that share an id may differ in text
            edges = np.zeros(count[r] + 1, np.int64)
            np.add.at(edges, first[own], 1)
            np.add.at(edges, (first + n + window - 1)[own], -1)
            gone = np.cumsum(edges[:-1]) > 0
            removed[r] = gone.sum()
            if removed[r]:
                start, size = _runs(gone)
                start, size = start[~gone[start]] + words.first[r], size[~gone[start]]
                texts[r] = b"\n".join(words.data[a:b].tobytes() for a, b in zip(words.start[start], words.end[start + size - 1])).decode()
        yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(texts, pa.string()), pa.array(count), pa.array(removed)],
                                         ["row", "text", "n_words", "n_removed"])
