"""Exact top-k matching of factor vectors, without a cross join.

Scoring every query vector against every candidate is the heart of
recommendation and similarity search. The queries are dealt out over tasks,
and every task gets the candidates first, which it keeps as one NumPy matrix.
Then its queries stream by in blocks, are scored with vectorised
arithmetic, and leave only their top-k rows behind. Queries that point the
same way are scored together, and only against the candidates that can still
be among their best. When the candidates are
too many for one task, they are split into chunks that meet the queries in
tasks of their own, and a per-query ``row_number`` merges the partial lists.
No pair table is ever materialised, and no vector passes through Spark's driver.

Ties are broken by candidate id ascending. Scores are summed left to right
in double precision, the same order as ``ratewise.functions.vectors.dot``.
"""

from __future__ import annotations

from typing import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratewise.session import python_workers_see_package

# Upper bound for the candidate vectors that one task holds.
MAX_CHUNK_BYTES = 64 << 20
# Scores held at once by one task: rows of a query block times candidates.
MAX_BLOCK_CELLS = 1 << 22
# Queries that a task looks at together; the more there are, the nearer are those of a group.
QUERY_BLOCK = 1 << 16
# A group of queries is scored when it is this small, or has so few scores.
GROUP_ROWS, GROUP_CELLS = 64, 1 << 16
# Columns whose maximum stands for them when the best scores of a row are looked for.
COLUMNS_A_MAXIMUM = 16
# Cosines of sums of angles are known to about 1e-8.
ANGLE_SLACK = 1e-6


def _tasks(df: DataFrame) -> int:
    spark = df.sparkSession
    return max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Deal the scoring side out over all cores; small factor files are read as one partition."""
    return df.repartition(_tasks(df), *keys)


def meet(queries: DataFrame, candidates: DataFrame, chunks: int) -> DataFrame:
    """In every partition one chunk of the candidates, then the queries that meet it, which the column ``asks`` marks.

    Both sides have the same columns, ``id`` among them. Every lane gets all
    candidates, so there are only as many as keep the cores busy.
    """
    lanes = min(_tasks(queries), 2 * queries.sparkSession.sparkContext.defaultParallelism)
    lane, chunk = F.pmod(F.xxhash64("id"), F.lit(lanes)), F.pmod(F.xxhash64("id"), F.lit(chunks))
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    asking = queries.withColumn("asks", F.lit(True)).withColumn("lane", lane).withColumn("chunk", each(chunks))
    held = candidates.withColumn("asks", F.lit(False)).withColumn("chunk", chunk).withColumn("lane", each(lanes))
    both = asking.unionByName(held).withColumn("task", (F.col("lane") * chunks + F.col("chunk")).cast("int"))
    return both.repartitionById(lanes * chunks, "task").sortWithinPartitions("asks").select("asks", *queries.columns)


def _candidates_first(batches: Iterator[pd.DataFrame], dim: int) -> Iterator[tuple[tuple[np.ndarray, np.ndarray], pd.DataFrame]]:
    """A partition's candidates, sorted by id, with each of its batches of queries."""
    held, found = [(np.zeros(0, np.int64), np.zeros((0, dim)))], None
    for pdf in batches:
        asks = pdf["asks"].to_numpy(bool)
        if not asks.all():
            held.append((pdf["id"].to_numpy(np.int64)[~asks], _matrix(pdf["vec"][~asks], dim)))
        if asks.any():
            if found is None:
                ids, vectors = (np.concatenate(x) for x in zip(*held))
                order, held = np.argsort(ids, kind="stable"), []
                found = ids[order], vectors[order]
            yield found, pdf[asks]


def _matrix(series: pd.Series, dim: int) -> np.ndarray:
    if len(series) == 0:
        return np.zeros((0, dim), dtype=np.float64)
    return np.vstack([np.asarray(v, dtype=np.float64) for v in series])


def _approx_scores(q: np.ndarray, c: np.ndarray, measure: str, q_norm, c_norm) -> np.ndarray:
    """Scores by matrix product (BLAS); used only to shortlist, see ``_select``."""
    if measure != "cosine":
        return q @ c.T
    with np.errstate(divide="ignore", invalid="ignore"):
        s = (q / q_norm[:, None]) @ (c / c_norm[:, None]).T
    s[~(q_norm > 0)] = -np.inf
    s[:, ~(c_norm > 0)] = -np.inf
    return s


def _exact_scores(q: np.ndarray, c: np.ndarray, rows: np.ndarray, cols: np.ndarray, measure: str,
                  q_norm, c_norm) -> np.ndarray:
    """Scores of the shortlisted (row, column) entries, summed left to right in double precision."""
    acc = np.zeros(len(rows), dtype=np.float64)
    for j in range(q.shape[1]):
        acc = acc + q[rows, j] * c[cols, j]
    if measure == "cosine":
        denom = q_norm[rows] * c_norm[cols]
        with np.errstate(divide="ignore", invalid="ignore"):
            acc = np.where(denom > 0, acc / denom, -np.inf)
    return acc


def _norms(m: np.ndarray) -> np.ndarray:
    acc = np.zeros(m.shape[0], dtype=np.float64)
    for j in range(m.shape[1]):
        acc = acc + m[:, j] * m[:, j]
    return np.sqrt(acc)


def _select(s: np.ndarray, k: np.ndarray, exact, slack: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Rows, columns, exact scores and 1-based ranks of the top ``k[i]`` entries of each row.

    ``s`` holds fast approximate scores. Every entry within ``slack[i]`` of
    the row's k-th best approximate score, or of a bound below it, is shortlisted and re-scored
    exactly by ``exact(rows, cols)``; the final order is exact score
    descending, then column ascending (columns are sorted by candidate id).
    Entries scored ``-inf`` are never selected.
    """
    n_rows, n_cols = s.shape
    k = np.minimum(k, n_cols)
    kmax = int(k.max()) if n_rows else 0
    empty = np.zeros(0, dtype=np.int64)
    if kmax <= 0:
        return empty, empty, np.zeros(0), empty
    if kmax < n_cols:
        # The k-th best of the maxima of some columns each is at most the k-th best of all, and much faster to find.
        few = n_cols // COLUMNS_A_MAXIMUM
        best = s[:, : few * COLUMNS_A_MAXIMUM].reshape(n_rows, COLUMNS_A_MAXIMUM, few).max(1) if few >= 4 * kmax else s
        part = np.partition(best, best.shape[1] - kmax, axis=1)[:, best.shape[1] - kmax :]
        part = -np.sort(-part, axis=1)
        threshold = part[np.arange(n_rows), np.maximum(k, 1) - 1]
        mask = s >= (threshold - slack)[:, None]
    else:
        mask = np.ones_like(s, dtype=bool)
    rows, cols = np.divmod(np.flatnonzero(mask), n_cols)
    finite = np.isfinite(s[rows, cols])
    rows, cols = rows[finite], cols[finite]
    vals = exact(rows, cols)
    ok = np.isfinite(vals)
    rows, cols, vals = rows[ok], cols[ok], vals[ok]
    order = np.lexsort((cols, -vals, rows))
    rows, cols, vals = rows[order], cols[order], vals[order]
    starts = np.searchsorted(rows, rows, side="left")
    rank = np.arange(len(rows)) - starts + 1
    keep = rank <= k[rows]
    return rows[keep], cols[keep], vals[keep], rank[keep]


def _places(ids: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of the ``wanted`` are among the sorted ``ids``, and where those stand."""
    at = np.minimum(np.searchsorted(ids, wanted), len(ids) - 1)
    hit = np.flatnonzero(ids[at] == wanted)
    return hit, at[hit]


def best_matches(ids: np.ndarray, q_all: np.ndarray, c_ids: np.ndarray, c_mat: np.ndarray, c_norm: np.ndarray, k: int,
                 measure: str, exclude_self: bool = False, skipped: list | None = None) -> Iterator[tuple[np.ndarray, ...]]:
    """Rows, columns, scores and ranks of the ``k`` best candidates, for one block of queries after the other.

    ``c_ids`` is sorted. ``skipped`` has the candidate ids that each query leaves out.
    """
    block = max(1, MAX_BLOCK_CELLS // max(len(c_ids), 1))
    c_max = float(c_norm.max()) if len(c_norm) else 0.0
    for lo in range(0, len(ids) if len(c_ids) else 0, block):
        q = q_all[lo : lo + block]
        q_norm = _norms(q)
        s = _approx_scores(q, c_mat, measure, q_norm, c_norm)
        if exclude_self:
            s[_places(c_ids, ids[lo : lo + block])] = -np.inf
        if skipped is not None:
            own = skipped[lo : lo + block]
            hit, pos = _places(c_ids, np.concatenate(own))
            s[np.repeat(np.arange(len(q)), [len(x) for x in own])[hit], pos] = -np.inf
        # Rounding bound of the fast scores: a few ulps of |q| * max|c|.
        scale = q_norm * c_max if measure == "dot" else np.ones(len(q))
        slack = 1e-12 * np.maximum(scale, 1e-300)

        def exact(r, c, q=q, q_norm=q_norm):
            return _exact_scores(q, c_mat, r, c, measure, q_norm, c_norm)

        rows, cols, vals, rank = _select(s, np.full(len(q), k), exact, slack)
        yield rows + lo, cols, vals, rank


def near_groups(queries: np.ndarray, depth: np.ndarray, c_mat: np.ndarray, c_norm: np.ndarray, measure: str) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Groups of queries, each with all candidates that can be among the ``depth`` best of any of its queries.

    A group lies in a cone. The angle between its axis and a candidate, give
    or take the cone's width, bounds the candidate's score for the whole
    group. What is bound to lose against ``depth`` others is left out, and the
    group is halved and searched among the rest.
    """
    norms = _norms(queries)
    everything = np.arange(len(c_mat))
    odd = ~np.isfinite(norms) if np.isfinite(c_norm).all() else np.ones(len(norms), bool)
    if odd.any():
        yield np.flatnonzero(odd), everything
    zero = (norms == 0) & ~odd
    if zero.any():  # all candidates tie at 0, and the first ones win
        yield np.flatnonzero(zero), everything[: int(depth[zero].max())]
        odd |= zero
    with np.errstate(divide="ignore", invalid="ignore"):
        unit = queries / norms[:, None]
        directions = np.where(c_norm[:, None] > 0, c_mat / c_norm[:, None], 0)
    sizes = c_norm if measure == "dot" else np.ones(len(c_mat))
    some = everything if measure == "dot" else np.flatnonzero(c_norm > 0)
    classes = np.where(odd, -1, np.frexp(depth)[1])
    left = [(np.flatnonzero(classes == c), some) for c in np.unique(classes[~odd])]
    while left:
        rows, cols = left.pop()
        own, most = unit[rows], int(depth[rows].max())
        axis = own.mean(0)
        length = float(np.sqrt(axis @ axis))
        if most < len(cols) and length > 0:
            axis = axis / length
            cos_width = float(np.clip((own @ axis).min(), -1, 1))
            cos = np.clip(directions[cols] @ axis, -1, 1)
            along, across = cos * cos_width, np.sqrt((1 - cos * cos) * (1 - cos_width * cos_width))
            least = sizes[cols] * np.where(cos <= -cos_width, -1, along - across)
            floor = np.partition(least, len(cols) - most)[len(cols) - most] - ANGLE_SLACK * sizes[cols].max()
            cols = cols[sizes[cols] * np.where(cos >= cos_width, 1, along + across) >= floor]
        if len(rows) <= GROUP_ROWS or len(rows) * len(cols) <= GROUP_CELLS or most >= len(cols):
            yield rows, cols
            continue
        halves = np.argpartition(own[:, np.argmax(own.var(0))], len(rows) // 2)
        left += [(rows[halves[: len(rows) // 2]], cols), (rows[halves[len(rows) // 2 :]], cols)]


def _in_blocks(found: Iterator[tuple[tuple, pd.DataFrame]]) -> Iterator[tuple[tuple, pd.DataFrame]]:
    """The same queries in blocks of about ``QUERY_BLOCK``."""
    held, parts, n = None, [], 0
    for held, pdf in found:
        parts.append(pdf)
        n += len(pdf)
        if n >= QUERY_BLOCK:
            yield held, pd.concat(parts, ignore_index=True)
            parts, n = [], 0
    if parts:
        yield held, pd.concat(parts, ignore_index=True)


def chunks_of(candidates: DataFrame, max_chunk_bytes: int) -> tuple[int, int]:
    """In how many chunks the candidates are held, and the length of their vectors; 0 chunks if there are none."""
    stats = candidates.agg(F.count(F.lit(1)).alias("n"), F.max(F.size("vec")).alias("dim")).first()
    dim = int(stats["dim"] or 0)
    return (-(-int(stats["n"]) * 8 * (dim + 2) // max_chunk_bytes) if dim > 0 else 0), dim


def top_matches(
    queries: DataFrame,
    candidates: DataFrame,
    *,
    query_id: str,
    cand_id: str,
    out_id: str | None = None,
    k: int = 10,
    skip_col: str | None = None,
    measure: str = "dot",
    exclude_self: bool = False,
    features: str = "features",
    max_chunk_bytes: int = MAX_CHUNK_BYTES,
    min_best: float | None = None,
) -> DataFrame:
    """Top ``k`` candidates per query row by dot product or cosine.

    ``queries`` has ``query_id, features``; ``candidates`` has ``cand_id,
    features``. Candidates whose ids are in the query's array ``skip_col``
    are left out before the best are chosen. Returns
    ``query_id, out_id, score, rank`` with ``rank`` 1..k per query. With
    ``min_best``, queries whose best score is not above it get no rows.
    """
    spark = queries.sparkSession
    python_workers_see_package(spark)
    out_id = out_id or cand_id
    nothing = F.lit(None).cast("array<bigint>").alias("skip")
    cands = candidates.select(F.col(cand_id).alias("id"), F.col(features).alias("vec"), nothing)
    chunks, dim = chunks_of(cands, max_chunk_bytes)
    schema = f"{query_id} bigint, {out_id} bigint, score double, rank int"
    if not chunks:
        return spark.createDataFrame([], schema)
    asking = queries.select(F.col(query_id).alias("id"), F.col(features).alias("vec"), F.col(skip_col).alias("skip") if skip_col else nothing)
    floor, names = min_best if chunks == 1 else None, (query_id, out_id, "score", "rank")

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for (c_ids, c_mat), pdf in _in_blocks(_candidates_first(batches, dim)):
            ids, vectors, c_norm = pdf["id"].to_numpy(dtype=np.int64), _matrix(pdf["vec"], dim), _norms(c_mat)
            skipped = [np.zeros(0, np.int64) if x is None else x for x in pdf["skip"]] if skip_col else None
            depth = k + int(exclude_self) + (np.array([len(x) for x in skipped]) if skip_col else np.zeros(len(ids), int))
            lists, n = [], 0
            for group, cols in near_groups(vectors, depth, c_mat, c_norm, measure):
                own = [skipped[i] for i in group] if skip_col else None
                for rows, places, vals, rank in best_matches(ids[group], vectors[group], c_ids[cols], c_mat[cols], c_norm[cols], k, measure, exclude_self, own):
                    if floor is not None:
                        keep = above(rows, vals, rank, floor)
                        rows, places, vals, rank = rows[keep], places[keep], vals[keep], rank[keep]
                    lists.append((ids[group[rows]], c_ids[cols[places]], vals, rank.astype(np.int32)))
                    n += len(rows)
                if n >= QUERY_BLOCK:
                    yield pd.DataFrame(dict(zip(names, map(np.concatenate, zip(*lists)))))
                    lists, n = [], 0
            if lists:
                yield pd.DataFrame(dict(zip(names, map(np.concatenate, zip(*lists)))))

    found = meet(asking, cands, chunks).mapInPandas(score, schema)
    return found if chunks == 1 else merge_lists(found, query_id, out_id, k, min_best)


def above(rows: np.ndarray, score: np.ndarray, rank: np.ndarray, floor: float) -> np.ndarray:
    """Which entries belong to a row whose best score is above ``floor``."""
    return np.isin(rows, rows[(rank == 1) & (score > floor)])


def merge_lists(found: DataFrame, query_id: str, out_id: str, k: int, min_best: float | None) -> DataFrame:
    """The ``k`` best of each query's partial lists; with ``min_best``, only of queries whose best score is above it."""
    w = Window.partitionBy(query_id).orderBy(F.desc("score"), F.asc(out_id))
    out = found.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= F.lit(k))
    if min_best is not None:
        best = F.max(F.when(F.col("rank") == 1, F.col("score"))).over(Window.partitionBy(query_id))
        out = out.withColumn("_best", best).filter(F.col("_best") > F.lit(min_best)).drop("_best")
    return out


def best_rows(ids: np.ndarray, q_all: np.ndarray, c_mat: np.ndarray, k: int, measure: str) -> Iterator[tuple[np.ndarray, ...]]:
    """Rows, columns and scores of the ``k`` best rows of each candidate, for one block of rows after the other; ``ids`` ascend."""
    c_norm = _norms(c_mat)
    block = max(1, MAX_BLOCK_CELLS // max(len(c_mat), 1))
    for lo in range(0, len(ids) if len(c_mat) else 0, block):
        q = q_all[lo : lo + block]
        q_norm = _norms(q)
        s = _approx_scores(q, c_mat, measure, q_norm, c_norm)
        scale = c_norm * (float(q_norm.max()) if len(q_norm) else 0.0) if measure == "dot" else np.ones(len(c_mat))
        slack = 1e-12 * np.maximum(scale, 1e-300)

        def exact(c, r, q=q, q_norm=q_norm):
            return _exact_scores(q, c_mat, r, c, measure, q_norm, c_norm)

        cols, rows, vals, _ = _select(s.T, np.full(len(c_mat), k, dtype=np.int64), exact, slack)
        yield rows + lo, cols, vals


def top_rows_per_candidate(
    rows: DataFrame,
    candidates: DataFrame,
    *,
    row_id: str,
    cand_id: str,
    k: int = 10,
    measure: str = "dot",
    features: str = "features",
    max_chunk_bytes: int = MAX_CHUNK_BYTES,
) -> DataFrame:
    """For each candidate vector, the ``k`` rows scoring highest; ties by row id.

    Meant for a small candidate side (a handful of titles against every
    user): each task keeps a partial top-k per candidate and batch, and a
    per-candidate rank merges them. Returns ``cand_id, row_id, score, rank``.
    """
    spark = rows.sparkSession
    python_workers_see_package(spark)
    nothing = F.lit(None).cast("array<bigint>").alias("skip")
    cands = candidates.select(F.col(cand_id).alias("id"), F.col(features).alias("vec"), nothing)
    chunks, dim = chunks_of(cands, max_chunk_bytes)
    if not chunks:
        return spark.createDataFrame([], f"{cand_id} bigint, {row_id} bigint, score double, rank int")
    asking = rows.select(F.col(row_id).alias("id"), F.col(features).alias("vec"), nothing)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for (c_ids, c_mat), pdf in _candidates_first(batches, dim):
            pdf = pdf.sort_values("id", kind="stable")
            ids = pdf["id"].to_numpy(dtype=np.int64)
            for found, cols, vals in best_rows(ids, _matrix(pdf["vec"], dim), c_mat, k, measure):
                yield pd.DataFrame({cand_id: c_ids[cols], row_id: ids[found], "score": vals})

    partial = meet(asking, cands, chunks).mapInPandas(score, f"{cand_id} bigint, {row_id} bigint, score double")
    w = Window.partitionBy(cand_id).orderBy(F.desc("score"), F.asc(row_id))
    return partial.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= F.lit(k))
