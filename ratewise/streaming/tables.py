"""A keyed table that micro-batches keep up to date, at a cost that does not grow with their number.

Every micro-batch appends the rows that it changes. After a period of
``every`` batches, the last snapshot and the period's changes are merged into
a new snapshot. A snapshot counts from the moment ``switched`` names its
period, so readers switch over in one step. Readers see the latest snapshot
and at most one period of changes. Older folders are kept, and may be removed
once nobody reads them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


def committed(spark: SparkSession, path: str) -> bool:
    """Whether a write to the folder ``path`` has finished."""
    try:
        spark.read.text(f"{path}/_SUCCESS")
        return True
    except AnalysisException:
        return False


def write_once(rows: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``rows`` to ``path`` unless that was done before.

    A micro-batch replayed after a failure has the same id and the same
    input, so skipping a finished write makes it idempotent without deleting
    anything.
    """
    if not committed(rows.sparkSession, path):
        if partition_by:  # else every task would write a file to every folder
            rows.hint("rebalance", *map(F.col, partition_by)).write.mode("append").partitionBy(*partition_by).parquet(path)
        else:
            rows.write.mode("append").parquet(path)


@dataclass(frozen=True)
class ChangeTable:
    """Rows of ``schema`` in the folder ``path``; of equal ``keys`` the row with the largest ``version`` is current."""

    path: str
    schema: str
    keys: tuple[str, ...]
    version: str
    every: int = 32
    partition_by: tuple[str, ...] = ()

    def add(self, changes: DataFrame, batch_id: int) -> None:
        """Store what micro-batch ``batch_id`` changes, and a new snapshot if it ends a period."""
        period, place = divmod(batch_id, self.every)
        write_once(changes, f"{self.path}/changes/{period}/batch_id={batch_id}", [*self.partition_by])
        if place == self.every - 1:
            spark = changes.sparkSession
            write_once(self.read(spark), f"{self.path}/snapshots/{period}", [*self.partition_by])
            spark.range(period, period + 1, 1, 1).write.mode("append").json(f"{self.path}/switched")

    def changes(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """What micro-batch ``batch_id`` stored. Unlike the batch itself, it can be read again without running the stream's plan again."""
        return spark.read.schema(self.schema).parquet(f"{self.path}/changes/{batch_id // self.every}/batch_id={batch_id}")

    def _last_snapshot(self, spark: SparkSession) -> int:
        """The period of the current snapshot, -1 before the first one."""
        try:
            return spark.read.schema("id bigint").json(f"{self.path}/switched").agg(F.max("id")).first()[0]
        except AnalysisException:
            return -1

    def read(self, spark: SparkSession, where: Column | None = None) -> DataFrame:
        """The current row of every key; ``where`` holds for all rows of a key or none, and is applied to the files."""
        last = self._last_snapshot(spark)
        rows = spark.createDataFrame([], self.schema)
        for path in (f"{self.path}/snapshots/{last}", f"{self.path}/changes/{last + 1}"):
            try:
                rows = rows.unionByName(spark.read.schema(self.schema).parquet(path).select(*rows.columns))
            except AnalysisException:  # no snapshot yet, or no batch since
                continue
        if where is not None:
            rows = rows.where(where)
        others = [c for c in rows.columns if c not in (*self.keys, self.version)]
        newest = rows.groupBy(*self.keys).agg(F.max(F.struct(self.version, *others)).alias("_newest"))
        return newest.select(*[F.col(c) if c in self.keys else F.col(f"_newest.{c}").alias(c) for c in rows.columns])
