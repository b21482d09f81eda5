"""Where jobs keep their outputs and intermediate tables.

Jobs never invent a machine-local folder: they write under the shared
folder the cluster names in ``spark.checkpoint.dir`` (or the context's
checkpoint directory). Each run gets a fresh sub-folder, so a job never
deletes data that it did not write itself.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def work_root(spark: SparkSession) -> str:
    """The shared folder for job outputs, from the session's settings."""
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set: ratewise jobs need a shared folder "
                "for their output tables and checkpoints"
            )
        # A single-machine session may use a private scratch folder.
        root = tempfile.mkdtemp(prefix="ratewise-")
        spark.sparkContext.setCheckpointDir(root + "/rdd-checkpoints")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point the context's checkpoint directory at the shared folder if unset."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(work_root(spark) + "/rdd-checkpoints")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``."""
    return f"{work_root(spark)}/ratewise/{job}/{uuid.uuid4().hex}"


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet at a new ``path`` and return the stored table.

    Reading the stored copy back cuts the lineage: later stages and the
    caller read files instead of recomputing the plan, which also makes the
    result survive the loss of the executors that computed it.
    """
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def pin(df: DataFrame) -> DataFrame:
    """Reliable checkpoint: materialise ``df`` in the shared checkpoint folder."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def python_workers_see_package(spark: SparkSession) -> None:
    """Let Python workers of a local session import ``ratewise``.

    Jobs that score in pandas ship functions that refer to this package. On
    a cluster the package is shipped with ``--py-files`` or installed; in a
    local session it is enough to put its folder on the workers' path.
    """
    sc = spark.sparkContext
    if not sc.master.startswith("local"):
        return
    import os

    import ratewise

    root = os.path.dirname(os.path.dirname(os.path.abspath(ratewise.__file__)))
    current = sc.environment.get("PYTHONPATH", "")
    if root not in current.split(os.pathsep):
        sc.environment["PYTHONPATH"] = os.pathsep.join([p for p in (root, current) if p])
