"""Where jobs keep their stored layers, checkpoints and models.

Everything goes under the shared folder the cluster names in
``spark.checkpoint.dir``; on a cluster a machine-local folder would lose data
when an executor goes away.  The folder is the same in every session, so a job
started again finds what it stored before.  Only a local-mode session without
that setting gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from logbeam.sources.files import remove_folder

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def checkpoint_root(spark: SparkSession) -> str:
    """The configured folder itself, not the per-session folder Spark makes inside it."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root and sc.getCheckpointDir():
        root = sc.getCheckpointDir().rstrip("/").rpartition("/")[0]
    if not root and sc.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="logbeam-")
        sc.setCheckpointDir(root)
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running logbeam jobs")
    return root.rstrip("/")


def job_root(spark: SparkSession, job: str, source: str) -> str:
    """The folder of ``job`` over ``source``, the same in every session."""
    tag = hashlib.sha1(source.encode("utf-8")).hexdigest()[:12]
    return f"{checkpoint_root(spark)}/logbeam/{job}/{tag}"


def _run_folder(spark: SparkSession) -> str:
    """Where this application keeps its intermediate tables."""
    return f"{checkpoint_root(spark)}/logbeam/intermediate/{spark.sparkContext.applicationId}"


class Scratch:
    """Intermediate tables of one job, each removed as soon as the job drops it.

    The shuffle files behind a table go as soon as it is written.  Tables are compressed
    with Zstandard, as those of whole texts stay on disk beside the next steps' shuffles.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark, self.folder = spark, f"{_run_folder(spark)}/{job}-{uuid.uuid4().hex}"
        self.stored: set[str] = set()

    def store(self, label: str, table: DataFrame, partition_by: tuple[str, ...] = ()) -> DataFrame:
        """Write ``table`` under a label not used before and read it back, which cuts its lineage."""
        path, before = f"{self.folder}/{label}", self.spark.conf.get(SHUFFLE_CLEANUP)
        self.spark.conf.set(SHUFFLE_CLEANUP, "true")
        try:
            table.write.partitionBy(*partition_by).parquet(path, compression="zstd")
        finally:
            self.spark.conf.set(SHUFFLE_CLEANUP, before)
        self.stored.add(label)
        return self.spark.read.schema(table.schema).parquet(path)

    def drop(self, label: str) -> None:
        """Remove a table that this object stored; DataFrames that read it can't run any more."""
        self.stored.remove(label)
        remove_folder(self.spark, f"{self.folder}/{label}")


def stored_table(spark: SparkSession, label: str, table: DataFrame) -> DataFrame:
    """Write an intermediate table once and read it back, cutting its lineage.

    Each call writes a new folder, so results built on earlier calls stay readable
    until ``remove_intermediate_tables``.
    """
    return Scratch(spark, label).store("table", table)


def remove_intermediate_tables(spark: SparkSession) -> None:
    """Remove every intermediate table that this application has stored.

    Call it once results that were built on them are written; such results can't be read afterwards.
    """
    remove_folder(spark, _run_folder(spark))
