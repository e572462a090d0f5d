"""Loading landed JSON log files, each exactly once.

A file stream remembers in its checkpoint which files it has taken.  Each
micro-batch stores the typed rows and the quarantined lines of its files with one
write, in a folder of its own that a replay after a failure replaces.  The ledger of
loaded files is counted from what is stored, so it can't differ from the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logbeam.sources.files import path_exists
from logbeam.sources.json_landing import quarantined_lines, typed_lines, usable_rows
from logbeam.streaming.jobs import run_to_end

#: Files of a micro-batch, so that a large backlog is loaded in bounded steps.
FILES_PER_BATCH = 10_000
#: Files count as new however old they are; by default a stream passes over those a week older than the newest.
ANY_AGE = "36500d"


def landed_lines(spark: SparkSession, folder: str, named_by: str | None = None, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Stream the lines of the files in ``folder``; only a line feed ends a line.

    ``file_path`` is the path below ``folder``, or with ``named_by`` the value of that folder key
    (``<named_by>=<value>``).  Year and month come from its ``year=`` and ``month=`` parts.
    """
    schema = "value string" + (f", `{named_by}` string" if named_by else "")
    lines = spark.readStream.schema(schema).format("text").options(
        lineSep="\n", recursiveFileLookup=named_by is None, maxFilesPerTrigger=files_per_batch, maxFileAge=ANY_AGE).load(folder)
    place = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    name = F.col(named_by) if named_by else F.substring_index(place, folder.rstrip("/").rpartition(":")[2] + "/", -1)
    part = lambda key: F.regexp_extract("file_path", f"{key}=([0-9]+)", 1).try_cast("int").alias(key)
    return lines.select(name.alias("file_path"), F.col("value").alias("body")).select(
        "file_path", F.lit(None).cast("int").alias("line_no"), "body", part("year"), part("month"))


def start_loading(lines: DataFrame, root: str):
    """Load all files that are new since the last run into ``root``."""

    def store(batch: DataFrame, batch_id: int) -> None:
        typed_lines(batch).write.mode("overwrite").partitionBy("_usable").parquet(f"{root}/lines/batch_id={batch_id}")

    return lines.writeStream.foreachBatch(store).option("checkpointLocation", f"{root}/_checkpoint").trigger(availableNow=True).start()


def stored_lines(spark: SparkSession, root: str) -> DataFrame:
    """All lines loaded so far, typed and flagged, as ``typed_lines`` gives them."""
    schema = typed_lines(spark.createDataFrame([], "file_path string, line_no int, body string, year int, month int")).schema
    if not path_exists(spark, f"{root}/lines"):
        return spark.createDataFrame([], schema)
    return spark.read.schema(T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())])).parquet(
        f"{root}/lines").drop("batch_id")


def loaded_rows(spark: SparkSession, root: str) -> DataFrame:
    """The typed log rows of all files loaded so far."""
    return usable_rows(stored_lines(spark, root))


def loading_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """The lines that could not become rows, with their file and the reason."""
    return quarantined_lines(stored_lines(spark, root)).drop("line_no")


def load_landed_files(spark: SparkSession, folder: str, root: str, named_by: str | None = None,
                      files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Load every file of ``folder`` that no earlier run has, and return the ledger of all runs.

    A row per file: its lines, those that became rows, and those set aside.  A file must be
    complete when it appears (written elsewhere and renamed, as Spark does); it is never read
    again, even if it changes.  An empty file has no lines and so no row.
    """
    run_to_end(start_loading(landed_lines(spark, folder, named_by, files_per_batch), root))
    return stored_lines(spark, root).groupBy("file_path").agg(
        F.count(F.lit(1)).alias("line_count"), F.count_if("_usable").alias("loaded_rows"),
        F.count_if(~F.col("_usable")).alias("quarantined_lines"))
