"""Streaming readers of log files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logbeam.schema import REQUEST_LOG_SCHEMA
from logbeam.sources.files import is_directory
from logbeam.sources.tables import table_path

#: Files of a micro-batch, so that a large backlog is read in bounded steps.
FILES_PER_BATCH = 64


def read_log_stream(
    spark: SparkSession,
    folder: str,
    file_glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
    schema=REQUEST_LOG_SCHEMA,
) -> DataFrame:
    """Stream the Parquet files of ``folder`` matching ``file_glob``, oldest first."""
    reader = spark.readStream.schema(schema).format("parquet").option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.option("latestFirst", "false").load(folder)


def request_log_stream(spark: SparkSession, data_dir: str, max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """``request_log`` of a data folder as a stream (a stored table may be one file or a folder)."""
    path = table_path(data_dir, "request_log")
    if is_directory(spark, path):
        return read_log_stream(spark, path, "*.parquet", max_files_per_trigger)
    return read_log_stream(spark, data_dir.rstrip("/"), "request_log.parquet", max_files_per_trigger)
