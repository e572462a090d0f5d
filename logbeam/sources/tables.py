"""Reading the source tables of a log data folder.

A data folder holds one Parquet dataset per table (``request_log.parquet``,
``request_log_text.parquet``, ``json_log_lines.parquet``, ``ip_labels.parquet``).
Tables are read with their declared schema, so no footer inference runs and a
column of an unexpected type fails early instead of skewing reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logbeam.schema import BASIC_LOG_SCHEMA, IP_LABELS_SCHEMA, JSON_LINES_SCHEMA, REQUEST_LOG_SCHEMA, conform_logs


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_request_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extended log rows with arrival time (``request_log``)."""
    return spark.read.schema(REQUEST_LOG_SCHEMA).parquet(table_path(data_dir, "request_log"))


def read_request_log_as_stored(spark: SparkSession, data_dir: str) -> DataFrame:
    """``request_log`` with the columns and types its files carry (for layout and null checks)."""
    return spark.read.parquet(table_path(data_dir, "request_log"))


def read_request_log_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Basic log rows with the time as text (``request_log_text``).

    Read with whatever columns the files carry, then conformed to the basic
    layout, so extra columns pass through after the six basic ones.
    """
    raw = spark.read.parquet(table_path(data_dir, "request_log_text"))
    return conform_logs(raw, BASIC_LOG_SCHEMA)


def read_json_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(JSON_LINES_SCHEMA).parquet(table_path(data_dir, "json_log_lines"))


def read_ip_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(IP_LABELS_SCHEMA).parquet(table_path(data_dir, "ip_labels"))
