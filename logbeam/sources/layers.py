"""Stored layers: raw (bronze), cleaned (silver) and aggregated (gold) tables.

Layers are file tables (Parquet by default; any installed format such as
Delta can be passed as ``fmt``).  Writes replace data and schema.
Partitioned writes use a rebalance hint on the partition keys: adaptive
execution splits an oversized partition value (one country can carry a third
of the traffic) across several tasks and files and merges tiny ones, instead
of sending each partition value to a single task.  The raw layer has few
partitions, so each task writes its rows to all of them where they are,
without sending or sorting them.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from logbeam.schema import REQUEST_LOG_SCHEMA, SILVER_SCHEMA

BRONZE_PARTITIONS = ("country",)
SILVER_PARTITIONS = ("date", "country")

OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"


@contextmanager
def unsorted_writes(spark: SparkSession, files: int = 100) -> Iterator[None]:
    """Let a task write up to ``files`` partitions side by side; it sorts its rows only if there are more."""
    before = spark.conf.get(OPEN_FILES)
    spark.conf.set(OPEN_FILES, str(files))
    try:
        yield
    finally:
        spark.conf.set(OPEN_FILES, before)


def write_layer(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    fmt: str = "parquet",
    mode: str = "overwrite",
    rebalance: bool = True,
) -> None:
    writer_input = df.hint("rebalance", *partition_by) if partition_by and rebalance else df
    writer = writer_input.write.format(fmt).mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "delta" and mode == "overwrite":
        writer = writer.option("overwriteSchema", "true")
    writer.save(path)


def read_layer(spark: SparkSession, path: str, schema: T.StructType | None = None, fmt: str = "parquet") -> DataFrame:
    """Read a stored layer back with its original column order and types.

    Partition columns come back at the end of a file scan and as nullable; the
    declared schema restores their types and the select restores their place.
    An empty-string partition value reads back as NULL.
    """
    reader = spark.read.format(fmt)
    if schema is None:
        return reader.load(path)
    return reader.schema(schema).load(path).select(*[f"`{f.name}`" for f in schema.fields])


def write_bronze(raw: DataFrame, path: str, fmt: str = "parquet") -> None:
    with unsorted_writes(raw.sparkSession):
        write_layer(raw, path, BRONZE_PARTITIONS, fmt, rebalance=False)


def read_bronze(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return read_layer(spark, path, REQUEST_LOG_SCHEMA, fmt)


def write_silver(silver: DataFrame, path: str, fmt: str = "parquet", mode: str = "overwrite", rebalance: bool = True) -> None:
    write_layer(silver, path, SILVER_PARTITIONS, fmt, mode, rebalance)


def read_silver(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return read_layer(spark, path, SILVER_SCHEMA, fmt)


def write_results(results: dict, root: str, fmt: str = "parquet") -> dict[str, str]:
    """Overwrite ``<root>/<name>`` for each DataFrame in ``results``; other values are skipped."""
    written = {}
    for name, table in results.items():
        if isinstance(table, DataFrame):
            path = f"{root.rstrip('/')}/{name}"
            write_layer(table, path, (), fmt)
            written[name] = path
    return written
