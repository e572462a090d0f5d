"""Running totals of a stream, exact in whatever order its files arrive.

Each micro-batch stores the sums of its own rows, and readers add them up.  So no row
comes too late to count, and there is no state to keep.  A micro-batch replayed after
a failure replaces its own folder.  Every so often one also takes in the sums before it,
so that readers never have more than a fixed number of folders to add up.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logbeam.sources.files import list_dirs, write_complete

#: Micro-batches after which one holds the totals of all before it.
FOLD_EVERY = 100


def added_up(parts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum all columns but ``keys`` for each of their values."""
    return parts.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in parts.columns if c not in keys])


def _parts(spark: SparkSession, path: str, schema: T.StructType, before: int, fold_every: int) -> DataFrame:
    """The stored sums that together count every micro-batch before ``before`` once."""
    first = max(before // fold_every * fold_every - 1, 0)
    full = T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())])
    return spark.read.schema(full).parquet(path).filter(F.col("batch_id").between(first, before - 1)).drop("batch_id")


def start_totals(rows: DataFrame, sums: Callable[[DataFrame], DataFrame], keys: Sequence[str], path: str, checkpoint: str,
                 available_now: bool = True, fold_every: int = FOLD_EVERY):
    """Keep totals of the stream ``rows`` in ``path``; ``sums`` maps rows to ``keys`` and columns that can be added up."""

    def store(batch: DataFrame, batch_id: int) -> None:
        own = sums(batch)
        if batch_id and (batch_id + 1) % fold_every == 0:
            own = added_up(own.unionByName(_parts(batch.sparkSession, path, own.schema, batch_id, fold_every)), keys)
        own.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    writer = rows.writeStream.foreachBatch(store).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def read_totals(spark: SparkSession, path: str, keys: Sequence[str], schema: T.StructType, fold_every: int = FOLD_EVERY) -> DataFrame:
    """The totals so far, with the columns of ``schema``."""
    stored = sorted((int(name.partition("=")[2]) for name in list_dirs(spark, path) if name.startswith("batch_id=")), reverse=True)
    last = next((i for i in stored if write_complete(spark, f"{path}/batch_id={i}")), None)
    if last is None:
        return spark.createDataFrame([], schema)
    return added_up(_parts(spark, path, schema, last + 1, fold_every), keys)
