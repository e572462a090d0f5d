"""One layout for the logs of several collectors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logbeam.functions.timefeatures import parse_strict_utc
from logbeam.operators.clean import clean_extended, quarantine_invalid
from logbeam.schema import EXTENDED_DERIVED, EXTENDED_LOG_SCHEMA, conform_logs
from logbeam.sources.json_landing import quarantined_lines, usable_rows

UNIFIED_SCHEMA = T.StructType(
    [T.StructField("collector", T.StringType())]
    + EXTENDED_LOG_SCHEMA.fields
    + [field for field in EXTENDED_DERIVED.fields if field.name != "processed_at"]
)


def candidates(request_log: DataFrame, text_log: DataFrame, typed_json: DataFrame) -> DataFrame:
    """The rows of all collectors (``log``, ``text``, ``json``) in the extended layout.

    ``typed_json`` comes from ``typed_lines``; only its usable lines are candidates.
    ``delivered`` keeps what a typed column may have lost: the time as text, or the JSON line.
    """
    text = text_log.withColumn("delivered", F.col("timestamp")).withColumn("timestamp", parse_strict_utc("timestamp"))
    sources = {
        "log": request_log.withColumn("delivered", F.lit(None).cast("string")),
        "text": text,
        "json": usable_rows(typed_json, ["body"]).withColumnRenamed("body", "delivered"),
    }
    log, text, json = (
        conform_logs(rows, EXTENDED_LOG_SCHEMA).select(F.lit(name).alias("collector"), *EXTENDED_LOG_SCHEMA.names, "delivered")
        for name, rows in sources.items())
    return log.unionByName(text).unionByName(json)


def unified_rows(rows: DataFrame) -> DataFrame:
    """The candidates that have a time, an address and an endpoint, with the classes of the extended profile."""
    return clean_extended(rows).select(*UNIFIED_SCHEMA.names)


def unified_quarantine(rows: DataFrame, typed_json: DataFrame) -> DataFrame:
    """All other candidates and the unusable JSON lines, with ``collector`` and ``reason``."""
    lines = quarantined_lines(typed_json).select(F.lit("json").alias("collector"), F.col("body").alias("delivered"), "reason")
    return quarantine_invalid(rows).unionByName(lines, allowMissingColumns=True)
