"""Column layouts of the log tables and a conformer that imposes them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

BASIC_LOG_SCHEMA = T.StructType(
    [
        T.StructField("ip_address", T.StringType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("endpoint", T.StringType()),
        T.StructField("status_code", T.IntegerType()),
        T.StructField("response_time_ms", T.IntegerType()),
        T.StructField("user_agent", T.StringType()),
    ]
)

EXTENDED_LOG_SCHEMA = T.StructType(
    [
        T.StructField("log_id", T.StringType(), False),
        T.StructField("ip_address", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("endpoint", T.StringType()),
        T.StructField("status_code", T.IntegerType()),
        T.StructField("response_time_ms", T.IntegerType()),
        T.StructField("user_agent", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("bytes_sent", T.IntegerType()),
    ]
)

# The extended layout as the collector stores it: the nine columns plus arrival time.
REQUEST_LOG_SCHEMA = T.StructType(
    EXTENDED_LOG_SCHEMA.fields + [T.StructField("received_at", T.TimestampType(), False)]
)

IP_LABELS_SCHEMA = T.StructType(
    [
        T.StructField("ip_address", T.StringType(), False),
        T.StructField("is_bot", T.BooleanType()),
        T.StructField("labelled_at", T.TimestampType(), False),
        T.StructField("source", T.StringType(), False),
    ]
)

JSON_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_path", T.StringType(), False),
        T.StructField("line_no", T.IntegerType(), False),
        T.StructField("year", T.IntegerType(), False),
        T.StructField("month", T.IntegerType(), False),
        T.StructField("body", T.StringType(), False),
    ]
)

# Columns the cleaning steps append, in order.
BASIC_DERIVED = T.StructType(
    [
        T.StructField("timestamp_parsed", T.TimestampType()),
        T.StructField("is_bot", T.BooleanType(), False),
        T.StructField("endpoint_type", T.StringType(), False),
        T.StructField("status_category", T.StringType(), False),
        T.StructField("hour_of_day", T.IntegerType()),
        T.StructField("day_of_week", T.IntegerType()),
    ]
)

EXTENDED_DERIVED = T.StructType(
    [
        T.StructField("processed_at", T.TimestampType()),
        T.StructField("hour_of_day", T.IntegerType()),
        T.StructField("day_of_week", T.IntegerType()),
        T.StructField("date", T.DateType()),
        T.StructField("is_bot", T.BooleanType(), False),
        T.StructField("endpoint_type", T.StringType(), False),
        T.StructField("status_category", T.StringType(), False),
        T.StructField("performance_class", T.StringType(), False),
    ]
)

SILVER_SCHEMA = T.StructType(REQUEST_LOG_SCHEMA.fields + EXTENDED_DERIVED.fields)


def conform_logs(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Impose ``schema`` on ``df``: its columns first, in order, then any others.

    Each schema column is cast with ``try_cast`` (a value that does not fit
    becomes NULL instead of failing the job); a schema column missing from the
    input becomes a NULL column.  Columns the schema does not name pass through
    unchanged after the schema columns.
    """
    present = set(df.columns)
    cols = []
    for field in schema.fields:
        if field.name in present:
            src = F.col(f"`{field.name}`")
            if df.schema[field.name].dataType != field.dataType:
                src = src.try_cast(field.dataType)
            cols.append(src.alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    named = {f.name for f in schema.fields}
    cols += [F.col(f"`{c}`") for c in df.columns if c not in named]
    return df.select(*cols)
