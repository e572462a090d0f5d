"""Gap-free time series."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logbeam.functions.measures import cnt, mean_rt, n
from logbeam.functions.timefeatures import MICROS_PER_HOUR, hour_start
from logbeam.profiles import EXTENDED, Profile

UTC = dt.timezone.utc


def _micros(t: dt.datetime) -> int:
    if t.tzinfo is None:
        t = t.replace(tzinfo=UTC)
    return int((t - dt.datetime(1970, 1, 1, tzinfo=UTC)) / dt.timedelta(microseconds=1))


def hour_grid(spark: SparkSession, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """One row per clock hour in [start, end); its size depends on the period only."""
    first = _micros(start)
    first -= first % MICROS_PER_HOUR
    hours = max(0, -(-(_micros(end) - first) // MICROS_PER_HOUR))
    return spark.range(hours).select(
        F.timestamp_micros(F.lit(first) + F.col("id") * F.lit(MICROS_PER_HOUR)).alias("hour_start")
    )


def hourly_series(
    silver: DataFrame,
    start: dt.datetime = dt.datetime(2026, 11, 1, tzinfo=UTC),
    end: dt.datetime = dt.datetime(2026, 12, 1, tzinfo=UTC),
    profile: Profile = EXTENDED,
) -> DataFrame:
    """Traffic, server errors, mean latency and bytes per clock hour of the
    period, with zeros for quiet hours.  Rows outside the period are ignored
    (the time filter reaches the Parquet scan)."""
    lo, hi = F.lit(start).cast("timestamp"), F.lit(end).cast("timestamp")
    in_period = silver.filter((F.col("timestamp") >= lo) & (F.col("timestamp") < hi))
    per_hour = in_period.groupBy(hour_start("timestamp").alias("hour_start")).agg(
        n().alias("total_requests"),
        cnt(F.col("status_category") == profile.server_error).alias("server_errors"),
        mean_rt().alias("avg_response_time"),
        F.sum("bytes_sent").cast("bigint").alias("total_bytes_sent"),
    )
    grid = hour_grid(silver.sparkSession, start, end)
    return grid.join(per_hour, "hour_start", "left").select(
        "hour_start",
        F.coalesce("total_requests", F.lit(0).cast("bigint")).alias("total_requests"),
        F.coalesce("server_errors", F.lit(0).cast("bigint")).alias("server_errors"),
        "avg_response_time",
        F.coalesce("total_bytes_sent", F.lit(0).cast("bigint")).alias("total_bytes_sent"),
    )
