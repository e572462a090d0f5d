"""Streaming jobs: cleaned-layer ingestion, hourly traffic, endpoint alerts, de-duplication."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from logbeam.functions.measures import cnt, n
from logbeam.operators.clean import clean_extended
from logbeam.profiles import EXTENDED
from logbeam.schema import REQUEST_LOG_SCHEMA
from logbeam.sources import layers
from logbeam.sources.inputs import incremental_root
from logbeam.streaming.sources import request_log_stream
from logbeam.streaming.totals import read_totals, start_totals

# A row may be up to four days late; its file may be read at any time.
LATENESS_SECONDS = 4 * 86400


FILES_PER_FOLDER = 4


def run_to_end(query) -> None:
    """Block until an available-now query has consumed everything; surface its error."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# ------------------------------------------------------------ cleaned-layer ingest


def start_silver_ingest(rows: DataFrame, silver_path: str, checkpoint: str, available_now: bool = True):
    """Clean each micro-batch as the silver layer and append it, partitioned by date and country.

    The file sink commits each micro-batch atomically in its metadata log, and
    readers of ``silver_path`` only see committed files, so a restart from
    ``checkpoint`` neither loses nor repeats rows.  ``processed_at`` is the
    micro-batch time.
    """
    # Hash-partition each micro-batch by the folder keys and a salt, so each date/country
    # folder gets a few files per micro-batch and no large one falls to a single task.
    salt = F.pmod(F.xxhash64("log_id"), F.lit(FILES_PER_FOLDER))
    writer = (
        clean_extended(rows)
        .repartition(*layers.SILVER_PARTITIONS, salt)
        .writeStream.format("parquet")
        .outputMode("append")
        .partitionBy(*layers.SILVER_PARTITIONS)
        .option("checkpointLocation", checkpoint)
        .option("path", silver_path)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def stream_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    root = incremental_root(spark, "stream_ingest", data_dir, "request_log")
    run_to_end(start_silver_ingest(request_log_stream(spark, data_dir), f"{root}/silver", f"{root}/_checkpoint"))
    return layers.read_silver(spark, f"{root}/silver")


# --------------------------------------------------------------- windowed traffic


def kept_for_windows(rows: DataFrame) -> DataFrame:
    """Cleaned rows with a plausible clock: not after arrival, at most four days before it."""
    silver = clean_extended(rows)
    ts, rcv = F.unix_micros("timestamp"), F.unix_micros("received_at")
    return silver.filter((ts <= rcv) & (ts >= rcv - F.lit(LATENESS_SECONDS * 1_000_000)))


HOURLY_KEYS, ENDPOINT_KEYS = ("window_start",), ("window_start", "endpoint")
HOURLY_SUMS = T.StructType([T.StructField("window_start", T.TimestampType())] + [
    T.StructField(c, T.LongType()) for c in ("total_requests", "server_errors", "latency_sum", "latency_count")])
ENDPOINT_SUMS = T.StructType(
    [T.StructField("window_start", T.TimestampType()), T.StructField("endpoint", T.StringType())]
    + [T.StructField(c, T.LongType()) for c in ("request_count", "server_errors")])


def clock_hour() -> Column:
    """The start of the hour of ``timestamp``, whatever the session's time zone."""
    seconds = F.unix_seconds("timestamp")
    return F.timestamp_seconds(seconds - F.pmod(seconds, F.lit(3600))).alias("window_start")


def hourly_sums(rows: DataFrame) -> DataFrame:
    """Per event-time clock hour: requests, server errors, and sum and number of latencies."""
    server = F.col("status_category") == EXTENDED.server_error
    return kept_for_windows(rows).groupBy(clock_hour()).agg(
        n().alias("total_requests"), cnt(server).alias("server_errors"),
        F.coalesce(F.sum("response_time_ms"), F.lit(0)).alias("latency_sum"), F.count("response_time_ms").alias("latency_count"))


def endpoint_sums(rows: DataFrame) -> DataFrame:
    """Per event-time clock hour and endpoint: requests and server errors."""
    server = F.col("status_category") == EXTENDED.server_error
    return kept_for_windows(rows).groupBy(clock_hour(), "endpoint").agg(
        n().alias("request_count"), cnt(server).alias("server_errors"))


def hourly_traffic(totals: DataFrame) -> DataFrame:
    """Requests, server errors and mean latency per hour, from totals of ``hourly_sums``."""
    return totals.select(
        "window_start", (F.col("window_start") + F.expr("interval 1 hour")).alias("window_end"), "total_requests", "server_errors",
        F.try_divide(F.col("latency_sum").cast("double"), F.col("latency_count")).alias("avg_response_time"))


def stream_hourly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    root = incremental_root(spark, "stream_hourly_totals", data_dir, "request_log")
    run_to_end(start_totals(request_log_stream(spark, data_dir), hourly_sums, HOURLY_KEYS, f"{root}/totals", f"{root}/_checkpoint"))
    return hourly_traffic(read_totals(spark, f"{root}/totals", HOURLY_KEYS, HOURLY_SUMS))


def current_alerts(totals: DataFrame, min_requests: int = 20, max_error_rate: float = 5.0) -> DataFrame:
    """Hours in which an endpoint has enough requests and too many server errors, from totals of ``endpoint_sums``."""
    rate = F.try_divide(F.col("server_errors") * F.lit(100.0), F.col("request_count"))
    return totals.select("window_start", "endpoint", "request_count", "server_errors", rate.alias("error_rate")).filter(
        (F.col("request_count") >= min_requests) & (F.col("error_rate") > max_error_rate))


def stream_endpoint_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    root = incremental_root(spark, "stream_endpoint_totals", data_dir, "request_log")
    run_to_end(start_totals(request_log_stream(spark, data_dir), endpoint_sums, ENDPOINT_KEYS, f"{root}/totals", f"{root}/_checkpoint"))
    return current_alerts(read_totals(spark, f"{root}/totals", ENDPOINT_KEYS, ENDPOINT_SUMS))


# ------------------------------------------------------------------ de-duplication

# Number of id buckets that state is kept by; fixed for the life of a checkpoint.
DEDUP_BUCKETS = 1024
DEDUP_WINDOW_US = 24 * 3600 * 1_000_000
# State per hash bucket of log_id: the ids passed in the last 24 hours and when.
_DEDUP_STATE = "ids array<string>, last_us array<long>, newest_us long"
# Rows travel through pandas with their two timestamps as epoch microseconds,
# so no time zone conversion can touch them.
_DEDUP_ROW = T.StructType(
    [
        T.StructField("log_id", T.StringType()),
        T.StructField("ip_address", T.StringType()),
        T.StructField("_ts_us", T.LongType()),
        T.StructField("endpoint", T.StringType()),
        T.StructField("status_code", T.IntegerType()),
        T.StructField("response_time_ms", T.IntegerType()),
        T.StructField("user_agent", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("bytes_sent", T.IntegerType()),
        T.StructField("_rcv_us", T.LongType()),
    ]
)


def make_bucket_dedup(window_us: int = DEDUP_WINDOW_US, columns=tuple(f.name for f in _DEDUP_ROW.fields)):
    """The per-bucket stateful function of ``dedup_stream``.

    Built as a closure so it is shipped to executors by value and needs only
    pandas there.  Within a bucket, rows are taken per id in arrival order; a
    row passes unless the id's last passed row arrived within ``window_us``
    before it (inclusive).
    """
    cols = list(columns)

    def dedup_bucket(key, batches, state):
        import pandas as pd

        last_passed, newest = {}, 0
        if state.exists:
            ids, lasts, newest = state.get
            last_passed = dict(zip(ids, lasts))
        parts = [b for b in batches if len(b)]
        if not parts:
            return
        rows = pd.concat(parts, ignore_index=True).sort_values(["log_id", "_rcv_us"], kind="stable")
        ids = rows["log_id"]
        known = ids.duplicated(keep=False) | ids.isin(last_passed)
        passed = ~known
        for idx, log_id, rcv in zip(rows.index[known], ids[known], rows["_rcv_us"][known]):
            last = last_passed.get(log_id)
            passed[idx] = last is None or abs(rcv - last) > window_us
            if passed[idx]:
                last_passed[log_id] = max(rcv, last or rcv)
        last_passed.update(zip(ids[~known], rows["_rcv_us"][~known]))
        newest = max(int(rows["_rcv_us"].max()), newest)
        live = {k: int(v) for k, v in last_passed.items() if v >= newest - window_us}
        state.update((list(live.keys()), list(live.values()), newest))
        yield rows.loc[passed, cols]

    return dedup_bucket


def dedup_stream(rows: DataFrame, buckets: int = DEDUP_BUCKETS) -> DataFrame:
    """Pass each log_id once per 24 hours of arrival time.

    The stateful step is keyed by a hash bucket of log_id rather than by the
    id itself, so each Python call handles a batch of ids; the bucket's state
    holds only ids passed in the 24 hours before the newest arrival it has seen.
    There is no watermark, so no row is ever dropped for being late: a row from
    a file that is days behind passes unless its id is still in the state.
    """
    prepared = rows.select(
        F.pmod(F.xxhash64("log_id"), F.lit(buckets)).alias("_bucket"),
        "log_id",
        "ip_address",
        F.unix_micros("timestamp").alias("_ts_us"),
        "endpoint",
        "status_code",
        "response_time_ms",
        "user_agent",
        "country",
        "bytes_sent",
        F.unix_micros("received_at").alias("_rcv_us"),
    )
    passed = prepared.groupBy("_bucket").applyInPandasWithState(
        make_bucket_dedup(),
        outputStructType=_DEDUP_ROW,
        stateStructType=_DEDUP_STATE,
        outputMode="append",
        timeoutConf=GroupStateTimeout.NoTimeout,
    )
    return passed.select(
        "log_id",
        "ip_address",
        F.timestamp_micros("_ts_us").alias("timestamp"),
        "endpoint",
        "status_code",
        "response_time_ms",
        "user_agent",
        "country",
        "bytes_sent",
        F.timestamp_micros("_rcv_us").alias("received_at"),
    )


def start_dedup(rows: DataFrame, out_path: str, checkpoint: str, available_now: bool = True,
                buckets: int = DEDUP_BUCKETS):
    writer = (
        dedup_stream(rows, buckets=buckets)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .option("path", out_path)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def stream_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    root = incremental_root(spark, "stream_dedup", data_dir, "request_log")
    run_to_end(start_dedup(request_log_stream(spark, data_dir), f"{root}/passed", f"{root}/_checkpoint"))
    return spark.read.schema(REQUEST_LOG_SCHEMA).parquet(f"{root}/passed")
