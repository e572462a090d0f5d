"""Client sessions: a client's requests split by silences longer than a gap.

A window over all requests of a client would put every request of a busy
client (a shared gateway can send a third of all traffic) into one task.
But two requests in the same stretch of time no longer than the gap are always
in one session.  So rows are first summed up per (client, stretch, endpoint),
partly before the shuffle.  Then the stretches, at most one per gap of elapsed
time however busy the client is, are chained per client in time order: one
opens a new session when it starts more than the gap after the last one ends.

The summed table is read twice (for the chain and for the final count of
distinct endpoints); pass ``store`` to write it once and read it back.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

_BEFORE = Window.unboundedPreceding


def session_stretches(
    silver: DataFrame, gap_seconds: int = 30 * 60, client: str = "ip_address", time_col: str = "timestamp"
) -> DataFrame:
    """One row per (client, stretch of the gap's length, endpoint): requests and first/last time (micros)."""
    t = F.unix_micros(time_col)
    return (
        silver.select(F.col(client).alias("_client"), t.alias("_t"), "endpoint")
        .withColumn("_b", F.expr(f"(_t - pmod(_t, {gap_seconds * 1_000_000}L)) div {gap_seconds * 1_000_000}L"))
        .groupBy("_client", "_b", "endpoint")
        .agg(F.count(F.lit(1)).alias("_n"), F.min("_t").alias("_first"), F.max("_t").alias("_last"))
    )


def with_session(whole: DataFrame, gap_seconds: int, client: str) -> DataFrame:
    """Add ``_session``, the time at which the session of each stretch began.

    ``whole`` has one row per client and stretch (``_b``, numbered in time order)
    with its first and last time, ``_start`` and ``_end``.
    """
    by_client = Window.partitionBy(client).orderBy("_b")
    silence = F.col("_start") - F.lag("_end").over(by_client)
    opened = whole.withColumn(
        "_opens", F.when(silence.isNull() | (silence > F.lit(gap_seconds * 1_000_000)), F.col("_start"))
    )
    return opened.withColumn("_session", F.max("_opens").over(by_client.rowsBetween(_BEFORE, Window.currentRow)))


def sessions_from_stretches(stretches: DataFrame, gap_seconds: int = 30 * 60, client: str = "ip_address") -> DataFrame:
    """Chain stretches into sessions and summarise each session."""
    whole = stretches.groupBy("_client", "_b").agg(F.min("_first").alias("_start"), F.max("_last").alias("_end"))
    mapping = with_session(whole, gap_seconds, "_client").select(
        F.col("_client").alias("_m_client"), F.col("_b").alias("_m_b"), "_session")
    # Null-safe on the client, so rows without an address form their own sessions.
    on = F.col("_client").eqNullSafe(F.col("_m_client")) & (F.col("_b") == F.col("_m_b"))
    sessions = (
        stretches.join(mapping, on)
        .groupBy("_client", "_session")
        .agg(
            F.min("_first").alias("_first"),
            F.max("_last").alias("_last"),
            F.sum("_n").alias("request_count"),
            F.count_distinct("endpoint").alias("distinct_endpoints"),
        )
    )
    return sessions.select(
        F.col("_client").alias(client),
        F.timestamp_micros("_first").alias("session_start"),
        F.timestamp_micros("_last").alias("session_end"),
        F.col("request_count").cast("bigint").alias("request_count"),
        "distinct_endpoints",
        F.floor((F.col("_last") - F.col("_first")) / F.lit(1_000_000)).cast("bigint").alias("duration_seconds"),
    )


def client_sessions(
    silver: DataFrame,
    gap_seconds: int = 30 * 60,
    client: str = "ip_address",
    time_col: str = "timestamp",
    store: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """One row per session: start, end, request count, distinct endpoints, duration.

    A new session starts at a client's first request and at every request more
    than ``gap_seconds`` after the previous one; equal times stay together.
    """
    stretches = session_stretches(silver, gap_seconds, client, time_col)
    if store is not None:
        stretches = store(stretches)
    return sessions_from_stretches(stretches, gap_seconds, client)
