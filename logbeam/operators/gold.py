"""The four stored gold reports from one pass over the cleaned rows.

``traffic_by_hour`` (hour and endpoint type), ``endpoint_performance`` (endpoint
and type), ``geo_analysis`` (country) and the sigma ``anomalies`` (from the
per-endpoint rows) group the same rows by three key sets.  The rows are summed up
once by all these keys and the latency; stored, that table gives every report.
The latency is among the keys because percentiles can't be added up.  Each report
equals its own operator in ``reports`` / ``anomalies``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logbeam.functions.measures import bytes_total, cnt, n, ratio_pct
from logbeam.operators.anomalies import sigma_anomalies_from
from logbeam.profiles import EXTENDED, Profile


def gold_aggregate(silver: DataFrame, profile: Profile = EXTENDED) -> DataFrame:
    """Counts and bytes per hour, endpoint, country and latency."""
    sc = F.col("status_category")
    return silver.groupBy("hour_of_day", "endpoint_type", "endpoint", "country", "response_time_ms").agg(
        n().alias("requests"),
        cnt(sc == profile.success).alias("successes"),
        cnt(sc == profile.server_error).alias("server_errors"),
        cnt(F.col("performance_class") == "SLOW").alias("slow"),
        cnt(F.col("is_bot")).alias("bots"),
        bytes_total().alias("bytes_sent"),
    )


def _mean_latency() -> Column:
    latency, requests = F.col("response_time_ms"), F.col("requests")
    return F.try_divide(F.sum(latency * requests), F.sum(F.when(latency.isNotNull(), requests)))


def _share(part: str) -> Column:
    return ratio_pct(F.sum(part), F.sum("requests"))


def gold_reports(agg: DataFrame, sigmas: float = 2.0, max_error_pct: float = 5.0) -> dict[str, DataFrame]:
    """The four gold tables from a (preferably stored) ``gold_aggregate``."""
    total = F.sum("requests")
    stats = agg.groupBy("endpoint", "endpoint_type").agg(
        total.alias("request_count"),
        _mean_latency().alias("avg_response_time"),
        F.percentile("response_time_ms", F.lit(0.95), F.col("requests")).alias("p95_response_time"),
        F.sum("server_errors").alias("_server_errors"),
        _share("server_errors").alias("error_rate"),
    )
    return {
        "traffic_by_hour": agg.groupBy("hour_of_day", "endpoint_type").agg(
            total.alias("total_requests"),
            _mean_latency().alias("avg_response_time"),
            _share("successes").alias("success_rate"),
            bytes_total().alias("total_bytes_sent"),
        ).orderBy("hour_of_day", "endpoint_type"),
        "endpoint_performance": agg.groupBy("endpoint", "endpoint_type").agg(
            total.alias("total_requests"),
            _mean_latency().alias("avg_response_time"),
            _share("slow").alias("slow_request_pct"),
            _share("successes").alias("success_rate"),
        ).orderBy(F.desc("total_requests"), F.asc_nulls_first("endpoint"), F.asc_nulls_first("endpoint_type")),
        "geo_analysis": agg.groupBy("country").agg(
            total.alias("total_requests"),
            _mean_latency().alias("avg_response_time"),
            bytes_total().alias("total_bandwidth_bytes"),
            _share("bots").alias("bot_percentage"),
            (F.sum("bytes_sent") / F.lit(1024.0 * 1024.0)).alias("bandwidth_mb"),
        ).orderBy(F.desc("total_requests"), F.asc_nulls_first("country")),
        "anomalies": sigma_anomalies_from(stats, sigmas, max_error_pct),
    }
