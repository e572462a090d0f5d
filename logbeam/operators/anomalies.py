"""Anomaly detection: ratio rule (basic), sigma rules (extended), traffic spikes.

Baselines are global aggregates, so they always hold exactly one row (NULL
measures on empty input).  They reach the per-endpoint table as a scalar
subquery: computed once and inlined as a value, with no join; no value goes
through the Python driver and no per-endpoint table is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logbeam.functions.measures import cnt, mean_rt, n, pct, round_half_up_pct, with_scalar
from logbeam.functions.timefeatures import MICROS_PER_HOUR, hour_start
from logbeam.profiles import BASIC, EXTENDED, Profile


def global_baseline(clean: DataFrame, profile: Profile = BASIC) -> DataFrame:
    """Request-weighted mean latency and server-error fraction (0-1) over all rows."""
    return clean.agg(
        mean_rt().alias("avg_response_time"),
        F.try_divide(cnt(F.col("status_category") == profile.server_error), n()).cast("double").alias(
            "avg_error_rate"
        ),
    )


def ratio_stats(clean: DataFrame, profile: Profile = BASIC) -> DataFrame:
    """Per endpoint: request count, latency sum and count, server-error rate (input of the ratio rule)."""
    return clean.groupBy("endpoint").agg(
        n().alias("request_count"),
        mean_rt().alias("avg_response_time"),
        pct(F.col("status_category") == profile.server_error).alias("error_rate"),
        F.sum("response_time_ms").cast("bigint").alias("_rt_sum"),
        F.count("response_time_ms").alias("_rt_count"),
    )


def ratio_anomalies_from(stats: DataFrame, latency_factor: float = 3.0, max_error_pct: float = 10.0) -> DataFrame:
    """The ratio rule over per-endpoint statistics.

    The request-weighted baseline is the sum of latency sums over the sum of
    latency counts, so it is exact and needs no second pass over the rows.
    """
    baseline = stats.agg(
        F.try_divide(F.sum("_rt_sum").cast("double"), F.sum("_rt_count")).alias("rt")
    )
    slow = F.col("avg_response_time") > F.col("_baseline.rt") * F.lit(latency_factor)
    failing = F.col("error_rate") > max_error_pct
    return (
        with_scalar(stats, baseline, "_baseline")
        .filter(F.coalesce(slow, F.lit(False)) | F.coalesce(failing, F.lit(False)))
        .select("endpoint", "request_count", "avg_response_time", "error_rate")
        .orderBy(F.desc("error_rate"), F.asc_nulls_first("endpoint"))
    )


def anomalies_ratio(
    clean: DataFrame,
    latency_factor: float = 3.0,
    max_error_pct: float = 10.0,
    profile: Profile = BASIC,
) -> DataFrame:
    """Endpoints with mean latency above ``latency_factor`` x the global mean, or
    server-error share above ``max_error_pct``.  A NULL baseline disables the
    latency rule.  For very large inputs, store ``ratio_stats`` first and call
    ``ratio_anomalies_from`` on the stored table, so the rows are read once."""
    return ratio_anomalies_from(ratio_stats(clean, profile), latency_factor, max_error_pct)


def _latency_stats(silver: DataFrame, keys: list[str], p95, profile: Profile) -> DataFrame:
    server = F.col("status_category") == profile.server_error
    return silver.groupBy(*keys).agg(
        n().alias("request_count"),
        mean_rt().alias("avg_response_time"),
        p95.alias("p95_response_time"),
        cnt(server).alias("_server_errors"),
    ).withColumn("error_rate", F.try_divide(F.col("_server_errors") * F.lit(100.0), F.col("request_count")))


def exact_p95():
    # Exact percentile with linear interpolation.  Its buffer is a map from
    # distinct latency to count, bounded by the latency domain rather than the
    # row count, and it merges partial buffers from every map task.
    return F.percentile(F.col("response_time_ms"), F.lit(0.95)).cast("double")


def approx_p95(accuracy: int = 10_000):
    # Greenwald-Khanna sketch; rank error at most 1/accuracy of the group size.
    return F.percentile_approx(F.col("response_time_ms"), F.lit(0.95), F.lit(accuracy)).cast("double")


def latency_stats(silver: DataFrame, by_date: bool = False, profile: Profile = EXTENDED) -> DataFrame:
    """Per endpoint (and date): the statistics the sigma rules work on."""
    keys = (["date"] if by_date else []) + ["endpoint", "endpoint_type"]
    return _latency_stats(silver, keys, exact_p95(), profile)


def endpoint_latency(silver: DataFrame, profile: Profile = EXTENDED) -> DataFrame:
    """Per endpoint: requests, mean and exact p95 latency, server-error rate (unrounded)."""
    return _latency_stats(silver, ["endpoint", "endpoint_type"], exact_p95(), profile).drop("_server_errors")


def endpoint_latency_approx(silver: DataFrame, accuracy: int = 10_000, profile: Profile = EXTENDED) -> DataFrame:
    """As ``endpoint_latency`` with an approximate p95 (an actual latency of the group)."""
    return _latency_stats(silver, ["endpoint", "endpoint_type"], approx_p95(accuracy), profile).drop(
        "_server_errors"
    )


def latency_baseline(latency: DataFrame) -> DataFrame:
    """Unweighted mean and sample standard deviation of per-endpoint mean latencies."""
    return latency.agg(
        F.avg("avg_response_time").alias("global_avg_response"),
        F.stddev_samp("avg_response_time").alias("global_std_response"),
    )


def _flag_sigma(stats: DataFrame, baseline: DataFrame, join_keys: list[str], sigmas: float, max_error_pct: float):
    if join_keys:
        joined = stats.join(baseline, join_keys)
        mean, std = F.col("global_avg_response"), F.col("global_std_response")
    else:
        joined = with_scalar(stats, baseline, "_baseline")
        mean, std = F.col("_baseline.global_avg_response"), F.col("_baseline.global_std_response")
    slow = F.coalesce(F.col("avg_response_time") > mean + F.lit(sigmas) * std, F.lit(False))
    failing = F.coalesce(F.col("error_rate") > max_error_pct, F.lit(False))
    return joined.filter(slow | failing).withColumn(
        "anomaly_type", F.when(slow, F.lit("SLOW")).otherwise(F.lit("HIGH_ERROR"))
    )


def _rounded(flagged: DataFrame, keys: list[str]) -> DataFrame:
    return flagged.select(
        *keys,
        "endpoint",
        "endpoint_type",
        "request_count",
        F.round("avg_response_time", 2).alias("avg_response_time"),
        F.round("p95_response_time", 2).alias("p95_response_time"),
        round_half_up_pct("_server_errors", "request_count").alias("error_rate"),
        "anomaly_type",
        F.col("error_rate").alias("_error_rate_raw"),
        F.col("avg_response_time").alias("_avg_raw"),
    )


def sigma_anomalies_from(stats: DataFrame, sigmas: float = 2.0, max_error_pct: float = 5.0) -> DataFrame:
    """The sigma rule over per-endpoint statistics (see ``latency_stats``)."""
    flagged = _flag_sigma(stats, latency_baseline(stats), [], sigmas, max_error_pct)
    return (
        _rounded(flagged, [])
        .orderBy(F.desc("_error_rate_raw"), F.desc("_avg_raw"), F.asc_nulls_first("endpoint"),
                 F.asc_nulls_first("endpoint_type"))
        .drop("_error_rate_raw", "_avg_raw")
    )


def anomalies_sigma(
    silver: DataFrame, sigmas: float = 2.0, max_error_pct: float = 5.0, profile: Profile = EXTENDED
) -> DataFrame:
    """Endpoints whose mean latency exceeds the endpoint baseline by more than
    ``sigmas`` sample deviations (SLOW, which wins) or whose server-error rate
    exceeds ``max_error_pct`` (HIGH_ERROR).  Filters and sorts on unrounded
    values; reports the three measures rounded half up to 2 decimals.  For very
    large inputs, store ``latency_stats`` first and call
    ``sigma_anomalies_from`` on the stored table, so the rows are read once."""
    return sigma_anomalies_from(latency_stats(silver, profile=profile), sigmas, max_error_pct)


def daily_sigma_anomalies_from(stats: DataFrame, sigmas: float = 2.0, max_error_pct: float = 5.0) -> DataFrame:
    """The sigma rule per date over per-(date, endpoint) statistics."""
    baseline = stats.groupBy("date").agg(
        F.avg("avg_response_time").alias("global_avg_response"),
        F.stddev_samp("avg_response_time").alias("global_std_response"),
    )
    # One baseline row per date; adaptive execution broadcasts it when its
    # runtime size is small and falls back to a shuffle join otherwise.
    flagged = _flag_sigma(stats, baseline, ["date"], sigmas, max_error_pct)
    return _rounded(flagged, ["date"]).drop("_error_rate_raw", "_avg_raw")


def daily_endpoint_anomalies(
    silver: DataFrame, sigmas: float = 2.0, max_error_pct: float = 5.0, profile: Profile = EXTENDED
) -> DataFrame:
    """The sigma rule run separately for each date against that date's endpoint baseline."""
    return daily_sigma_anomalies_from(latency_stats(silver, by_date=True, profile=profile), sigmas, max_error_pct)


def hourly_counts(silver: DataFrame) -> DataFrame:
    return silver.groupBy(hour_start("timestamp").alias("window_start")).agg(n().alias("request_count"))


def spikes_from(hours: DataFrame, sigmas: float = 3.0) -> DataFrame:
    """Spike hours from a table of (window_start, request_count)."""
    baseline = hours.agg(
        F.avg("request_count").alias("baseline_mean"),
        F.stddev_samp("request_count").alias("baseline_std"),
    )
    return (
        with_scalar(hours, baseline, "_baseline")
        .withColumns({"baseline_mean": F.col("_baseline.baseline_mean"), "baseline_std": F.col("_baseline.baseline_std")})
        .filter(F.col("request_count") > F.col("baseline_mean") + F.lit(sigmas) * F.col("baseline_std"))
        .select(
            "window_start",
            F.timestamp_micros(F.unix_micros("window_start") + F.lit(MICROS_PER_HOUR)).alias("window_end"),
            "request_count",
            "baseline_mean",
            "baseline_std",
            ((F.col("request_count") - F.col("baseline_mean")) / F.col("baseline_std")).alias("z_score"),
        )
        .orderBy("window_start")
    )


def traffic_spikes(silver: DataFrame, sigmas: float = 3.0) -> DataFrame:
    """Clock hours whose request count exceeds the mean hourly count by more than
    ``sigmas`` sample deviations (hours with rows, weighted equally)."""
    return spikes_from(hourly_counts(silver), sigmas)


def endpoint_latency_daily(silver: DataFrame, profile: Profile = EXTENDED) -> DataFrame:
    """Per date and endpoint: requests, mean and exact p95 latency, server-error rate."""
    return latency_stats(silver, by_date=True, profile=profile).drop("_server_errors")


def error_burst_windows(
    silver: DataFrame, min_requests: int = 5, max_error_pct: float = 5.0, profile: Profile = EXTENDED
) -> DataFrame:
    """Runs of consecutive clock hours in which an endpoint keeps failing.

    An hour is failing for an endpoint when it has at least ``min_requests``
    requests and a server-error rate above ``max_error_pct``.  Consecutive
    failing hours form one burst (hour index minus its rank within the
    endpoint is constant along a run).  The window runs over per-(endpoint,
    hour) aggregates, so an endpoint holds at most one row per hour of the
    period, whatever its traffic.
    """
    from pyspark.sql.window import Window

    server = F.col("status_category") == profile.server_error
    hours = silver.groupBy("endpoint", hour_start("timestamp").alias("hour")).agg(
        n().alias("requests"), cnt(server).alias("server_errors")
    )
    rate = F.try_divide(F.col("server_errors") * F.lit(100.0), F.col("requests"))
    failing = hours.withColumn("error_rate", rate).filter(
        (F.col("requests") >= min_requests) & (F.col("error_rate") > max_error_pct)
    )
    index = (F.unix_micros("hour") / F.lit(MICROS_PER_HOUR)).cast("bigint")
    runs = failing.withColumn(
        "_run", index - F.row_number().over(Window.partitionBy("endpoint").orderBy("hour"))
    )
    return runs.groupBy("endpoint", "_run").agg(
        F.min("hour").alias("burst_start"),
        F.max("hour").alias("_last_hour"),
        F.count(F.lit(1)).alias("failing_hours"),
        F.sum("requests").alias("requests"),
        F.sum("server_errors").alias("server_errors"),
        F.max("error_rate").alias("peak_error_rate"),
    ).select(
        "endpoint",
        "burst_start",
        F.timestamp_micros(F.unix_micros("_last_hour") + F.lit(MICROS_PER_HOUR)).alias("burst_end"),
        "failing_hours",
        F.col("requests").cast("bigint").alias("requests"),
        F.col("server_errors").cast("bigint").alias("server_errors"),
        "peak_error_rate",
    )
