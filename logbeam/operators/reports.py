"""Traffic reports over cleaned rows.

Every report is a grouped (or global) aggregate with partial aggregation on
the map side, so the shuffle carries one row per key and map task no matter
how skewed a key is.  Sorts add the grouping keys as tie-breaks so results,
and any top-k taken from them, are repeatable.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from logbeam.functions.measures import bytes_total, cnt, mean_rt, n, pct, ratio_pct, with_scalar
from logbeam.profiles import BASIC, EXTENDED, Profile


def _status(profile: Profile, *labels: str):
    return F.col("status_category").isin(*labels)


# ---------------------------------------------------------------- basic profile


def traffic_by_hour(clean: DataFrame, profile: Profile = BASIC) -> DataFrame:
    """Hour-of-day profile pooled over all days: requests, mean latency, server errors."""
    return (
        clean.groupBy("hour_of_day")
        .agg(
            n().alias("total_requests"),
            mean_rt().alias("avg_response_time"),
            cnt(F.col("status_category") == profile.server_error).alias("error_count"),
        )
        .orderBy("hour_of_day")
    )


def endpoint_stats(clean: DataFrame, profile: Profile = BASIC) -> DataFrame:
    """Volume, mean latency and success rate per raw endpoint path, busiest first."""
    return (
        clean.groupBy("endpoint", "endpoint_type")
        .agg(
            n().alias("total_requests"),
            mean_rt().alias("avg_response_time"),
            pct(F.col("status_category") == profile.success).alias("success_rate"),
        )
        .orderBy(F.desc("total_requests"), F.asc_nulls_first("endpoint"), F.asc_nulls_first("endpoint_type"))
    )


def heavy_ips(clean: DataFrame, threshold: int = 50, profile: Profile = BASIC) -> DataFrame:
    """Every client with more than ``threshold`` requests and its client-error (4xx) count."""
    return (
        clean.groupBy("ip_address")
        .agg(
            n().alias("request_count"),
            cnt(F.col("status_category") == profile.client_error).alias("error_attempts"),
        )
        .filter(F.col("request_count") > threshold)
        .orderBy(F.desc("request_count"), F.asc_nulls_first("ip_address"))
    )


def performance_by_type(clean: DataFrame, slow_above_ms: int = 2000) -> DataFrame:
    """Requests, mean latency and share slower than ``slow_above_ms`` per endpoint type."""
    return clean.groupBy("endpoint_type").agg(
        n().alias("total_requests"),
        mean_rt().alias("avg_response_time"),
        pct(F.coalesce(F.col("response_time_ms") > slow_above_ms, F.lit(False))).alias(
            "slow_request_percentage"
        ),
    )


def report_bundle(clean: DataFrame, heavy_threshold: int = 50) -> dict[str, DataFrame]:
    """The basic batch reports plus the cleaned rows, keyed by their stored names."""
    return {
        "traffic_by_hour": traffic_by_hour(clean),
        "endpoint_stats": endpoint_stats(clean),
        "top_ips": heavy_ips(clean, heavy_threshold),
        "performance_by_type": performance_by_type(clean),
        "processed_data": clean,
    }


# ------------------------------------------------------------- extended profile


def status_distribution(silver: DataFrame) -> DataFrame:
    return (
        silver.groupBy("status_category")
        .agg(n().alias("count"))
        .orderBy(F.desc("count"), F.asc("status_category"))
    )


def traffic_by_hour_and_type(silver: DataFrame, profile: Profile = EXTENDED) -> DataFrame:
    return (
        silver.groupBy("hour_of_day", "endpoint_type")
        .agg(
            n().alias("total_requests"),
            mean_rt().alias("avg_response_time"),
            pct(F.col("status_category") == profile.success).alias("success_rate"),
            bytes_total().alias("total_bytes_sent"),
        )
        .orderBy("hour_of_day", "endpoint_type")
    )


def endpoint_performance(silver: DataFrame, profile: Profile = EXTENDED) -> DataFrame:
    return (
        silver.groupBy("endpoint", "endpoint_type")
        .agg(
            n().alias("total_requests"),
            mean_rt().alias("avg_response_time"),
            pct(F.col("performance_class") == "SLOW").alias("slow_request_pct"),
            pct(F.col("status_category") == profile.success).alias("success_rate"),
        )
        .orderBy(F.desc("total_requests"), F.asc_nulls_first("endpoint"), F.asc_nulls_first("endpoint_type"))
    )


def geo_analysis(silver: DataFrame) -> DataFrame:
    return (
        silver.groupBy("country")
        .agg(
            n().alias("total_requests"),
            mean_rt().alias("avg_response_time"),
            bytes_total().alias("total_bandwidth_bytes"),
            pct(F.col("is_bot")).alias("bot_percentage"),
        )
        .withColumn("bandwidth_mb", F.col("total_bandwidth_bytes") / F.lit(1024.0 * 1024.0))
        .orderBy(F.desc("total_requests"), F.asc_nulls_first("country"))
    )


def kpis(silver: DataFrame, profile: Profile = EXTENDED) -> DataFrame:
    """One-row summary; a global aggregate, so it returns one row even on empty input."""
    return silver.agg(
        n().alias("total_requests"),
        mean_rt().alias("avg_response_time"),
        pct(F.col("status_category") == profile.success).alias("overall_success_rate"),
        pct(F.col("is_bot")).alias("bot_traffic_pct"),
        bytes_total().alias("total_bandwidth_bytes"),
    ).withColumn("total_bandwidth_gb", F.col("total_bandwidth_bytes") / F.lit(1024.0**3))


def top_ips(silver: DataFrame, k: int = 10, threshold: int = 100, profile: Profile = EXTENDED) -> DataFrame:
    """The ``k`` busiest clients among those with more than ``threshold`` requests."""
    return (
        silver.groupBy("ip_address")
        .agg(
            n().alias("request_count"),
            cnt(_status(profile, profile.client_error, profile.server_error)).alias("error_count"),
            mean_rt().alias("avg_response_time"),
        )
        .filter(F.col("request_count") > threshold)
        .orderBy(F.desc("request_count"), F.asc_nulls_first("ip_address"))
        .limit(k)
    )


def daily_trends(silver: DataFrame, profile: Profile = EXTENDED) -> DataFrame:
    return (
        silver.groupBy("date")
        .agg(
            n().alias("total_requests"),
            mean_rt().alias("avg_response_time"),
            pct(F.col("status_category") == profile.success).alias("success_rate"),
        )
        .orderBy("date")
    )


def top_endpoints(performance: DataFrame, k: int = 15) -> DataFrame:
    """First ``k`` rows of the endpoint performance report (planned as a take-ordered)."""
    return performance.orderBy(
        F.desc("total_requests"), F.asc_nulls_first("endpoint"), F.asc_nulls_first("endpoint_type")
    ).limit(k)


def peak_days(silver: DataFrame, k: int = 5, profile: Profile = EXTENDED) -> DataFrame:
    """The ``k`` busiest days, ranked 1..k; ties go to the earlier date."""
    top = daily_trends(silver, profile).orderBy(F.desc("total_requests"), F.asc("date")).limit(k)
    # A window over at most k rows: the limit has already reduced the input to k rows.
    w = Window.orderBy(F.desc("total_requests"), F.asc("date"))
    return top.select(
        F.row_number().over(w).cast("int").alias("peak_rank"),
        "date",
        "total_requests",
        "avg_response_time",
        "success_rate",
    )


def traffic_by_weekday(silver: DataFrame, profile: Profile = EXTENDED) -> DataFrame:
    return (
        silver.groupBy("day_of_week")
        .agg(
            n().alias("total_requests"),
            F.count_distinct("date").alias("days_observed"),
            mean_rt().alias("avg_response_time"),
            pct(F.col("status_category") == profile.success).alias("success_rate"),
        )
        .select(
            "day_of_week",
            "total_requests",
            "days_observed",
            F.try_divide(F.col("total_requests").cast("double"), F.col("days_observed")).alias(
                "requests_per_day"
            ),
            "avg_response_time",
            "success_rate",
        )
        .orderBy("day_of_week")
    )


def daily_by_type(silver: DataFrame, profile: Profile = EXTENDED) -> DataFrame:
    """Per day and endpoint type: requests, share of the day, success, latency, bytes."""
    by_type = silver.groupBy("date", "endpoint_type").agg(
        n().alias("total_requests"),
        pct(F.col("status_category") == profile.success).alias("success_rate"),
        mean_rt().alias("avg_response_time"),
        bytes_total().alias("total_bytes_sent"),
    )
    # The day total is the sum over the (few) endpoint types of that day: a window
    # over the small aggregate, partitioned by date.
    day = Window.partitionBy("date")
    return by_type.select(
        "date",
        "endpoint_type",
        "total_requests",
        ratio_pct(F.col("total_requests"), F.sum("total_requests").over(day)).alias("share_of_day_pct"),
        "success_rate",
        "avg_response_time",
        "total_bytes_sent",
    ).orderBy("date", "endpoint_type")


def country_daily_trends(silver: DataFrame, profile: Profile = EXTENDED) -> DataFrame:
    return silver.groupBy("date", "country").agg(
        n().alias("total_requests"),
        mean_rt().alias("avg_response_time"),
        pct(F.col("status_category") == profile.success).alias("success_rate"),
        pct(F.col("is_bot")).alias("bot_percentage"),
        bytes_total().alias("total_bytes_sent"),
    )


def status_by_endpoint(silver: DataFrame, profile: Profile = EXTENDED) -> DataFrame:
    """Request counts per status category side by side, one row per endpoint.

    A conditional-count pivot: one pass, no pivot-value discovery job.
    """
    sc = F.col("status_category")
    return silver.groupBy("endpoint", "endpoint_type").agg(
        cnt(sc == profile.success).alias("success"),
        cnt(sc == profile.redirect).alias("redirect"),
        cnt(sc == profile.client_error).alias("client_error"),
        cnt(sc == profile.server_error).alias("server_error"),
        n().alias("total_requests"),
    )


def performance_class_mix(silver: DataFrame) -> DataFrame:
    # At most three classes per endpoint type, so each window partition holds three rows.
    mix = silver.groupBy("endpoint_type", "performance_class").agg(n().alias("request_count"))
    per_type = Window.partitionBy("endpoint_type")
    return mix.withColumn(
        "share_pct", ratio_pct(F.col("request_count"), F.sum("request_count").over(per_type))
    )


def endpoint_rank_within_type(performance: DataFrame, store: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Rank endpoints by traffic within their type, with share and cumulative share.

    Endpoints are dealt by range in the order of the ranking, so each part holds
    a bounded run of it even where very many have equal traffic.  ``store`` must
    write that table and read it back, as ranges may differ when computed again.
    What lies above comes from the endpoints' numbers per part and request count.
    """
    ordered = store(
        performance.select("endpoint_type", "endpoint", "total_requests")
        .repartitionByRange("endpoint_type", F.desc("total_requests"), "endpoint")
        .withColumn("_part", F.spark_partition_id())
    )
    step = ["endpoint_type", "_part", "total_requests"]
    per_type = Window.partitionBy("endpoint_type")
    more_traffic = per_type.orderBy(F.desc("total_requests")).rangeBetween(Window.unboundedPreceding, -1)
    earlier = per_type.orderBy(F.desc("total_requests"), "_part").rowsBetween(Window.unboundedPreceding, -1)
    steps = (
        ordered.groupBy(*step)
        .agg(F.count(F.lit(1)).alias("_endpoints"), F.sum("total_requests").alias("_traffic"))
        .select(
            *step,
            F.coalesce(F.sum("_endpoints").over(more_traffic), F.lit(0)).alias("_endpoints_above"),
            F.coalesce(F.sum("_traffic").over(earlier), F.lit(0)).alias("_traffic_before"),
            F.sum("_traffic").over(per_type).alias("_type_traffic"),
        )
    )
    position = F.row_number().over(Window.partitionBy(*step).orderBy("endpoint"))
    ranked = ordered.join(steps, step).withColumn("_position", position)
    cumulative = F.col("_traffic_before") + F.col("total_requests") * F.col("_position")
    return ranked.select(
        "endpoint_type",
        "endpoint",
        "total_requests",
        (F.col("_endpoints_above") + 1).cast("int").alias("type_rank"),
        ratio_pct(F.col("total_requests"), F.col("_type_traffic")).alias("share_of_type_pct"),
        ratio_pct(cumulative, F.col("_type_traffic")).alias("cumulative_pct"),
    )


def distinct_clients_daily(silver: DataFrame) -> DataFrame:
    return silver.groupBy("date").agg(
        F.count_distinct("ip_address").alias("distinct_clients"),
        n().alias("total_requests"),
    ).withColumn(
        "requests_per_client",
        F.try_divide(F.col("total_requests").cast("double"), F.col("distinct_clients")),
    )


def bot_agent_stats(silver: DataFrame, profile: Profile = EXTENDED) -> DataFrame:
    """Per self-declared bot agent: requests, distinct clients, error share."""
    return silver.filter(F.col("is_bot")).groupBy("user_agent").agg(
        n().alias("request_count"),
        F.count_distinct("ip_address").alias("distinct_clients"),
        pct(_status(profile, profile.client_error, profile.server_error)).alias("error_pct"),
    )


def bot_agents_from(per_agent: DataFrame) -> DataFrame:
    """Adds each agent's share of all bot rows; the total is the sum over agents (a scalar subquery)."""
    total = per_agent.agg(F.sum("request_count").alias("rows"))
    return (
        with_scalar(per_agent, total, "_total")
        .withColumn("_bot_rows", F.col("_total.rows"))
        .select(
            "user_agent",
            "request_count",
            "distinct_clients",
            "error_pct",
            ratio_pct(F.col("request_count"), F.col("_bot_rows")).alias("share_of_bot_pct"),
        )
        .orderBy(F.desc("request_count"), F.asc_nulls_first("user_agent"))
    )


def bot_agents(silver: DataFrame, profile: Profile = EXTENDED) -> DataFrame:
    """Self-declared bot agents: requests, clients, error share and share of all bot rows."""
    return bot_agents_from(bot_agent_stats(silver, profile))


def suspicious_ips(
    silver: DataFrame, min_requests: int = 100, max_error_pct: float = 20.0, profile: Profile = EXTENDED
) -> DataFrame:
    return (
        silver.groupBy("ip_address")
        .agg(
            n().alias("request_count"),
            cnt(_status(profile, profile.client_error, profile.server_error)).alias("error_count"),
            F.count_distinct("endpoint").alias("distinct_endpoints"),
            pct(F.col("is_bot")).alias("bot_share_pct"),
        )
        .withColumn("error_pct", ratio_pct(F.col("error_count"), F.col("request_count")))
        .filter((F.col("request_count") > min_requests) & (F.col("error_pct") > max_error_pct))
        .select("ip_address", "request_count", "error_count", "error_pct", "distinct_endpoints", "bot_share_pct")
        .orderBy(F.desc("error_pct"), F.asc_nulls_first("ip_address"))
    )


def traffic_by_country_hour(silver: DataFrame, profile: Profile = EXTENDED) -> DataFrame:
    """Hour-of-day profile per supplied country code (byte-exact, NULL a group of its own).

    Shows each market's daily cycle: requests, mean latency, success rate and
    bot share per (country, UTC hour).
    """
    return silver.groupBy("country", "hour_of_day").agg(
        n().alias("total_requests"),
        mean_rt().alias("avg_response_time"),
        pct(F.col("status_category") == profile.success).alias("success_rate"),
        pct(F.col("is_bot")).alias("bot_percentage"),
    )


def new_clients_daily(silver: DataFrame) -> DataFrame:
    """Per day: client addresses seen for the first time, and all clients active that day.

    Both come from the distinct (address, date) pairs, so the log is read once
    and a busy address has one row per day.
    """
    first_date = F.min("date").over(Window.partitionBy("ip_address"))
    days = silver.select("ip_address", "date").distinct().withColumn("_first", first_date)
    return (
        days.groupBy("date")
        .agg(cnt(F.col("date") == F.col("_first")).alias("new_clients"), n().alias("active_clients"))
        .withColumn("new_client_pct", ratio_pct(F.col("new_clients"), F.col("active_clients")))
    )


def slow_client_regions(silver: DataFrame) -> DataFrame:
    """Exact latency percentiles per supplied country and endpoint type, beside those of the whole type.

    Tells a slow region from a slow endpoint type.  Percentiles are taken from
    the number of requests per latency, which is summed up before the shuffle.
    """
    seen = silver.filter(F.col("response_time_ms").isNotNull()).groupBy(
        "country", "endpoint_type", "response_time_ms").agg(n().alias("_n"))

    def percentiles(prefix: str) -> list[Column]:
        return [F.percentile("response_time_ms", q / 100, F.col("_n")).alias(f"{prefix}p{q}_response_time")
                for q in (50, 95, 99)]

    regions = seen.groupBy("country", "endpoint_type").agg(F.sum("_n").alias("timed_requests"), *percentiles(""))
    types = seen.groupBy("endpoint_type").agg(*percentiles("type_"))
    columns = [*regions.columns, *types.columns[1:]]
    return regions.join(types, "endpoint_type").select(*columns)


def release_comparison(
    silver: DataFrame,
    release: dt.datetime = dt.datetime(2026, 11, 16, tzinfo=dt.timezone.utc),
    period: dt.timedelta = dt.timedelta(days=7),
    profile: Profile = EXTENDED,
) -> DataFrame:
    """Traffic, p95 latency and server errors of each endpoint in the ``period`` before and after a release.

    Endpoints with requests in only one of the two stay, so that new and
    vanished ones show.
    """
    t, after = F.col("timestamp"), F.col("timestamp") >= F.lit(release)
    failed = F.col("status_category") == profile.server_error
    near = silver.filter((t >= F.lit(release - period)) & (t < F.lit(release + period)))
    p95 = lambda when: F.percentile(F.when(when, F.col("response_time_ms")), 0.95)
    compared = near.groupBy("endpoint").agg(
        cnt(~after).alias("requests_before"),
        cnt(after).alias("requests_after"),
        p95(~after).alias("p95_before"),
        p95(after).alias("p95_after"),
        ratio_pct(cnt(~after & failed), cnt(~after)).alias("error_rate_before"),
        ratio_pct(cnt(after & failed), cnt(after)).alias("error_rate_after"),
    )
    ratio = F.when(F.col("p95_before") > 0, F.col("p95_after") / F.col("p95_before"))
    return compared.select("endpoint", "requests_before", "requests_after", "p95_before", "p95_after",
                           ratio.alias("p95_ratio"), "error_rate_before", "error_rate_after")
