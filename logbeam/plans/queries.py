"""Report queries over a log data folder: source table -> cleaning -> operator."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logbeam.functions.timefeatures import parse_strict_utc
from logbeam.operators import anomalies, audience, load, quality, ranking, reports, routes, series, sessions, visits
from logbeam.operators.clean import clean_basic, clean_extended, complete_rows, quarantine_invalid
from logbeam.sources.json_landing import typed_lines
from logbeam.sources.tables import (
    read_ip_labels,
    read_json_log_lines,
    read_request_log,
    read_request_log_as_stored,
    read_request_log_text,
)
from logbeam.sources.workspace import stored_table


def basic_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_basic(read_request_log_text(spark, data_dir))


def silver_rows(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return clean_extended(read_request_log(spark, data_dir), as_of)


# ------------------------------------------------------------ basic profile


def clean_basic_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned basic rows: parsed UTC time, bot flag, lower-case classes, hour and weekday."""
    return basic_rows(spark, data_dir)


def traffic_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.traffic_by_hour(basic_rows(spark, data_dir))


def endpoint_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.endpoint_stats(basic_rows(spark, data_dir))


def heavy_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.heavy_ips(basic_rows(spark, data_dir))


def performance_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.performance_by_type(basic_rows(spark, data_dir))


def global_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    return anomalies.global_baseline(basic_rows(spark, data_dir))


def anomalies_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    stats = stored_table(spark, "anomalies_ratio", anomalies.ratio_stats(basic_rows(spark, data_dir)))
    return anomalies.ratio_anomalies_from(stats)


# --------------------------------------------------------- extended profile


def clean_extended_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The silver rows: complete rows with time features and upper-case classes."""
    return silver_rows(spark, data_dir)


def status_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.status_distribution(silver_rows(spark, data_dir))


def traffic_by_hour_and_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.traffic_by_hour_and_type(silver_rows(spark, data_dir))


def endpoint_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.endpoint_performance(silver_rows(spark, data_dir))


def geo_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.geo_analysis(silver_rows(spark, data_dir))


def kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.kpis(silver_rows(spark, data_dir))


def top_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_ips(silver_rows(spark, data_dir))


def daily_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.daily_trends(silver_rows(spark, data_dir))


def endpoint_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    return anomalies.endpoint_latency(silver_rows(spark, data_dir))


def latency_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    return anomalies.latency_baseline(anomalies.endpoint_latency(silver_rows(spark, data_dir)))


def anomalies_sigma(spark: SparkSession, data_dir: str) -> DataFrame:
    stats = stored_table(spark, "anomalies_sigma", anomalies.latency_stats(silver_rows(spark, data_dir)))
    return anomalies.sigma_anomalies_from(stats, sigmas=2.0)


def anomalies_3sigma(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three-sigma variant of the endpoint latency rule."""
    stats = stored_table(spark, "anomalies_3sigma", anomalies.latency_stats(silver_rows(spark, data_dir)))
    return anomalies.sigma_anomalies_from(stats, sigmas=3.0)


def top_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_endpoints(reports.endpoint_performance(silver_rows(spark, data_dir)))


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.dataset_profile(read_request_log_as_stored(spark, data_dir))


def cleaning_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    text = read_request_log_text(spark, data_dir)
    raw = read_request_log(spark, data_dir)
    return quality.cleaning_yield("basic", text, parse_strict_utc(F.col("timestamp")).isNotNull()).unionByName(
        quality.cleaning_yield("extended", raw, complete_rows())
    )


def preview_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.preview_logs(read_request_log(spark, data_dir))


def check_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_nulls(read_request_log_as_stored(spark, data_dir))


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_unique(read_request_log(spark, data_dir))


def check_allowed_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_allowed_values(read_request_log(spark, data_dir))


def check_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_range(read_request_log(spark, data_dir))


def check_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_schema(read_request_log_as_stored(spark, data_dir))


def observed_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.observed_categories(silver_rows(spark, data_dir))


def status_code_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.status_code_detail(read_request_log(spark, data_dir))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.late_arrivals(read_request_log(spark, data_dir))


def dedup_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.dedup_logs(read_request_log(spark, data_dir))


def ip_country_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.ip_country_conflicts(silver_rows(spark, data_dir))


def quarantine_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows cleaning rejects, with the reason (lazy; the job version stores them)."""
    return quarantine_invalid(read_request_log(spark, data_dir))


# ------------------------------------------------------- further analyses


def client_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessions.client_sessions(
        silver_rows(spark, data_dir), store=lambda df: stored_table(spark, "client_sessions", df)
    )


def slowest_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranking.slowest_requests(silver_rows(spark, data_dir))


def performance_class_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.performance_class_mix(silver_rows(spark, data_dir))


def distinct_clients_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.distinct_clients_daily(silver_rows(spark, data_dir))


def endpoint_latency_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return anomalies.endpoint_latency_approx(silver_rows(spark, data_dir))


def daily_endpoint_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    stats = stored_table(spark, "daily_endpoint_anomalies", anomalies.latency_stats(silver_rows(spark, data_dir), by_date=True))
    return anomalies.daily_sigma_anomalies_from(stats)


def daily_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.daily_by_type(silver_rows(spark, data_dir))


def peak_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.peak_days(silver_rows(spark, data_dir))


def traffic_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.traffic_by_weekday(silver_rows(spark, data_dir))


def traffic_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    hours = stored_table(spark, "traffic_spikes", anomalies.hourly_counts(silver_rows(spark, data_dir)))
    return anomalies.spikes_from(hours)


def suspicious_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.suspicious_ips(silver_rows(spark, data_dir))


def endpoint_rank_within_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.endpoint_rank_within_type(
        reports.endpoint_performance(silver_rows(spark, data_dir)), lambda df: stored_table(spark, "endpoint-ranks", df)
    )


def hourly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.hourly_series(silver_rows(spark, data_dir))


def country_daily_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.country_daily_trends(silver_rows(spark, data_dir))


def status_by_endpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.status_by_endpoint(silver_rows(spark, data_dir))


def bot_agents(spark: SparkSession, data_dir: str) -> DataFrame:
    per_agent = stored_table(spark, "bot_agents", reports.bot_agent_stats(silver_rows(spark, data_dir)))
    return reports.bot_agents_from(per_agent)


def endpoint_latency_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return anomalies.endpoint_latency_daily(silver_rows(spark, data_dir))


def traffic_by_country_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.traffic_by_country_hour(silver_rows(spark, data_dir))


def new_clients_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.new_clients_daily(silver_rows(spark, data_dir))


def error_burst_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    return anomalies.error_burst_windows(silver_rows(spark, data_dir))


def slow_client_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.slow_client_regions(silver_rows(spark, data_dir))


def release_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.release_comparison(silver_rows(spark, data_dir))


def client_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return audience.client_retention(silver_rows(spark, data_dir))


def search_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    counts = stored_table(spark, "search-terms", audience.search_term_counts(silver_rows(spark, data_dir)))
    return audience.search_terms_from(counts)


def client_peak_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return audience.client_peak_rates(silver_rows(spark, data_dir))


def blocklist_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    return audience.blocklist_backtest(silver_rows(spark, data_dir), read_ip_labels(spark, data_dir))


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which endpoint visitors request after which within a visit."""
    requests = stored_table(spark, "requests-once", visits.requests_once(silver_rows(spark, data_dir)))
    return visits.transitions_from(stored_table(spark, "page-transitions", visits.transition_counts(requests)))


def checkout_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many visits get from the home page through the products to the checkout."""
    return visits.funnel(silver_rows(spark, data_dir))


def referrer_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which pages send visitors and by which request method, from the landed JSON lines."""
    extra = ("referrer", "request_method")
    typed = typed_lines(read_json_log_lines(spark, data_dir), extra).drop("file_path", "line_no", "body", "user_agent")
    # Stored, so that filters aren't pushed below the parser and parse each line again.
    stored = stored_table(spark, "referrers", typed)
    return audience.referrer_traffic(stored.filter("_usable"))


def concurrent_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most requests in progress at the same moment, for every hour."""
    return load.concurrent_requests(silver_rows(spark, data_dir))


def route_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traffic, latency and errors per route, with the ids in paths recognised from the log itself."""
    silver = silver_rows(spark, data_dir)
    found = routes.find_routes(silver.select(routes.path_of("endpoint").alias("path")).distinct(),
                               lambda table: stored_table(spark, "routes", table))
    return routes.route_performance(silver, found)
