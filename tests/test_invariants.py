"""Laws every report obeys, and results that do not depend on partitioning."""

import pytest
from pyspark.sql import functions as F

from logbeam.operators import anomalies, quality, reports, sessions
from logbeam.plans.queries import basic_rows, silver_rows
from logbeam.sources.workspace import stored_table
from tests.compare import as_multiset


@pytest.fixture(scope="module")
def silver(spark, sf001):
    return silver_rows(spark, sf001, as_of="2026-12-01 00:00:00")


def _sum(df, col):
    return df.agg(F.sum(col)).first()[0]


def test_group_counts_sum_to_cleaned_rows(spark, sf001, silver):
    total = silver.count()
    assert _sum(reports.status_distribution(silver), "count") == total
    assert _sum(reports.traffic_by_hour_and_type(silver), "total_requests") == total
    assert _sum(reports.endpoint_performance(silver), "total_requests") == total
    assert _sum(reports.geo_analysis(silver), "total_requests") == total
    assert _sum(reports.daily_trends(silver), "total_requests") == total
    assert _sum(reports.status_by_endpoint(silver), "total_requests") == total
    assert _sum(sessions.client_sessions(silver), "request_count") == total
    assert _sum(quality.observed_categories(silver).filter("column_name = 'is_bot'"), "row_count") == total
    basic = basic_rows(spark, sf001)
    assert _sum(reports.traffic_by_hour(basic), "total_requests") == basic.count()


def test_rates_are_percentages(silver):
    checks = [
        (reports.endpoint_performance(silver), ["slow_request_pct", "success_rate"]),
        (reports.geo_analysis(silver), ["bot_percentage"]),
        (reports.daily_by_type(silver), ["share_of_day_pct", "success_rate"]),
        (reports.performance_class_mix(silver), ["share_pct"]),
        (anomalies.endpoint_latency(silver), ["error_rate"]),
    ]
    for df, cols in checks:
        for c in cols:
            lo, hi = df.agg(F.min(c), F.max(c)).first()
            assert 0.0 <= lo and hi <= 100.0, c
    mix = reports.performance_class_mix(silver).groupBy("endpoint_type").agg(F.sum("share_pct").alias("s"))
    assert all(abs(r.s - 100.0) < 1e-9 for r in mix.collect())


@pytest.mark.parametrize("build", [
    lambda s: reports.endpoint_performance(s),
    lambda s: anomalies.anomalies_sigma(s),
    lambda s: sessions.client_sessions(s),
    lambda s: quality.dedup_logs(s.select(*s.columns[:10])),
    lambda s: reports.endpoint_rank_within_type(
        reports.endpoint_performance(s), lambda df: stored_table(df.sparkSession, "endpoint-ranks", df)),
])
def test_results_do_not_depend_on_partitioning(spark, silver, build):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = as_multiset(build(silver.repartition(1)).collect())
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = as_multiset(build(silver.repartition(7)).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == many
