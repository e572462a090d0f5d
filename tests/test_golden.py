"""The six-row fixture with results derived by hand, for both profiles."""

import datetime as dt

import pytest

from logbeam.operators import anomalies, reports
from logbeam.operators.clean import clean_basic, clean_extended
from tests.rows import six_basic, six_extended, sort_rows


@pytest.fixture(scope="module")
def basic(spark):
    return clean_basic(six_basic(spark))


@pytest.fixture(scope="module")
def silver(spark):
    return clean_extended(six_extended(spark), as_of="2025-01-01 00:00:00")


def test_time_features(basic, silver):
    assert {(r.hour_of_day, r.day_of_week) for r in basic.collect()} == {(21, 3)}
    assert {(r.hour_of_day, r.day_of_week, r.date) for r in silver.collect()} == {(21, 3, dt.date(2025, 3, 4))}


def test_one_bot(basic):
    assert basic.filter("is_bot").count() == 1


def test_traffic_by_hour(basic):
    assert [tuple(r) for r in reports.traffic_by_hour(basic).collect()] == [(21, 6, 500.0, 1)]


def test_endpoint_stats_busiest_first(basic):
    rows = [(r.endpoint, r.total_requests, r.success_rate) for r in reports.endpoint_stats(basic).collect()]
    assert [n for _, n, _ in rows] == [2, 2, 1, 1]
    assert {(e, s) for e, _, s in rows} == {("/catalogue", 50.0), ("/api/stock", 50.0), ("/admin/users", 0.0), ("/basket", 100.0)}


def test_heavy_ips(basic):
    assert reports.heavy_ips(basic).count() == 0
    assert [tuple(r) for r in reports.heavy_ips(basic, threshold=0).collect()] == [
        ("10.1.0.7", 3, 0),
        ("10.1.0.8", 2, 0),
        ("10.1.0.9", 1, 1),
    ]


def test_performance_by_type(basic):
    assert sort_rows(reports.performance_by_type(basic), "endpoint_type") == [("API", 2, 1240.0, 50.0), ("WEB", 4, 130.0, 0.0)]


def test_global_baseline_and_ratio_anomalies(basic):
    assert tuple(anomalies.global_baseline(basic).first()) == (500.0, pytest.approx(1 / 6))
    assert [tuple(r) for r in anomalies.anomalies_ratio(basic).collect()] == [("/api/stock", 2, 1240.0, 50.0)]


def test_extended_reports(silver):
    assert dict((r[0], r[1]) for r in reports.status_distribution(silver).collect()) == {
        "SUCCESS": 3,
        "REDIRECT": 1,
        "CLIENT_ERROR": 1,
        "SERVER_ERROR": 1,
    }
    k = reports.kpis(silver).first()
    assert (k.total_requests, k.avg_response_time, k.overall_success_rate) == (6, 500.0, 50.0)
    assert k.bot_traffic_pct == pytest.approx(100 / 6)
    assert reports.top_ips(silver).count() == 0
    assert [tuple(r) for r in reports.daily_trends(silver).collect()] == [(dt.date(2025, 3, 4), 6, 500.0, 50.0)]


def test_latency_baseline_and_sigma_anomalies(silver):
    b = anomalies.latency_baseline(anomalies.endpoint_latency(silver)).first()
    assert b.global_avg_response == 417.5
    assert b.global_std_response == pytest.approx(559.78, abs=0.01)
    rows = [tuple(r) for r in anomalies.anomalies_sigma(silver).collect()]
    assert rows == [("/api/stock", "API", 2, 1240.0, 2284.0, 50.0, "HIGH_ERROR")]


def test_sql_over_the_cleaned_view(silver):
    from logbeam.plans.sql_views import sql_over_logs

    got = sql_over_logs(silver, "SELECT endpoint_type, count(*) AS n FROM web_logs GROUP BY endpoint_type").collect()
    assert {r.endpoint_type: r.n for r in got} == {"WEB": 3, "API": 2, "ADMIN": 1}


def test_gold_tables_from_one_pass_equal_the_reports(spark, sf001):
    from logbeam.operators import gold
    from logbeam.plans.queries import silver_rows
    from tests.compare import as_multiset

    silver = silver_rows(spark, sf001, as_of="2026-12-01 00:00:00")
    tables = gold.gold_reports(gold.gold_aggregate(silver))
    expect = {
        "traffic_by_hour": reports.traffic_by_hour_and_type(silver),
        "endpoint_performance": reports.endpoint_performance(silver),
        "geo_analysis": reports.geo_analysis(silver),
        "anomalies": anomalies.anomalies_sigma(silver),
    }
    for name, df in expect.items():
        assert tables[name].columns == df.columns
        assert as_multiset(tables[name].collect()) == as_multiset(df.collect()), name
