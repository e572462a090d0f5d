"""Physical plans: built-in expressions only, pruning and pushdown reach the scan,
one-row baselines are broadcast, top-k per group is limited before the shuffle."""

import pytest

from logbeam.operators import anomalies, sessions
from logbeam.plans import queries as Q

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", [
    "traffic_by_hour", "endpoint_stats", "anomalies_ratio", "endpoint_performance", "anomalies_sigma",
    "client_sessions", "slowest_requests", "dedup_logs", "ip_country_conflicts", "hourly_series",
])
def test_no_python_in_report_plans(spark, sf0001, name):
    text = plan(getattr(Q, name)(spark, sf0001))
    assert not any(node in text for node in PYTHON_NODES)


def test_scan_reads_only_needed_columns(spark, sf0001):
    df = Q.daily_trends(spark, sf0001)
    text = df._jdf.queryExecution().executedPlan().toString()
    read = text[text.index("ReadSchema"):].split("\n")[0]
    for col in ("bytes_sent", "user_agent", "country", "received_at", "log_id"):
        assert col not in read
    assert "IsNotNull(timestamp)" in text and "IsNotNull(endpoint)" in text


def test_one_row_baseline_is_a_scalar_subquery(spark, sf0001):
    text = plan(Q.anomalies_sigma(spark, sf0001))
    assert "Subquery" in text
    assert "NestedLoopJoin" not in text and "CartesianProduct" not in text


def test_top_k_per_group_limited_before_shuffle(spark, sf0001):
    text = Q.slowest_requests(spark, sf0001)._jdf.queryExecution().sparkPlan().toString()
    assert "WindowGroupLimit" in text


def test_building_queries_runs_no_job(spark, sf0001):
    # Tables read with a declared schema: building the plan touches no data.
    tracker = spark.sparkContext.statusTracker()
    before = len(tracker.getJobIdsForGroup(None))
    for name in ("traffic_by_hour_and_type", "endpoint_latency", "hourly_series", "kpis"):
        getattr(Q, name)(spark, sf0001)
    silver = Q.silver_rows(spark, sf0001)
    sessions.client_sessions(silver)
    anomalies.anomalies_sigma(silver)
    anomalies.daily_endpoint_anomalies(silver)
    anomalies.traffic_spikes(silver)
    assert len(tracker.getJobIdsForGroup(None)) == before


def test_stored_intermediate_means_one_scan(spark, sf0001):
    text = plan(Q.anomalies_sigma(spark, sf0001))
    assert "request_log.parquet" not in text
