"""Approximate measures stay within their stated error of the exact values."""

import math

import pytest

from logbeam.operators import anomalies
from logbeam.plans.queries import silver_rows


@pytest.fixture(scope="module")
def silver(spark, sf001):
    return silver_rows(spark, sf001, as_of="2026-12-01 00:00:00")


def _rank_ok(values, v, q_lo, q_hi):
    m = len(values)
    below = sum(1 for x in values if x < v)
    at_most = sum(1 for x in values if x <= v)
    return below <= math.ceil(q_hi * m) and at_most >= math.floor(q_lo * m)


def test_endpoint_p95_rank_error(silver):
    got = anomalies.endpoint_latency_approx(silver).collect()
    groups = {}
    for r in silver.select("endpoint", "endpoint_type", "response_time_ms").collect():
        if r.response_time_ms is not None:
            groups.setdefault((r.endpoint, r.endpoint_type), []).append(r.response_time_ms)
    exact = {(r.endpoint, r.endpoint_type): r for r in anomalies.endpoint_latency(silver).collect()}
    for r in got:
        key = (r.endpoint, r.endpoint_type)
        assert (r.request_count, r.avg_response_time, r.error_rate) == (
            exact[key].request_count, exact[key].avg_response_time, exact[key].error_rate)
        vals = groups.get(key, [])
        if not vals:
            assert r.p95_response_time is None
        else:
            assert r.p95_response_time in vals
            assert _rank_ok(vals, r.p95_response_time, 0.94, 0.96)
