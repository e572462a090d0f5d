"""Requests in progress at the same time, worked out by hand.  All rows are made up for the tests."""

from logbeam.operators.clean import clean_extended
from logbeam.operators.load import concurrent_requests
from tests.rows import extended_logs, ts


def test_requests_cross_minutes_and_hours(spark):
    logs = extended_logs(spark, [(ip, f"2025-03-04 {at}", "/x", 200, latency, None) for ip, at, latency in [
        ("a", "21:00:10", 60_000), ("b", "21:01:10", 1000),  # a has just ended
        ("c", "21:30:59", 2000), ("d", "21:31:00", 2000), ("e", "21:59:59", 2 * 3_600_000), ("f", "22:10:00", None), ("g", "22:10:00", 0)]])
    again = logs.selectExpr("* except (received_at)", "received_at + interval 1 hour as received_at")
    broken = logs.selectExpr("* except (received_at, log_id)", "received_at - interval 1 hour as received_at", "'x' as log_id")
    rows = clean_extended(logs.unionByName(again).unionByName(broken))
    got = [(r.hour_start.timestamp(), r.peak_requests, r.peak_at.timestamp(), r.started_requests, round(r.avg_requests * 3600, 6))
           for r in concurrent_requests(rows).orderBy("hour_start").collect()]
    at = lambda text: ts(f"2025-03-04 {text}").timestamp()
    assert got == [(at("21:00:00"), 2, at("21:31:00"), 5, 66.0), (at("22:00:00"), 1, at("22:00:00"), 0, 3600.0),
                   (at("23:00:00"), 1, at("23:00:00"), 0, 3599.0)]
    assert concurrent_requests(rows.limit(0)).count() == 0
