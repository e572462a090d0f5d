"""Transitions and funnels of visits, worked out by hand and by a plain loop.  All rows are made up for the tests."""

import random

import pytest

from logbeam.operators.clean import clean_extended
from logbeam.operators.visits import funnel, requests_once, transition_counts, transitions_from
from tests.rows import extended_logs


def silver(spark, visits):
    """Rows of (address, minute:second, endpoint) within one hour."""
    return clean_extended(extended_logs(spark, [
        (ip, f"2025-03-04 {at}", endpoint, 200, 1, "Lynx/2.9") for ip, at, endpoint in visits]))


def test_transitions_cross_stretches_and_stop_at_gaps(spark):
    rows = silver(spark, [
        ("a", "21:00:00", "/x"), ("a", "21:04:59", "/y"), ("a", "21:05:01", "/x"), ("a", "21:35:01", "/y"),
        ("a", "22:05:02", "/y"), ("b", "21:00:00", "/x"), ("b", "21:00:10", "/x")])
    got = {(r.from_endpoint, r.to_endpoint): r for r in transitions_from(transition_counts(requests_once(rows))).collect()}
    assert {pair: (r.transition_count, r.avg_seconds) for pair, r in got.items()} == {
        ("/x", "/y"): (2, (299 + 1800) / 2), ("/y", "/x"): (1, 2.0), ("/x", "/x"): (1, 10.0)}
    assert got["/x", "/y"].share_pct == pytest.approx(200 / 3)


def test_a_request_delivered_twice_counts_once(spark):
    rows = extended_logs(spark, [("a", "2025-03-04 21:00:00", "/x", 200, None, None)])
    again = rows.selectExpr("* except (received_at)", "received_at + interval 1 hour as received_at")
    assert transition_counts(requests_once(clean_extended(rows.union(again)))).count() == 0


def reached(times_and_stages):
    """The stage that a visit reaches: the earliest request of each stage that isn't before the last."""
    at, last = 0, -1
    for stage in (1, 2, 3):
        later = [t for t, s in times_and_stages if s == stage and t >= last]
        if not later:
            break
        at, last = stage, min(later)
    return at


def test_funnel_equals_a_plain_loop(spark):
    stages, draw = ("/one", "/two", "/three"), random.Random(5)
    visits = {f"10.1.0.{i}": [(draw.randrange(0, 1500, 100), draw.randrange(5)) for _ in range(draw.randrange(1, 9))]
              for i in range(300)}
    rows = [(ip, f"21:{t // 60:02}:{t % 60:02}", (stages + ("/other",))[s - 1]) for ip, hits in visits.items() for t, s in hits]
    expected = [reached([(t, s) for t, s in hits if 1 <= s <= 3]) for hits in visits.values()]
    got = funnel(silver(spark, rows), stages).orderBy("stage").collect()
    assert [r.sessions for r in got] == [sum(e >= k for e in expected) for k in (1, 2, 3)]
    assert [r.distinct_clients for r in got] == [r.sessions for r in got]
    assert got[0].pct_of_previous is None and got[2].pct_of_previous == 100 * got[2].sessions / got[1].sessions


def test_funnel_of_an_empty_log(spark):
    got = funnel(silver(spark, [("a", "21:00:00", "/x")]).limit(0)).orderBy("stage").collect()
    assert [(r.stage, r.sessions, r.distinct_clients, r.pct_of_previous) for r in got] == [
        (1, 0, 0, None), (2, 0, 0, None), (3, 0, 0, None)]
