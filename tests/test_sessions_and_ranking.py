"""Sessions and top-k checked against brute-force Python versions on built rows."""

import datetime as dt
import random

from logbeam.operators.ranking import slowest_requests
from logbeam.operators.reports import endpoint_rank_within_type, release_comparison
from logbeam.operators.sessions import client_sessions
from logbeam.schema import REQUEST_LOG_SCHEMA
from logbeam.operators.clean import clean_extended
from logbeam.sources.workspace import stored_table

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 11, 1, tzinfo=UTC)


def brute_sessions(rows, gap=dt.timedelta(minutes=30)):
    by_ip = {}
    for ip, t, ep in rows:
        by_ip.setdefault(ip, []).append((t, ep))
    out = set()
    for ip, items in by_ip.items():
        items.sort(key=lambda x: x[0])
        cur = [items[0]]
        for prev, nxt in zip(items, items[1:]):
            if nxt[0] - prev[0] > gap:
                out.add(_summ(ip, cur))
                cur = []
            cur.append(nxt)
        out.add(_summ(ip, cur))
    return out


def _summ(ip, items):
    start, end = items[0][0].replace(tzinfo=None), items[-1][0].replace(tzinfo=None)
    return (ip, start, end, len(items), len({e for _, e in items}), int((end - start).total_seconds()))


def _request_log(spark, rows):
    data = [(f"l{i}", ip, t, ep, 200, 10, "a", "ES", 1, t) for i, (ip, t, ep) in enumerate(rows)]
    return spark.createDataFrame(data, REQUEST_LOG_SCHEMA)


def test_sessions_match_brute_force(spark):
    rng = random.Random(5)
    rows = []
    # A busy client active across two days (many hour buckets), gaps around the 30-minute edge.
    t = T0
    for _ in range(400):
        t += dt.timedelta(seconds=rng.choice([0, 5, 60, 1799, 1800, 1801, 3600, 7300]))
        rows.append(("gateway", t, rng.choice(["/a", "/b", "/c"])))
    for ip in ["x", "y", "z"]:
        t = T0 + dt.timedelta(minutes=rng.randint(0, 600))
        for _ in range(rng.randint(1, 30)):
            t += dt.timedelta(minutes=rng.choice([1, 29, 30, 31, 90]))
            rows.append((ip, t, "/home"))
    rows.append(("x", rows[-1][1], "/dup"))  # equal time, same session
    got = client_sessions(clean_extended(_request_log(spark, rows))).collect()
    norm = {(r.ip_address, r.session_start, r.session_end, r.request_count, r.distinct_endpoints, r.duration_seconds)
            for r in got}
    assert norm == brute_sessions(rows)
    assert sum(r.request_count for r in got) == len(rows)


def test_exact_gap_stays_in_session(spark):
    rows = [("a", T0, "/x"), ("a", T0 + dt.timedelta(minutes=30), "/x"),
            ("a", T0 + dt.timedelta(minutes=60, microseconds=1), "/y")]
    got = sorted(tuple(r) for r in client_sessions(clean_extended(_request_log(spark, rows))).collect())
    assert [g[3] for g in got] == [2, 1]


def test_slowest_requests_keep_ties(spark):
    lat = [900, 800, 800, 700, 700, 600]
    data = [(f"l{i}", "ip", T0, "/e", 200, v, "a", "ES", 1, T0) for i, v in enumerate(lat)]
    data.append(("l9", "ip", T0, "/e", 200, None, "a", "ES", 1, T0))
    silver = clean_extended(spark.createDataFrame(data, REQUEST_LOG_SCHEMA))
    got = sorted((r.latency_rank, r.response_time_ms) for r in slowest_requests(silver).collect())
    assert got == [(1, 900), (2, 800), (2, 800)]
    got = sorted((r.latency_rank, r.response_time_ms) for r in slowest_requests(silver, k=4).collect())
    assert got == [(1, 900), (2, 800), (2, 800), (4, 700), (4, 700)]


def test_sessions_are_summed_up_before_rows_meet(spark):
    """A client with most of the rows sends one row per half hour and endpoint to the task that chains them."""
    from logbeam.operators.sessions import session_stretches

    rows = [("gateway", T0 + dt.timedelta(seconds=i % 3600), "/home") for i in range(5000)]
    assert session_stretches(clean_extended(_request_log(spark, rows))).count() == 2


def test_endpoints_with_equal_traffic_are_ranked_in_many_parts(spark):
    stored = []

    def store(table):
        stored.append(stored_table(spark, "ranks", table))
        return stored[-1]

    performance = spark.range(20_000).selectExpr(
        "'WEB' AS endpoint_type", "format_string('/p/%05d', id) AS endpoint", "IF(id < 10, 5L, 1L) AS total_requests")
    merge_small = "spark.sql.adaptive.coalescePartitions.enabled"  # a table this small would become one part
    spark.conf.set(merge_small, "false")
    try:
        got = endpoint_rank_within_type(performance, store).orderBy("endpoint").collect()
    finally:
        spark.conf.unset(merge_small)
    assert [r.type_rank for r in got] == [1] * 10 + [11] * 19_990
    traffic = 50 + 19_990
    done = [5 * (i + 1) if i < 10 else 50 + i - 9 for i in range(20_000)]
    assert all(abs(r.cumulative_pct - 100 * d / traffic) < 1e-9 for r, d in zip(got, done))
    assert stored[0].groupBy("_part").count().agg({"count": "max"}).first()[0] < 10_000


def test_release_comparison_keeps_new_and_vanished_endpoints(spark):
    release = T0 + dt.timedelta(days=15)
    rows = [("a", release - dt.timedelta(days=7), "/old"), ("a", release, "/new"),
            ("a", release + dt.timedelta(days=7), "/too-late")]
    got = {r.endpoint: (r.requests_before, r.requests_after, r.p95_before, r.p95_after, r.p95_ratio, r.error_rate_after)
           for r in release_comparison(clean_extended(_request_log(spark, rows))).collect()}
    assert got == {"/old": (1, 0, 10.0, None, None, None), "/new": (0, 1, None, 10.0, None, 0.0)}
