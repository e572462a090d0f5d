"""Boundary rows for every classification and threshold, under both profiles."""

import datetime as dt

from pyspark.sql import functions as F

from logbeam.functions import classify
from logbeam.operators import anomalies, reports
from logbeam.operators.clean import clean_basic, clean_extended, quarantine_invalid
from logbeam.profiles import BASIC, EXTENDED
from logbeam.schema import REQUEST_LOG_SCHEMA
from tests.rows import basic_logs, extended_logs, sort_rows


def _row(ip="10.0.0.1", t="2024-12-01 10:00:00", ep="/home", sc=200, rt=100, ua="Mozilla/5.0", country="ES"):
    return (ip, t, ep, sc, rt, ua, country, 100)


def test_text_times_that_must_be_dropped(spark):
    bad = [None, "junk", "2024-02-30 10:00:00", "2024-1-1 1:0:0", "2024-12-01T10:00:00", "2024-12-01 10:00:00.5",
           " 2024-12-01 10:00:00", "2024-12-01 10:00:00 ", "2024-12-01 10:00:60", "2024-12-01 24:00:00",
           "01/Nov/2026:05:19:51 +0000", "1793610301", ""]
    good = ["2024-12-01 10:00:00", "2024-02-29 23:59:59"]
    df = basic_logs(spark, [("1.1.1.1", t, "/x", 200, 1, "a") for t in bad + good])
    got = clean_basic(df).select("timestamp", "timestamp_parsed", "hour_of_day").collect()
    assert sorted(r.timestamp for r in got) == sorted(good)
    parsed = {r.timestamp: r.timestamp_parsed.replace(tzinfo=None) for r in got}
    assert parsed["2024-02-29 23:59:59"] == dt.datetime(2024, 2, 29, 23, 59, 59)


def test_status_ladder(spark):
    codes = [None, 0, -1, 103, 199, 299, 300, 399, 400, 499, 500, 600, 999]
    df = spark.createDataFrame([(c,) for c in codes], "status_code int")
    got = df.select("status_code", classify.status_category(F.col("status_code"), BASIC).alias("b"),
                    classify.status_category(F.col("status_code"), EXTENDED).alias("e")).collect()
    expect = {None: "server_error", 0: "success", -1: "success", 103: "success", 199: "success", 299: "success",
              300: "redirect", 399: "redirect", 400: "client_error", 499: "client_error", 500: "server_error",
              600: "server_error", 999: "server_error"}
    for r in got:
        assert r.b == expect[r.status_code]
        assert r.e == expect[r.status_code].upper()


def test_endpoint_types_differ_by_profile(spark):
    eps = [None, "", "/api", "/api/", "/v2/api/x", "/admin", "/administrator", "/admin/config", "/API/x", "/home"]
    df = spark.createDataFrame([(e,) for e in eps], "endpoint string")
    got = {r.endpoint: (r.b, r.e) for r in df.select(
        "endpoint", classify.endpoint_type(F.col("endpoint"), BASIC).alias("b"),
        classify.endpoint_type(F.col("endpoint"), EXTENDED).alias("e")).collect()}
    assert got == {
        None: ("WEB", "WEB"), "": ("WEB", "WEB"), "/api": ("WEB", "WEB"), "/api/": ("API", "API"),
        "/v2/api/x": ("API", "WEB"), "/admin": ("WEB", "ADMIN"), "/administrator": ("WEB", "ADMIN"),
        "/admin/config": ("WEB", "ADMIN"), "/API/x": ("WEB", "WEB"), "/home": ("WEB", "WEB"),
    }


def test_bot_rule_is_case_sensitive(spark):
    df = spark.createDataFrame([(a,) for a in [None, "Bot/1.0", "Googlebot/2.1", "BOT/2.0", "searchbot/1.1", "x Bot y"]],
                               "user_agent string")
    got = {r.user_agent: r.b for r in df.select("user_agent", classify.is_bot(F.col("user_agent"), BASIC).alias("b")).collect()}
    assert got == {None: False, "Bot/1.0": True, "Googlebot/2.1": False, "BOT/2.0": False, "searchbot/1.1": False,
                   "x Bot y": True}


def test_latency_classes_against_slow_share(spark):
    lat = [None, 499, 500, 1999, 2000, 2001]
    rows = [_row(rt=v)[:6] for v in lat]
    basic = clean_basic(basic_logs(spark, rows))
    perf = reports.performance_by_type(basic).first()
    assert perf.slow_request_percentage * 6 / 100 == 1  # only 2001 is slower than 2000
    silver = clean_extended(extended_logs(spark, rows))
    classes = {r.response_time_ms: r.performance_class for r in silver.collect()}
    assert classes == {None: "SLOW", 499: "FAST", 500: "NORMAL", 1999: "NORMAL", 2000: "SLOW", 2001: "SLOW"}


def test_strict_request_thresholds_and_tie_breaks(spark):
    rows = [_row(ip="a")[:6]] * 50 + [_row(ip="b")[:6]] * 51
    heavy = reports.heavy_ips(clean_basic(basic_logs(spark, rows)))
    assert [r.ip_address for r in heavy.collect()] == ["b"]
    rows = [_row(ip="c")[:6]] * 100 + [_row(ip="d")[:6]] * 101
    silver = clean_extended(extended_logs(spark, rows))
    assert [r.ip_address for r in reports.top_ips(silver).collect()] == ["d"]
    # Eleven clients with 101 requests: the tenth place goes to the smaller address.
    rows = [_row(ip=f"ip{i:02d}")[:6] for i in range(11) for _ in range(101)]
    top = reports.top_ips(clean_extended(extended_logs(spark, rows)))
    assert [r.ip_address for r in top.collect()] == [f"ip{i:02d}" for i in range(10)]


def test_error_share_boundaries(spark):
    # 20 requests with exactly one server error (5%) and 10 with one (10%).
    rows = [_row(ep="/five", sc=500)[:6]] + [_row(ep="/five")[:6]] * 19
    rows += [_row(ep="/ten", sc=500)[:6]] + [_row(ep="/ten")[:6]] * 9
    silver = clean_extended(extended_logs(spark, rows))
    assert [(r.endpoint, r.anomaly_type) for r in anomalies.anomalies_sigma(silver).collect()] == [("/ten", "HIGH_ERROR")]
    basic = clean_basic(basic_logs(spark, rows))
    assert anomalies.anomalies_ratio(basic).count() == 0


def test_sigma_rule_needs_six_endpoints(spark):
    def table(n_equal):
        rows = [_row(ep=f"/e{i}", rt=100)[:6] for i in range(n_equal)]
        return clean_extended(extended_logs(spark, rows + [_row(ep="/slow", rt=10000)[:6]]))

    assert anomalies.anomalies_sigma(table(4)).count() == 0
    got = anomalies.anomalies_sigma(table(5)).collect()
    assert [(r.endpoint, r.anomaly_type) for r in got] == [("/slow", "SLOW")]


def test_slow_wins_over_high_error(spark):
    rows = [_row(ep=f"/e{i}", rt=100)[:6] for i in range(5)] + [_row(ep="/slow", rt=10000, sc=500)[:6]]
    got = anomalies.anomalies_sigma(clean_extended(extended_logs(spark, rows))).collect()
    assert [(r.endpoint, r.anomaly_type, r.error_rate) for r in got] == [("/slow", "SLOW", 100.0)]


def test_single_endpoint_only_error_rule(spark):
    rows = [_row(ep="/only", sc=500)[:6]] + [_row(ep="/only")[:6]]
    silver = clean_extended(extended_logs(spark, rows))
    assert anomalies.latency_baseline(anomalies.endpoint_latency(silver)).first().global_std_response is None
    assert [r.anomaly_type for r in anomalies.anomalies_sigma(silver).collect()] == ["HIGH_ERROR"]


def test_rounding_of_error_rate_is_exact_half_up(spark):
    # 1 error in 8 requests = 12.5% exactly; 1 in 6 = 16.666..%; 1 in 16 = 6.25%.
    rows = [_row(ep="/a", sc=500)[:6]] + [_row(ep="/a")[:6]] * 7
    rows += [_row(ep="/b", sc=500)[:6]] + [_row(ep="/b")[:6]] * 5
    rows += [_row(ep="/c", sc=500)[:6]] + [_row(ep="/c")[:6]] * 15
    got = {r.endpoint: r.error_rate for r in anomalies.anomalies_sigma(clean_extended(extended_logs(spark, rows))).collect()}
    assert got == {"/a": 12.5, "/b": 16.67, "/c": 6.25}


def test_empty_and_all_null_latency(spark):
    empty = spark.createDataFrame([], REQUEST_LOG_SCHEMA)
    silver = clean_extended(empty)
    k = reports.kpis(silver).first()
    assert (k.total_requests, k.avg_response_time, k.overall_success_rate, k.bot_traffic_pct) == (0, None, None, None)
    assert anomalies.anomalies_sigma(silver).count() == 0
    basic = clean_basic(basic_logs(spark, []))
    assert tuple(anomalies.global_baseline(basic).first()) == (None, None)
    assert anomalies.anomalies_ratio(basic).count() == 0
    rows = [_row(ep="/x", rt=None, sc=500)[:6], _row(ep="/y", rt=None)[:6]]
    got = anomalies.anomalies_ratio(clean_basic(basic_logs(spark, rows))).collect()
    assert [(r.endpoint, r.avg_response_time, r.error_rate) for r in got] == [("/x", None, 100.0)]


def test_incomplete_rows_go_to_quarantine(spark):
    rows = [_row()[:6], _row(t=None)[:6], _row(ip=None)[:6], _row(ep=None)[:6], _row(ip=None, ep=None)[:6],
            _row(ep="")[:6], _row(ip="-")[:6]]
    raw = extended_logs(spark, rows)
    silver = clean_extended(raw)
    q = quarantine_invalid(raw)
    assert silver.count() + q.count() == raw.count()
    assert sorted(r.reason for r in q.collect()) == [
        "missing_endpoint", "missing_ip_address", "missing_ip_address", "missing_timestamp"]


def test_time_features_ignore_session_time_zone(spark):
    rows = [_row(t="2026-11-01 05:30:00")[:6], _row(t="2026-11-01 23:30:00")[:6]]
    raw = extended_logs(spark, rows)
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        got = sort_rows(clean_extended(raw).select("hour_of_day", "day_of_week", "date"), "hour_of_day")
        basic = clean_basic(basic_logs(spark, rows)).select("hour_of_day", "day_of_week").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == [(5, 1, dt.date(2026, 11, 1)), (23, 1, dt.date(2026, 11, 1))]
    assert sorted(tuple(r) for r in basic) == [(5, 1), (23, 1)]


def test_error_bursts_split_on_a_healthy_hour(spark):
    rows = []
    for hour, errors in ((1, 2), (2, 1), (3, 0), (4, 3)):
        t = f"2026-11-01 {hour:02d}:10:00"
        rows += [_row(ep="/pay", t=t, sc=500)[:6]] * errors + [_row(ep="/pay", t=t)[:6]] * (10 - errors)
    got = anomalies.error_burst_windows(clean_extended(extended_logs(spark, rows))).collect()
    spans = sorted((r.burst_start.hour, r.burst_end.hour, r.failing_hours, r.server_errors) for r in got)
    assert spans == [(1, 3, 2, 3), (4, 5, 1, 3)]
