"""Private exports, one log of several collectors, forecasts.  All rows and secrets are made up for the tests."""

import datetime as dt
import hashlib
import hmac

from pyspark.sql import functions as F

from logbeam.operators.clean import clean_extended
from logbeam.operators.privacy import shareable_rows
from logbeam.plans import jobs
from logbeam.sources.tables import read_request_log
from logbeam.sources.workspace import job_root
from tests.rows import basic_logs, extended_logs, ts

SECRET = b"made-up secret"


def test_tokens_are_keyed_and_plans_hide_the_key(spark):
    rows = [(ip, "2025-03-04 21:00:00", "/s?q=jane", 200, 1, None) for ip in ("10.1.0.7", "-", "2001:DB8::1", "2001:db8::1")]
    shared = shareable_rows(clean_extended(extended_logs(spark, rows)), SECRET)
    got = shared.collect()
    assert {r.client_token for r in got} == {hmac.new(SECRET, ip.encode(), hashlib.sha256).hexdigest() for ip, *_ in rows}
    assert {r.endpoint for r in got} == {"/s"}
    plan = shared._jdf.queryExecution().toString().lower()
    for mask in (0, 0x36, 0x5C):
        masked = bytes(byte ^ mask for byte in SECRET)
        assert masked.hex() not in plan and masked.decode("latin1").lower() not in plan


def test_export_is_stored_as_returned(spark, sf0001):
    first, again = (sorted(map(tuple, jobs.privacy_export_job(spark, sf0001, SECRET).select("client_token", "timestamp").collect()))
                    for _ in range(2))
    assert first == again
    drawn = jobs.privacy_export_job(spark, sf0001)
    assert not {token for token, _ in first} & {r.client_token for r in drawn.select("client_token").distinct().collect()}
    assert drawn.count() == len(first) == clean_extended(read_request_log(spark, sf0001)).count()


def test_every_row_of_every_collector_is_stored_or_set_aside(spark, tmp_path):
    log = extended_logs(spark, [("10.1.0.7", "2025-03-04 21:00:00", "/v2/api/export", 200, 1, None, ""),
                                ("10.1.0.7", None, "/home", 200, 1, None)])
    text = basic_logs(spark, [("10.1.0.8", "2025-03-04 21:00:00", "/v2/api/export", 200, 1, "TestBot/3.1"),
                              ("10.1.0.8", "yesterday", "/home", 200, 1, None), (None, "2025-03-04 21:00:00", "/", 1, 1, "")])
    good = '{"log_id": "j1", "ip_address": "10.1.0.9", "timestamp": "2025-03-04T21:00:00Z", "endpoint": "/home", "country": "es"}'
    lines = spark.createDataFrame(
        [("f", i, 2025, 3, body) for i, body in enumerate([good, good, '{"log_id": "j2"}', "{", ""])],
        "file_path string, line_no int, year int, month int, body string")
    for _ in range(2):
        stored = jobs.run_unify_collectors(spark, log, text, lines, str(tmp_path)).collect()
    assert sorted((r.collector, r.log_id, r.endpoint_type, r.country, r.is_bot) for r in stored if r.collector != "text") == [
        ("json", "j1", "WEB", "es", False), ("json", "j1", "WEB", "es", False), ("log", "log_0", "WEB", None, False)]
    assert [(r.log_id, r.endpoint_type, r.is_bot) for r in stored if r.collector == "text"] == [(None, "WEB", True)]
    aside = spark.read.parquet(f"{tmp_path}/quarantine").collect()
    assert sorted((r.collector, r.reason, r.delivered or "") for r in aside) == [
        ("json", "blank", ""), ("json", "malformed", "{"), ("json", "missing_timestamp", '{"log_id": "j2"}'),
        ("log", "missing_timestamp", ""), ("text", "missing_ip_address", "2025-03-04 21:00:00"),
        ("text", "missing_timestamp", "yesterday")]


def test_forecast_follows_the_week_and_ignores_the_future(spark, tmp_path):
    """Two requests an hour, and six on Saturdays, over the two weeks before the cut-off."""
    cutoff = ts("2025-03-03 00:00:00")
    hours = spark.range(-14 * 24, 24).select((F.col("id") * 3600 + int(cutoff.timestamp())).cast("timestamp").alias("timestamp"))
    rows = hours.withColumn("n", F.when(F.dayofweek("timestamp") == 7, 6).otherwise(2)).select(
        "timestamp", F.explode(F.sequence(F.lit(1), "n")))
    run = lambda log, name: jobs.run_traffic_forecast(
        spark, log, str(tmp_path / name), cutoff, dt.timedelta(days=8)).orderBy("hour_start").collect()
    got = run(rows, "all")
    assert len(got) == 192 and [r.actual_requests for r in got] == [2] * 24 + [0] * 168
    assert all(abs(r.predicted_requests - (6 if r.hour_start.weekday() == 5 else 2)) < 1e-9 for r in got)
    known = run(rows.filter(F.col("timestamp") < F.lit(cutoff)), "past")
    assert [r.predicted_requests for r in known] == [r.predicted_requests for r in got]
    nothing = run(rows.limit(0), "none")
    assert {(r.actual_requests, r.predicted_requests) for r in nothing} == {(0, 0.0)}


def test_forecast_beats_last_week(spark, sf001):
    assert jobs.traffic_forecast(spark, sf001).count() == 168
    errors = spark.read.parquet(f"{job_root(spark, 'traffic_forecast', sf001)}/errors").first()
    assert errors.forecast_error <= 0.9 * errors.plain_error, errors
