"""JSON landing lines: typed extraction, quarantine reasons, key drift, file reading."""

import datetime as dt

from logbeam.sources import json_landing
from logbeam.schema import JSON_LINES_SCHEMA

UTC = dt.timezone.utc

# Made-up landed lines covering each rule.
LINES = [
    '{"log_id": "a1", "ip_address": "10.0.0.1", "timestamp": "2026-11-02T07:47:38Z", "endpoint": "/caf\\u00e9", '
    '"status_code": 200, "response_time_ms": 12, "user_agent": "x", "country": "ES", "bytes_sent": 5}',
    '{"log_id": "a2", "timestamp": 1793610301, "status_code": "200", "response_time_ms": "n/a", '
    '"bytes_sent": 3000000000, "country": 7, "Endpoint": "/upper", "referrer": "r"}',
    '{"log_id": "a3", "timestamp": "2026-11-02 07:47:38", "endpoint": null, "status_code": 200.0, "country": ""}',
    '{"log_id": "a4", "timestamp": "2026-11-02T07:47:38.5Z", "ip_address": " 10.0.0.9 "}',
    '{"log_id": "", "endpoint": "/x"}',
    '{"log_id": 5}',
    '{"endpoint": "/x"}',
    '[{"log_id": "z"}]',
    '"just text"',
    '{"log_id": "cut", "endpoint": "/x',
    "",
    "   \t",
]


def _lines(spark):
    rows = [("landing/weblogs/year=2026/month=11/f.json", i + 1, 2026, 11, b) for i, b in enumerate(LINES)]
    return spark.createDataFrame(rows, JSON_LINES_SCHEMA)


def test_typed_rows(spark):
    got = {r.log_id: r for r in json_landing.ingest_json_lines(_lines(spark)).collect()}
    assert set(got) == {"a1", "a2", "a3", "a4"}
    a1 = got["a1"]
    assert a1.endpoint == "/café" and a1.status_code == 200 and a1.bytes_sent == 5
    assert a1.timestamp.astimezone(UTC) == dt.datetime(2026, 11, 2, 7, 47, 38, tzinfo=UTC)
    a2 = got["a2"]
    assert (a2.status_code, a2.response_time_ms, a2.bytes_sent, a2.country, a2.endpoint) == (None, None, None, None, None)
    assert a2.timestamp.astimezone(UTC) == dt.datetime.fromtimestamp(1793610301, UTC)
    a3 = got["a3"]
    assert a3.timestamp is not None and a3.status_code is None and a3.country == "" and a3.endpoint is None
    a4 = got["a4"]
    assert a4.timestamp is None and a4.ip_address == " 10.0.0.9 "
    assert (a1.year, a1.month) == (2026, 11)


def test_quarantine_reasons_and_law(spark):
    lines = _lines(spark)
    q = {r.line_no: r.reason for r in json_landing.quarantine_json_lines(lines).collect()}
    assert q == {5: "missing_log_id", 6: "missing_log_id", 7: "missing_log_id", 8: "malformed", 9: "malformed",
                 10: "malformed", 11: "blank", 12: "blank"}
    assert len(q) + json_landing.ingest_json_lines(lines).count() == len(LINES)


def test_schema_drift(spark):
    got = {r.key_name: (r.line_count, r.missing_count, r.is_expected)
           for r in json_landing.json_schema_drift(_lines(spark)).collect()}
    parsable = 7
    assert got["Endpoint"] == (1, parsable - 1, False)
    assert got["referrer"] == (1, parsable - 1, False)
    assert got["endpoint"] == (4, parsable - 4, True)
    assert got["user_agent"] == (1, parsable - 1, True)
    assert set(json_landing.EXPECTED_KEYS) <= set(got)


def test_reading_landed_files(spark, tmp_path):
    folder = tmp_path / "landing" / "weblogs" / "year=2026" / "month=11"
    folder.mkdir(parents=True)
    (folder / "collector-000-0001.json").write_text("\n".join(LINES[:3]) + "\n", encoding="utf-8")
    (folder / "collector-000-0002.json").write_text(LINES[3], encoding="utf-8")
    got = json_landing.read_landing_lines(spark, str(tmp_path / "landing" / "weblogs"), relative_to=str(tmp_path))
    rows = sorted((r.file_path, r.line_no, r.year, r.month, r.body) for r in got.collect())
    assert rows == [
        ("landing/weblogs/year=2026/month=11/collector-000-0001.json", 1, 2026, 11, LINES[0]),
        ("landing/weblogs/year=2026/month=11/collector-000-0001.json", 2, 2026, 11, LINES[1]),
        ("landing/weblogs/year=2026/month=11/collector-000-0001.json", 3, 2026, 11, LINES[2]),
        ("landing/weblogs/year=2026/month=11/collector-000-0002.json", 1, 2026, 11, LINES[3]),
    ]


def test_plain_json_reader_over_folders(spark, tmp_path):
    folder = tmp_path / "weblogs" / "year=2026" / "month=11"
    folder.mkdir(parents=True)
    (folder / "part-1.json").write_text(LINES[0] + "\n" + LINES[2] + "\n", encoding="utf-8")
    got = json_landing.read_json_logs(spark, str(tmp_path / "weblogs")).collect()
    assert sorted(r.log_id for r in got) == ["a1", "a3"]
    assert {(r.year, r.month) for r in got} == {(2026, 11)}
