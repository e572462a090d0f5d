"""Stored layers round trip; quality checks count what they should."""

import os

from pyspark.sql import functions as F

from logbeam.operators import quality
from logbeam.operators.clean import clean_extended
from logbeam.schema import REQUEST_LOG_SCHEMA, SILVER_SCHEMA
from logbeam.sources import layers
from logbeam.plans import jobs
from tests.rows import extended_logs


def test_bronze_and_silver_round_trip(spark, tmp_path):
    rows = [("10.0.0.1", "2024-12-01 10:00:00", "/home", 200, 10, "a", "ES", 5),
            ("10.0.0.2", "2024-12-02 10:00:00", "/api/x", 500, 10, "a", "", 5),
            ("10.0.0.3", "2024-12-02 11:00:00", "/api/x", None, None, None, None, None)]
    raw = extended_logs(spark, rows)
    paths = {"bronze": str(tmp_path / "bronze"), "silver": str(tmp_path / "silver")}
    jobs.build_silver(spark, raw, paths, as_of="2025-01-01 00:00:00")
    bronze = layers.read_bronze(spark, paths["bronze"])
    assert bronze.schema.names == REQUEST_LOG_SCHEMA.names
    assert bronze.count() == 3
    silver = layers.read_silver(spark, paths["silver"])
    assert silver.schema.names == SILVER_SCHEMA.names
    assert [f.dataType for f in silver.schema.fields] == [f.dataType for f in SILVER_SCHEMA.fields]
    # An empty-string partition value reads back as NULL.
    assert sorted((r.country or "<null>") for r in silver.collect()) == ["<null>", "<null>", "ES"]
    assert os.path.isdir(paths["silver"] + "/date=2024-12-02")
    # A second run replaces rather than appends.
    jobs.build_silver(spark, raw, paths)
    assert layers.read_silver(spark, paths["silver"]).count() == 3


def test_empty_layer_reads_with_schema(spark, tmp_path):
    empty = clean_extended(spark.createDataFrame([], REQUEST_LOG_SCHEMA))
    layers.write_silver(empty, str(tmp_path / "silver"))
    back = layers.read_silver(spark, str(tmp_path / "silver"))
    assert back.count() == 0 and back.schema.names == SILVER_SCHEMA.names


def test_silver_slice_reads_only_matching_partitions(spark, sf0001):
    df = jobs.silver_slice_query(spark, sf0001)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(date" in text and "country" in text.split("PartitionFilters")[1].split("]")[0]
    assert df.schema.names == SILVER_SCHEMA.names
    rows = df.select("date", "country").distinct().collect()
    assert all(r.country in ("ES", "US") and 10 <= r.date.day <= 16 for r in rows)


def test_check_schema_reports_missing_reordered_and_wrong_types(spark):
    df = spark.createDataFrame([], "ip_address string, log_id string, timestamp string, Endpoint string, "
                                   "status_code int, response_time_ms int, user_agent string, country string, "
                                   "bytes_sent bigint, extra int")
    got = {r.column_name: r for r in quality.check_schema(df).collect()}
    assert got["endpoint"].present is False and got["endpoint"].actual_type is None
    assert got["timestamp"].type_ok is False and got["timestamp"].actual_type == "string"
    assert got["bytes_sent"].type_ok is False
    assert got["log_id"].order_ok is False and got["ip_address"].order_ok is False
    assert got["status_code"].order_ok is True and got["status_code"].position == 5


def test_null_counts_add_up(spark, sf0001):
    from logbeam.sources.tables import read_request_log

    raw = read_request_log(spark, sf0001)
    total = raw.count()
    rows = quality.check_nulls(raw).collect()
    assert len(rows) == 10
    assert all(r.null_count + r.non_null_count == total for r in rows)
    assert {r.column_name: r.null_count for r in rows}["log_id"] == 0


def test_dedup_keeps_first_arrival(spark):
    import datetime as dt

    t = dt.datetime(2026, 11, 1, tzinfo=dt.timezone.utc)
    rows = [("a", "x", t, "/1", 200, 1, "u", "ES", 1, t + dt.timedelta(hours=2)),
            ("a", "x", t, "/1", 200, 1, "u", "ES", 1, t + dt.timedelta(hours=1)),
            ("a", "x", t, "/1", 200, 1, "u", "ES", 1, t + dt.timedelta(hours=1)),
            ("b", None, None, None, None, None, None, None, None, t)]
    got = quality.dedup_logs(spark.createDataFrame(rows, REQUEST_LOG_SCHEMA)).collect()
    naive = t.replace(tzinfo=None)
    assert sorted((r.log_id, r.received_at) for r in got) == [("a", naive + dt.timedelta(hours=1)), ("b", naive)]


def test_preview_shows_rows_as_they_are(spark, sf0001):
    from logbeam.sources.tables import read_request_log

    raw = read_request_log(spark, sf0001)
    shown = quality.preview_logs(raw)
    assert shown.columns == raw.columns and shown.count() == 10
    assert shown.exceptAll(raw).count() == 0 and quality.preview_logs(raw.limit(3)).count() == 3
