"""Stored state follows its input, in one session and in the next."""

import os
import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from logbeam.functions.timefeatures import parse_strict_utc
from logbeam.operators.quality import ip_country_conflicts
from logbeam.plans import queries
from logbeam.sources.json_landing import quarantine_json_lines
from logbeam.sources.workspace import checkpoint_root, job_root


def _rows(df):
    kept = [c for c in df.columns if c != "processed_at"]
    return sorted(map(repr, df.select(*kept).collect()))


def test_job_folders_are_the_same_in_every_session(spark):
    assert checkpoint_root(spark) == spark.conf.get("spark.checkpoint.dir")
    assert job_root(spark, "a", "/x") == job_root(spark.newSession(), "a", "/x")


def test_two_results_of_one_query_live_side_by_side(spark, sf0001):
    for query in (queries.anomalies_sigma, queries.anomalies_ratio, queries.traffic_spikes, queries.bot_agents,
                  queries.client_sessions, queries.daily_endpoint_anomalies, queries.anomalies_3sigma):
        first, second = query(spark, sf0001), query(spark, sf0001)
        assert first.count() == second.count()


def test_text_times_end_where_they_end(spark):
    rows = spark.createDataFrame([("2025-03-04 21:15:40",), ("2025-03-04 21:15:40\n",)], "t string")
    assert [r[0] is None for r in rows.select(parse_strict_utc(F.col("t"))).collect()] == [False, True]


def test_country_codes_differ_by_more_than_white_space(spark):
    rows = [("10.0.0.1", "ES"), ("10.0.0.1", "es\t"), ("10.0.0.2", "ES"), ("10.0.0.2", "FR\n")]
    found = ip_country_conflicts(spark.createDataFrame(rows, "ip_address string, country string"))
    assert [(r.ip_address, r.countries) for r in found.collect()] == [("10.0.0.2", ["ES", "FR"])]


def test_a_json_line_is_one_complete_object(spark):
    # Made-up lines, most of them damaged on purpose.
    good = ['{"log_id":"a"}', ' {"log_id":"a","x":[1,{"y":2}]} ']
    bad = ['{"log_id":"a"} xyz', '{"log_id":"a"},', '{"log_id":"a"}{"log_id":"b"}', '{"log_id":"a"},{"log_id":"b"}',
           '{"log_id":"a","log_id":"b"}', '[{"log_id":"a"}]', '{"log_id":"a"', '"a"', "null"]
    lines = spark.createDataFrame([Row(file_path="f", line_no=i, body=b) for i, b in enumerate(good + bad)])
    assert {r.body: r.reason for r in quarantine_json_lines(lines).collect()} == dict.fromkeys(bad, "malformed")
