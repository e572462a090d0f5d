"""Streaming jobs: stop after part of the input, restart, and compare with batch answers."""

import datetime as dt
import os
import random

import duckdb
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from logbeam.operators.clean import clean_extended
from logbeam.plans.reference_sql import reference_sql
from logbeam.schema import REQUEST_LOG_SCHEMA
from logbeam.sources import layers
from logbeam.streaming import jobs as S
from logbeam.streaming.sources import read_log_stream
from logbeam.streaming.totals import read_totals, start_totals
from tests.compare import as_multiset, diff


@pytest.fixture(scope="module")
def landing(sf0001, tmp_path_factory):
    """request_log cut into one file per arrival day, in arrival order (folders: first half, all)."""
    table = pq.read_table(os.path.join(sf0001, "request_log.parquet"))
    days = pc.cast(pc.floor(pc.divide(pc.cast(table["received_at"], "int64"), 86_400_000_000)), "int64")
    uniq = sorted(set(days.to_pylist()))
    root = tmp_path_factory.mktemp("landing")
    half, full = root / "half", root / "full"
    half.mkdir()
    full.mkdir()
    base = 1_700_000_000
    for i, d in enumerate(uniq):
        part = table.filter(pc.equal(days, d))
        name = f"arrival-{i:04d}.parquet"
        for folder in ([half, full] if i < len(uniq) // 2 else [full]):
            pq.write_table(part, folder / name)
            os.utime(folder / name, (base + i, base + i))
    return {"half": str(half), "full": str(full), "table": table}


def _fill(live, landing, part):
    """Copy the first half (or the rest) of the arrival files into the live source folder."""
    import shutil

    os.makedirs(live, exist_ok=True)
    names = sorted(os.listdir(landing["full"]))
    half = set(os.listdir(landing["half"]))
    for name in names:
        if (name in half) == (part == "half"):
            shutil.copy2(os.path.join(landing["full"], name), os.path.join(live, name))


def _run(query):
    query.awaitTermination()
    assert query.exception() is None


def _silver_key(row):
    d = row.asDict()
    d.pop("processed_at")
    d["country"] = d["country"] or None
    return tuple(d.values())


def test_ingest_survives_restart(spark, landing, tmp_path):
    out, ckpt, live = str(tmp_path / "silver"), str(tmp_path / "ckpt"), str(tmp_path / "live")
    for part in ("half", "rest", None):
        if part:
            _fill(live, landing, part)
        _run(S.start_silver_ingest(read_log_stream(spark, live, max_files_per_trigger=3), out, ckpt))
    got = as_multiset(_silver_key(r) for r in layers.read_silver(spark, out).collect())
    batch = clean_extended(spark.read.schema(REQUEST_LOG_SCHEMA).parquet(landing["full"]))
    want = as_multiset(_silver_key(r) for r in batch.collect())
    assert got == want, diff(got, want)


def brute_dedup(table):
    rows = sorted(table.to_pylist(), key=lambda r: r["received_at"])
    last, out = {}, []
    for r in rows:
        prev = last.get(r["log_id"])
        if prev is None or r["received_at"] - prev > dt.timedelta(hours=24):
            out.append(r)
            last[r["log_id"]] = r["received_at"]
    return out


def test_dedup_matches_brute_force_across_restart(spark, landing, tmp_path):
    out, ckpt, live = str(tmp_path / "passed"), str(tmp_path / "ckpt"), str(tmp_path / "live")
    for part in ("half", "rest", None):
        if part:
            _fill(live, landing, part)
        _run(S.start_dedup(read_log_stream(spark, live, max_files_per_trigger=4), out, ckpt))
    got = as_multiset(tuple(r) for r in spark.read.schema(REQUEST_LOG_SCHEMA).parquet(out).collect())
    want = as_multiset(tuple(r.values()) for r in brute_dedup(landing["table"]))
    assert got == want, diff(got, want)


def _duck_over(folder, name):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE VIEW request_log AS SELECT * FROM read_parquet('{folder}/*.parquet')")
    return con.execute(reference_sql(name)).fetchall()


def test_hourly_traffic_matches_batch_across_restart(spark, landing, tmp_path):
    out, ckpt, live = str(tmp_path / "totals"), str(tmp_path / "ckpt"), str(tmp_path / "live")
    for part in ("half", "rest"):
        _fill(live, landing, part)
        rows = read_log_stream(spark, live, max_files_per_trigger=2)
        _run(start_totals(rows, S.hourly_sums, S.HOURLY_KEYS, out, ckpt))
    got = as_multiset(tuple(r) for r in S.hourly_traffic(read_totals(spark, out, S.HOURLY_KEYS, S.HOURLY_SUMS)).collect())
    want = as_multiset(_duck_over(landing["full"], "stream_hourly_traffic"))
    assert got == want, diff(got, want)


@pytest.fixture(scope="module")
def shuffled(landing, tmp_path_factory):
    """The same rows in more files, whose modification times have nothing to do with arrival."""
    folder, table = tmp_path_factory.mktemp("shuffled"), landing["table"]
    times = random.Random(5).sample(range(60), 60)
    for i, time in enumerate(times):
        first, last = i * len(table) // 60, (i + 1) * len(table) // 60
        pq.write_table(table.slice(first, last - first), folder / f"part-{i:03d}.parquet")
        os.utime(folder / f"part-{i:03d}.parquet", (1_700_000_000 + time, 1_700_000_000 + time))
    return str(folder)


def test_hourly_traffic_counts_every_row_whatever_the_order_of_files(spark, shuffled, tmp_path):
    """With totals taken together every four micro-batches."""
    out = str(tmp_path / "totals")
    _run(start_totals(read_log_stream(spark, shuffled, max_files_per_trigger=6), S.hourly_sums, S.HOURLY_KEYS, out,
                      str(tmp_path / "ckpt"), fold_every=4))
    totals = read_totals(spark, out, S.HOURLY_KEYS, S.HOURLY_SUMS, fold_every=4)
    got = as_multiset(tuple(r) for r in S.hourly_traffic(totals).collect())
    want = as_multiset(_duck_over(shuffled, "stream_hourly_traffic"))
    assert got == want, diff(got, want)


def test_endpoint_alerts_match_batch(spark, shuffled, tmp_path):
    out, ckpt = str(tmp_path / "totals"), str(tmp_path / "ckpt")
    _run(start_totals(read_log_stream(spark, shuffled, max_files_per_trigger=12), S.endpoint_sums, S.ENDPOINT_KEYS, out, ckpt))
    totals = read_totals(spark, out, S.ENDPOINT_KEYS, S.ENDPOINT_SUMS)
    got = as_multiset(tuple(r) for r in S.current_alerts(totals, min_requests=2, max_error_rate=5.0).collect())
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE VIEW request_log AS SELECT * FROM read_parquet('{shuffled}/*.parquet')")
    sql = reference_sql("stream_endpoint_alerts").replace("count(*) >= 20", "count(*) >= 2")
    want = as_multiset(con.execute(sql).fetchall())
    assert got == want, diff(got, want)


def test_dedup_passes_a_file_that_is_three_days_behind(spark, landing, tmp_path):
    out, ckpt, live = str(tmp_path / "passed"), str(tmp_path / "ckpt"), tmp_path / "live"
    live.mkdir()
    days = sorted(os.listdir(landing["full"]))[:8]
    order = [*days[:2], *days[3:], days[2]]
    for i, name in enumerate(order):
        pq.write_table(pq.read_table(os.path.join(landing["full"], name)), live / name)
        os.utime(live / name, (1_700_000_000 + i, 1_700_000_000 + i))
    for _ in range(2):
        _run(S.start_dedup(read_log_stream(spark, str(live), max_files_per_trigger=1), out, ckpt))
    passed = spark.read.schema(REQUEST_LOG_SCHEMA).parquet(out)
    ids = {r[0] for n in days for r in zip(pq.read_table(live / n)["log_id"].to_pylist())}
    assert {r[0] for r in passed.select("log_id").collect()} == ids
    assert passed.count() == passed.distinct().count()
