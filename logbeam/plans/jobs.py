"""Batch jobs that store their results.

Each job writes under a folder of its own below ``spark.checkpoint.dir`` (or an
explicit ``root``), replacing what a previous run stored, so a rerun on the
same input leaves the same tables.  Stored layers are read back before the
next step: that cuts the lineage (an executor lost later never recomputes the
whole upstream plan) and every downstream report reads the compact stored
files instead of the source.
"""

from __future__ import annotations

import datetime as dt
import secrets
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logbeam.functions.timefeatures import utc_date
from logbeam.operators import anomalies, collectors, forecast, reports
from logbeam.operators.clean import clean_basic, clean_extended, complete_rows, quarantine_invalid
from logbeam.operators.privacy import shareable_rows
from logbeam.schema import SILVER_SCHEMA
from logbeam.sources import layers
from logbeam.sources.files import write_complete
from logbeam.sources.inputs import input_files, is_current, record
from logbeam.sources.json_landing import quarantined_lines, typed_lines, usable_rows
from logbeam.sources.tables import read_json_log_lines, read_request_log, read_request_log_text, table_path
from logbeam.sources.workspace import job_root, stored_table

BASIC_OUTPUTS = ("traffic_by_hour", "endpoint_stats", "top_ips", "performance_by_type", "anomalies", "processed_data")
GOLD_OUTPUTS = ("traffic_by_hour", "endpoint_performance", "geo_analysis", "anomalies")


def _count_rows(spark: SparkSession, named_tables: Iterable[tuple[str, DataFrame]]) -> DataFrame:
    """One (output_name, row_count) row per table, as one lazy union of global counts."""
    parts = [t.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("output_name"), "row_count")
             for name, t in named_tables]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ------------------------------------------------------------- basic batch job


def run_basic_batch(spark: SparkSession, logs: DataFrame, root: str, fmt: str = "parquet") -> DataFrame:
    """Clean basic logs, build the four reports and ratio anomalies, store all six outputs.

    The cleaned rows are stored first and the reports are computed from the
    stored copy, so the source is read and parsed once.
    """
    processed_path = f"{root}/processed_data"
    layers.write_layer(clean_basic(logs), processed_path, fmt=fmt)
    processed = spark.read.format(fmt).load(processed_path)
    outputs = {**reports.report_bundle(processed), "anomalies": anomalies.anomalies_ratio(processed)}
    del outputs["processed_data"]  # stored already
    layers.write_results(outputs, root, fmt)
    return _count_rows(spark, [(name, spark.read.format(fmt).load(f"{root}/{name}")) for name in BASIC_OUTPUTS])


def basic_batch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole basic-profile job over ``request_log_text``; returns rows stored per output."""
    root = job_root(spark, "basic_batch", data_dir)
    return run_basic_batch(spark, read_request_log_text(spark, data_dir), root)


# ----------------------------------------------------------- layered batch job


def layer_paths(spark: SparkSession, data_dir: str) -> dict[str, str]:
    root = job_root(spark, "layers", data_dir)
    return {
        "bronze": f"{root}/bronze",
        "silver": f"{root}/silver",
        "gold": f"{root}/gold",
        "quarantine": f"{root}/quarantine",
    }


def store_cleaned(rows: DataFrame, path: str, as_of=None, fmt: str = "parquet") -> None:
    """Clean ``rows`` of the raw log and store them as the date/country-partitioned silver layer.

    Rows go to the tasks that write them before the derived columns are added, so these aren't sent along.
    """
    sent = rows.filter(complete_rows()).withColumn("date", utc_date("timestamp")).hint("rebalance", *layers.SILVER_PARTITIONS)
    layers.write_silver(clean_extended(sent, as_of).select(*SILVER_SCHEMA.names), path, fmt, rebalance=False)


def build_silver(spark: SparkSession, raw: DataFrame, paths: dict[str, str], as_of=None, fmt: str = "parquet") -> None:
    """Raw rows -> country-partitioned bronze -> re-read -> clean -> date/country-partitioned silver."""
    as_of = as_of or dt.datetime.now(dt.timezone.utc)
    layers.write_bronze(raw, paths["bronze"], fmt)
    bronze = layers.read_bronze(spark, paths["bronze"], fmt)
    store_cleaned(bronze, paths["silver"], as_of, fmt)


def write_gold(silver: DataFrame, gold_root: str, fmt: str = "parquet") -> dict[str, str]:
    """The four stored gold reports, unpartitioned, replacing earlier versions.

    Silver is summed up once.  The sums are stored under ``_aggregate`` (a hidden
    folder readers skip) and the four tables are derived from them.
    """
    from logbeam.operators.gold import gold_aggregate, gold_reports

    spark = silver.sparkSession
    agg_path = f"{gold_root}/_aggregate"
    layers.write_layer(gold_aggregate(silver), agg_path, (), fmt)
    return layers.write_results(gold_reports(spark.read.format(fmt).load(agg_path)), gold_root, fmt)


def run_layered_batch(spark: SparkSession, raw: DataFrame, paths: dict[str, str], as_of=None,
                      fmt: str = "parquet") -> DataFrame:
    build_silver(spark, raw, paths, as_of, fmt)
    silver = layers.read_silver(spark, paths["silver"], fmt)
    write_gold(silver, paths["gold"], fmt)
    stored = [
        ("bronze", layers.read_bronze(spark, paths["bronze"], fmt)),
        ("silver", layers.read_silver(spark, paths["silver"], fmt)),
    ] + [(name, spark.read.format(fmt).load(f"{paths['gold']}/{name}")) for name in GOLD_OUTPUTS]
    returned = [
        ("status_distribution", reports.status_distribution(silver)),
        ("kpis", reports.kpis(silver)),
        ("top_ips", reports.top_ips(silver)),
        ("daily_trends", reports.daily_trends(silver)),
    ]
    return _count_rows(spark, stored + returned)


def layered_batch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole extended-profile job: bronze, silver, four stored gold tables, four returned reports."""
    files = input_files(spark, table_path(data_dir, "request_log"))
    counts = run_layered_batch(spark, read_request_log(spark, data_dir), layer_paths(spark, data_dir))
    record(spark, job_root(spark, "layers", data_dir), files)
    return counts


def ensure_silver(spark: SparkSession, data_dir: str) -> dict[str, str]:
    """Build the stored layers for ``data_dir`` unless a complete silver layer of the same files is already there."""
    paths, root = layer_paths(spark, data_dir), job_root(spark, "layers", data_dir)
    if not (write_complete(spark, paths["silver"]) and is_current(spark, root, data_dir, "request_log")):
        files = input_files(spark, table_path(data_dir, "request_log"))
        build_silver(spark, read_request_log(spark, data_dir), paths)
        record(spark, root, files)
    return paths


# ----------------------------------------------------------- gold refresh job


def refresh_gold(spark: SparkSession, silver_path: str, gold_root: str, fmt: str = "parquet") -> DataFrame:
    """Rebuild the four gold tables from the stored cleaned layer alone."""
    silver = layers.read_silver(spark, silver_path, fmt)
    write_gold(silver, gold_root, fmt)
    return _count_rows(spark, [(name, spark.read.format(fmt).load(f"{gold_root}/{name}")) for name in GOLD_OUTPUTS])


def gold_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    paths = ensure_silver(spark, data_dir)
    return refresh_gold(spark, paths["silver"], paths["gold"])


# ------------------------------------------------------------ silver slice read


def read_silver_slice(
    spark: SparkSession,
    silver_path: str,
    first_date: dt.date = dt.date(2026, 11, 10),
    last_date: dt.date = dt.date(2026, 11, 16),
    countries: Iterable[str] = ("ES", "US"),
    fmt: str = "parquet",
) -> DataFrame:
    """Stored cleaned rows of a date range and some countries.

    Both predicates are on partition columns, so only the matching
    ``date=/country=`` folders are listed and read.
    """
    silver = layers.read_silver(spark, silver_path, fmt)
    return silver.filter(
        F.col("date").between(F.lit(first_date), F.lit(last_date)) & F.col("country").isin(*countries)
    ).select(*[f.name for f in SILVER_SCHEMA.fields])


def silver_slice_query(spark: SparkSession, data_dir: str) -> DataFrame:
    paths = ensure_silver(spark, data_dir)
    return read_silver_slice(spark, paths["silver"])


# ------------------------------------------------------------------ quarantine


def quarantine_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the raw rows that cleaning rejects, with the reason, and return the stored table."""
    path = layer_paths(spark, data_dir)["quarantine"]
    layers.write_layer(quarantine_invalid(read_request_log(spark, data_dir)), path)
    return spark.read.parquet(path)


# ------------------------------------------------------------- JSON ingestion


def run_json_ingest(spark: SparkSession, lines: DataFrame, root: str, fmt: str = "parquet") -> DataFrame:
    """Store usable lines as a country-partitioned raw layer and the rest as a quarantine table.

    Parsing is the costly step, so the typed lines are written once to a staging
    table; both stored tables and the returned rows come from it.  It isn't
    partitioned, so in the returned rows an empty country stays empty.
    """
    typed = stored_table(spark, "typed-lines", typed_lines(lines))
    layers.write_layer(usable_rows(typed), f"{root}/raw", ("country",), fmt)
    layers.write_layer(quarantined_lines(typed), f"{root}/quarantine", (), fmt)
    return usable_rows(typed)


def json_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    root, files = job_root(spark, "json_ingest", data_dir), input_files(spark, table_path(data_dir, "json_log_lines"))
    rows = run_json_ingest(spark, read_json_log_lines(spark, data_dir), root)
    record(spark, root, files)
    return rows


def json_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored quarantine table of the JSON ingestion (runs the ingestion when it is missing or the lines have changed)."""
    root = job_root(spark, "json_ingest", data_dir)
    if not (write_complete(spark, f"{root}/quarantine") and is_current(spark, root, data_dir, "json_log_lines")):
        json_ingest_job(spark, data_dir)
    return spark.read.parquet(f"{root}/quarantine")


def json_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    from logbeam.sources import json_landing

    return json_landing.json_schema_drift(read_json_log_lines(spark, data_dir))


# ---------------------------------------------------- one log of all collectors


def run_unify_collectors(spark: SparkSession, request_log: DataFrame, text_log: DataFrame, json_lines: DataFrame,
                         root: str, fmt: str = "parquet") -> DataFrame:
    """Store the usable rows of all collectors as one table, partitioned by date and country, and the rest as a quarantine."""
    typed = stored_table(spark, "typed-lines", typed_lines(json_lines))
    rows = collectors.candidates(request_log, text_log, typed)
    layers.write_layer(collectors.unified_quarantine(rows, typed), f"{root}/quarantine", (), fmt)
    layers.write_layer(collectors.unified_rows(rows), f"{root}/cleaned", layers.SILVER_PARTITIONS, fmt)
    return layers.read_layer(spark, f"{root}/cleaned", collectors.UNIFIED_SCHEMA, fmt)


def unify_collectors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring the logs of the three collectors into one cleaned table."""
    return run_unify_collectors(
        spark, read_request_log(spark, data_dir), read_request_log_text(spark, data_dir),
        read_json_log_lines(spark, data_dir), job_root(spark, "unify_collectors", data_dir))


# ------------------------------------------------------------- private export


def privacy_export_job(spark: SparkSession, data_dir: str, secret: bytes | None = None) -> DataFrame:
    """Store the cleaned log with tokens in place of client addresses and return the stored table.

    The same ``secret`` gives the same tokens in every run; without one, each run
    draws its own and forgets it.
    """
    path = f"{job_root(spark, 'privacy_export', data_dir)}/export"
    rows = clean_extended(read_request_log(spark, data_dir))
    layers.write_layer(shareable_rows(rows, secret or secrets.token_bytes(32)), path)
    return spark.read.parquet(path)


# ----------------------------------------------------------- traffic forecast


def run_traffic_forecast(spark: SparkSession, silver: DataFrame, root: str,
                         cutoff: dt.datetime = dt.datetime(2026, 11, 24, tzinfo=dt.timezone.utc),
                         horizon: dt.timedelta = dt.timedelta(days=7), history_weeks: int = 3) -> DataFrame:
    """Forecast the requests of each hour from ``cutoff`` on, from the weeks before it.

    Stores the fitted weekly profile (``model``) and the summed errors of the
    forecast and of a plain repetition of the last week (``errors``).
    """
    if cutoff.timestamp() % 3600:
        raise ValueError("the cut-off must be the start of an hour in UTC")
    cutoff_hour, hours = int(cutoff.timestamp()) // 3600, int(horizon / dt.timedelta(hours=1))
    first_hour = cutoff_hour - history_weeks * forecast.WEEK_HOURS
    requests = stored_table(spark, "hourly-requests", forecast.hourly_requests(silver, first_hour, cutoff_hour + hours))
    layers.write_layer(forecast.weekly_profile(requests, first_hour, cutoff_hour), f"{root}/model")
    hourly = forecast.forecast_hours(requests, spark.read.parquet(f"{root}/model"), cutoff_hour, hours)
    layers.write_layer(forecast.forecast_errors(hourly), f"{root}/errors")
    return hourly.drop("plain")


def traffic_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests of each hour of the coming week, forecast from the log so far."""
    silver = clean_extended(read_request_log(spark, data_dir))
    return run_traffic_forecast(spark, silver, job_root(spark, "traffic_forecast", data_dir))
