"""Small input tables built inside the tests.  All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from logbeam.schema import BASIC_LOG_SCHEMA, REQUEST_LOG_SCHEMA

UTC = dt.timezone.utc

# Six made-up requests used throughout the tests.
SIX_ROWS = [
    ("10.1.0.7", "2025-03-04 21:15:40", "/catalogue", 200, 120, "Lynx/2.9"),
    ("10.1.0.7", "2025-03-04 21:16:02", "/api/stock", 200, 80, "Lynx/2.9"),
    ("10.1.0.8", "2025-03-04 21:20:11", "/api/stock", 503, 2400, "Opera/99.0"),
    ("10.1.0.9", "2025-03-04 21:31:59", "/admin/users", 403, 40, "TestBot/3.1"),
    ("10.1.0.7", "2025-03-04 21:44:00", "/catalogue", 301, 60, "Lynx/2.9"),
    ("10.1.0.8", "2025-03-04 21:59:59", "/basket", 200, 300, "Opera/99.0"),
]


def basic_logs(spark, rows):
    return spark.createDataFrame(rows, BASIC_LOG_SCHEMA)


def ts(text: str) -> dt.datetime:
    return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S").replace(tzinfo=UTC)


def extended_logs(spark, rows):
    """Rows of (ip, time text or None, endpoint, status, latency, agent[, country, bytes]) as request_log rows."""
    out = []
    for i, r in enumerate(rows):
        ip, t, ep, sc, rt, ua = r[:6]
        country = r[6] if len(r) > 6 else "ES"
        size = r[7] if len(r) > 7 else 1000
        when = ts(t) if t else None
        out.append((f"log_{i}", ip, when, ep, sc, rt, ua, country, size, when or ts("2024-12-01 00:00:00")))
    return spark.createDataFrame(out, REQUEST_LOG_SCHEMA)


def six_basic(spark):
    return basic_logs(spark, SIX_ROWS)


def six_extended(spark):
    return extended_logs(spark, SIX_ROWS)


def sort_rows(df, *cols):
    return [tuple(r) for r in df.orderBy(*[F.asc_nulls_first(c) for c in cols]).collect()]
