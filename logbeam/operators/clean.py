"""Validation and enrichment of raw log rows (the cleaning step of each profile).

Both cleaners add their derived columns in one projection and keep input
columns (known or not) unchanged in front, so they compose with
``DataFrame.transform`` and let Catalyst prune the derived columns a report
does not read.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logbeam.functions import classify
from logbeam.functions.timefeatures import parse_strict_utc, utc_date, utc_hour, utc_weekday
from logbeam.profiles import BASIC, EXTENDED, Profile

# Columns that must be present for a row to enter the extended cleaned layer.
REQUIRED_EXTENDED = ("timestamp", "ip_address", "endpoint")


def enrich_basic(df: DataFrame, profile: Profile = BASIC) -> DataFrame:
    """Add the basic derived columns without dropping anything."""
    parsed = parse_strict_utc(F.col("timestamp"))
    return df.withColumns(
        {
            "timestamp_parsed": parsed,
            "is_bot": classify.is_bot(F.col("user_agent"), profile),
            "endpoint_type": classify.endpoint_type(F.col("endpoint"), profile),
            "status_category": classify.status_category(F.col("status_code"), profile),
            "hour_of_day": utc_hour(parsed),
            "day_of_week": utc_weekday(parsed),
        }
    )


def clean_basic(df: DataFrame, profile: Profile = BASIC) -> DataFrame:
    """Basic-profile cleaning.

    Parses the text time (``yyyy-MM-dd HH:mm:ss``, UTC) into ``timestamp_parsed``,
    flags bots, classifies endpoint and status, adds hour and weekday, and drops
    rows whose time does not parse.  Malformed times never fail the job.
    """
    return enrich_basic(df, profile).filter(F.col("timestamp_parsed").isNotNull())


def processed_at_column(as_of: dt.datetime | str | None) -> Column:
    """One processing time for the whole query: ``as_of`` when given, else the query start."""
    if as_of is None:
        return F.current_timestamp()
    return F.lit(as_of).cast("timestamp")


def enrich_extended(df: DataFrame, as_of=None, profile: Profile = EXTENDED) -> DataFrame:
    """Add the extended derived columns without dropping anything."""
    ts = F.col("timestamp")
    return df.withColumns(
        {
            "processed_at": processed_at_column(as_of),
            "hour_of_day": utc_hour(ts),
            "day_of_week": utc_weekday(ts),
            "date": utc_date(ts),
            "is_bot": classify.is_bot(F.col("user_agent"), profile),
            "endpoint_type": classify.endpoint_type(F.col("endpoint"), profile),
            "status_category": classify.status_category(F.col("status_code"), profile),
            "performance_class": classify.performance_class(F.col("response_time_ms"), profile),
        }
    )


def complete_rows(required=REQUIRED_EXTENDED) -> Column:
    cond = F.lit(True)
    for c in required:
        cond = cond & F.col(c).isNotNull()
    return cond


def clean_extended(df: DataFrame, as_of=None, profile: Profile = EXTENDED) -> DataFrame:
    """Extended-profile cleaning: the silver layer.

    Keeps rows with a time, an address and an endpoint (empty strings pass)
    and adds ``processed_at``, UTC ``hour_of_day``/``day_of_week``/``date``,
    ``is_bot``, ``endpoint_type``, ``status_category`` and
    ``performance_class``.  The NOT NULL filter reaches the Parquet scan.
    """
    return enrich_extended(df.filter(complete_rows()), as_of, profile)


def quarantine_invalid(df: DataFrame) -> DataFrame:
    """Rows that ``clean_extended`` rejects, unchanged, with the first failing check as ``reason``."""
    reason = (
        F.when(F.col("timestamp").isNull(), F.lit("missing_timestamp"))
        .when(F.col("ip_address").isNull(), F.lit("missing_ip_address"))
        .when(F.col("endpoint").isNull(), F.lit("missing_endpoint"))
    )
    return df.filter(~complete_rows()).withColumn("reason", reason)
