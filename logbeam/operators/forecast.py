"""Forecast of hourly requests from the weekly cycle of the log.

The log is summed up per hour first; all that follows works on a few hundred rows.
Hours are numbered from 1970-01-01 00:00 UTC.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from logbeam.functions.measures import with_scalar
from logbeam.functions.timefeatures import MICROS_PER_HOUR, hour_start

WEEK_HOURS = 7 * 24


def hourly_requests(silver: DataFrame, first_hour: int, end_hour: int) -> DataFrame:
    """Requests of each hour from ``first_hour`` up to ``end_hour`` that has any."""
    starts = [F.timestamp_seconds(F.lit(hour * 3600)) for hour in (first_hour, end_hour)]
    hour = F.floor(F.unix_micros(hour_start("timestamp")) / F.lit(MICROS_PER_HOUR))
    return (
        silver.filter((F.col("timestamp") >= starts[0]) & (F.col("timestamp") < starts[1]))
        .groupBy(hour.alias("hour"))
        .agg(F.count(F.lit(1)).alias("requests"))
    )


def _weekday(hour: Column) -> Column:
    """1 (Sunday) to 7 (Saturday); 1970-01-01 was a Thursday."""
    return (F.pmod(F.floor(hour / 24) + 4, F.lit(7)) + 1).cast("int")


def _hour_of_day(hour: Column) -> Column:
    return F.pmod(hour, F.lit(24)).cast("int")


def weekly_profile(requests: DataFrame, first_hour: int, cutoff_hour: int) -> DataFrame:
    """Expected requests for each hour of the week, learnt from the hours before ``cutoff_hour``.

    The expectation starts as the rate of the weekday times that of the hour of
    day, which many hours support.  It then moves towards the mean of that very
    hour of the week, the further the more the hours of the week differ from
    those products by more than chance (a Poisson spread) explains.  Hours before the
    first request don't count; without any request all expectations are 0.
    """
    past = requests.filter(F.col("hour") < cutoff_hour)
    hours = requests.sparkSession.range(first_hour, cutoff_hour).withColumnRenamed("id", "hour").join(past, "hour", "left")
    begun = with_scalar(hours, past.agg(F.min("hour").alias("hour")), "_begun")
    slots = begun.groupBy(_weekday(F.col("hour")).alias("day_of_week"), _hour_of_day(F.col("hour")).alias("hour_of_day")).agg(
        F.count_if(F.col("hour") >= F.col("_begun.hour")).alias("weeks"),
        F.coalesce(F.sum("requests"), F.lit(0)).alias("requests"))

    def rate(*slots_alike: str) -> Column:
        alike = Window.partitionBy(*slots_alike)
        return F.try_divide(F.sum("requests").over(alike), F.sum("weeks").over(alike))

    every = Window.partitionBy()
    product = F.try_divide(F.coalesce(rate("day_of_week"), rate()) * F.coalesce(rate("hour_of_day"), rate()), rate())
    spread = F.try_divide(
        F.sum(F.pow(F.col("requests") - F.col("_expected"), 2) - F.col("_expected")).over(every),
        F.sum(F.pow("_expected", 2)).over(every))
    return (
        slots.withColumn("_product", F.coalesce(product, F.lit(0.0)))
        .withColumn("_expected", F.col("_product") * F.col("weeks"))
        .withColumn("_spread", F.greatest(F.coalesce(spread, F.lit(0.0)), F.lit(0.0)))
        .select("day_of_week", "hour_of_day",
                (F.col("_product") * (1 + F.col("_spread") * F.col("requests"))
                 / (1 + F.col("_spread") * F.col("_expected"))).alias("predicted_requests"))
    )


def forecast_hours(requests: DataFrame, profile: DataFrame, cutoff_hour: int, hours: int) -> DataFrame:
    """Actual and predicted requests of each hour, with those of the last known same hour of the week (``plain``)."""
    spark, hour = requests.sparkSession, F.col("hour")
    weeks_back = F.floor((hour - cutoff_hour) / WEEK_HOURS) + 1
    ahead = spark.range(cutoff_hour, cutoff_hour + hours).withColumnRenamed("id", "hour").select(
        "hour", _weekday(hour).alias("day_of_week"), _hour_of_day(hour).alias("hour_of_day"),
        (hour - weeks_back * WEEK_HOURS).alias("_before"))
    before = requests.select(F.col("hour").alias("_before"), F.col("requests").alias("_plain"))
    return (
        ahead.join(requests, "hour", "left").join(before, "_before", "left")
        .join(profile, ["day_of_week", "hour_of_day"], "left")
        .select(F.timestamp_seconds(hour * 3600).alias("hour_start"),
                F.coalesce("requests", F.lit(0)).cast("bigint").alias("actual_requests"),
                F.coalesce("predicted_requests", F.lit(0.0)).alias("predicted_requests"),
                F.coalesce("_plain", F.lit(0)).cast("bigint").alias("plain"))
    )


def forecast_errors(forecast: DataFrame) -> DataFrame:
    """One row: summed absolute errors of the forecast and of the plain one."""
    error = lambda guess: F.sum(F.abs(F.col(guess) - F.col("actual_requests"))).cast("double")
    return forecast.agg(error("predicted_requests").alias("forecast_error"), error("plain").alias("plain_error"))
