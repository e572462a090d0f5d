"""How many requests the servers work on at the same time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from logbeam.functions.timefeatures import MICROS_PER_HOUR
from logbeam.operators.audience import has_broken_clock
from logbeam.operators.repeats import distinct_rows
from logbeam.schema import REQUEST_LOG_SCHEMA

MICROS_PER_MINUTE = 60_000_000


def concurrent_requests(silver: DataFrame) -> DataFrame:
    """Per UTC clock hour with any request in progress: the peak, its first moment, starts and the mean.

    A request is in progress from its time until its latency has passed.  Repeated
    deliveries count once; requests without a latency or with a broken clock don't count.

    Requests are cut at full hours, so hours need nothing of each other.  Starts and
    ends are added up per moment, then followed minute by minute: a task sees the
    moments of one minute, and the 60 minutes of an hour only pass on their net change.
    """
    same = [name for name in REQUEST_LOG_SCHEMA.names if name != "received_at"]
    requests = distinct_rows(silver.filter((F.col("response_time_ms") > 0) & ~has_broken_clock()), same)
    start = F.unix_micros("timestamp")
    spans = requests.select(start.alias("start"), (start + F.col("response_time_ms").cast("long") * 1000).alias("end"))
    hour_of = lambda micros: f"({micros} - pmod({micros}, {MICROS_PER_HOUR}L))"
    pieces = spans.withColumn(
        "hour", F.explode(F.expr(f"sequence({hour_of('start')}, {hour_of('(end - 1)')}, {MICROS_PER_HOUR}L)"))
    ).select(
        "hour",
        (F.col("start") >= F.col("hour")).cast("long").alias("started"),
        F.greatest("start", "hour").alias("start"),
        F.least("end", F.col("hour") + MICROS_PER_HOUR).alias("end"),
    )
    none = F.lit(0).cast("long")
    begins = F.struct(F.col("start").alias("at"), F.lit(1).alias("change"), "started", (F.col("end") - F.col("start")).alias("busy"))
    ends = F.struct(F.col("end").alias("at"), F.lit(-1).alias("change"), none.alias("started"), none.alias("busy"))
    moments = (
        pieces.select("hour", F.inline(F.array(begins, ends)))
        .filter(F.col("at") < F.col("hour") + MICROS_PER_HOUR)
        .groupBy("hour", F.expr(f"(at - hour) div {MICROS_PER_MINUTE}L").alias("minute"), "at")
        .agg(*[F.sum(c).alias(c) for c in ("change", "started", "busy")])
    )
    upwards = Window.partitionBy("hour", "minute").orderBy("at")
    # The highest level, at its first moment: equal levels differ in the negated time.
    peak = lambda level: F.max(F.struct(level.alias("level"), (-F.col("at")).alias("before")))
    minutes = moments.withColumn("level", F.sum("change").over(upwards)).groupBy("hour", "minute").agg(
        peak(F.col("level")).alias("peak"), *[F.sum(c).alias(c) for c in ("change", "started", "busy")])
    earlier = Window.partitionBy("hour").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    level = F.col("peak.level") + F.coalesce(F.sum("change").over(earlier), none)
    return (
        minutes.select("hour", "started", "busy", level.alias("level"), (-F.col("peak.before")).alias("at"))
        .groupBy("hour")
        .agg(peak(F.col("level")).alias("peak"), F.sum("started").alias("started_requests"), F.sum("busy").alias("busy"))
        .select(
            F.timestamp_micros("hour").alias("hour_start"),
            F.col("peak.level").alias("peak_requests"),
            F.timestamp_micros(-F.col("peak.before")).alias("peak_at"),
            "started_requests",
            (F.col("busy") / F.lit(MICROS_PER_HOUR)).alias("avg_requests"),
        )
    )
