"""Paths through the site within visits: page transitions and funnels.

A visit is a session as in ``logbeam.operators.sessions``.  Neither operator brings
all requests of a client into one task, as a shared gateway can send a third of
them.  Time is cut into short stretches; each task works on the requests of one
client in one stretch, and only a summary per stretch is chained in time order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from logbeam.functions.measures import ratio_pct
from logbeam.operators.repeats import split_repeats
from logbeam.operators.sessions import with_session
from logbeam.schema import REQUEST_LOG_SCHEMA

CHECKOUT_STAGES = ("/home", "/api/products", "/checkout")
GAP_SECONDS = 30 * 60
STRETCH_SECONDS = 5 * 60


def _stretch(micros: Column, seconds: int) -> Column:
    width = F.lit(seconds * 1_000_000)
    return F.floor((micros - F.pmod(micros, width)) / width)


def requests_once(silver: DataFrame) -> DataFrame:
    """Requests without repeated deliveries: of rows that differ at most in arrival, the first to arrive."""
    same = [name for name in REQUEST_LOG_SCHEMA.names if name != "received_at"]
    single, several = split_repeats(silver.select(*REQUEST_LOG_SCHEMA.names), same)
    first = several.groupBy(*same).agg(F.min("received_at").alias("received_at"))
    return single.unionByName(first).select("ip_address", "timestamp", "received_at", "log_id", "endpoint")


def transition_counts(requests: DataFrame, gap_seconds: int = GAP_SECONDS,
                      stretch_seconds: int = STRETCH_SECONDS) -> DataFrame:
    """How often one endpoint follows another within a visit, and the summed time between (``micros``).

    ``requests`` has the columns of ``requests_once`` and is read twice, so pass a
    stored table.  Requests of one moment follow each other by arrival, id and
    endpoint.  Once a stretch is in order, only the time and endpoint of its first
    and last request are sent on, to be linked with the client's other stretches.
    """
    at = F.unix_micros("timestamp")
    rows = requests.select(
        "ip_address", _stretch(at, stretch_seconds).alias("_stretch"), at.alias("_at"), "received_at", "log_id", "endpoint")
    in_stretch = Window.partitionBy("ip_address", "_stretch").orderBy("_at", "received_at", "log_id", "endpoint")
    following = lambda window: (F.lead("_at").over(window).alias("_next_at"), F.lead("endpoint").over(window).alias("_next"))
    linked = rows.select("ip_address", "_stretch", "_at", "endpoint", *following(in_stretch),
                         F.lag("_at").over(in_stretch).isNull().alias("_first"))
    last = F.col("_next_at").isNull()
    ends = linked.filter(F.col("_first") | last).select("ip_address", "_stretch", "_at", "endpoint", last.alias("_last"))
    in_time = Window.partitionBy("ip_address").orderBy("_stretch", "_last")
    between = ends.select("_at", "endpoint", "_last", *following(in_time)).filter("_last").drop("_last")
    micros = F.col("_next_at") - F.col("_at")
    return (
        linked.select("_at", "endpoint", "_next_at", "_next").unionByName(between)
        .filter(F.col("_next_at").isNotNull())
        .select(F.col("endpoint").alias("from_endpoint"), F.col("_next").alias("to_endpoint"), micros.alias("_micros"))
        .filter(F.col("_micros") <= gap_seconds * 1_000_000)
        .groupBy("from_endpoint", "to_endpoint")
        .agg(F.count(F.lit(1)).alias("transition_count"), F.sum("_micros").alias("micros"))
    )


def transitions_from(counts: DataFrame) -> DataFrame:
    """Share and mean time of each transition, from stored ``transition_counts``."""
    leaving = counts.groupBy("from_endpoint").agg(F.sum("transition_count").alias("_leaving"))
    return counts.join(leaving, "from_endpoint").select(
        "from_endpoint",
        "to_endpoint",
        "transition_count",
        ratio_pct(F.col("transition_count"), F.col("_leaving")).alias("share_pct"),
        (F.col("micros") / F.col("transition_count") / 1e6).alias("avg_seconds"),
    )


def _advance(hits: Column, stages: int) -> Column:
    """The stage reached after ``hits``, for each stage (0 to ``stages``) reached before them."""
    return F.aggregate(
        hits,
        F.array(*[F.lit(stage) for stage in range(stages + 1)]),
        lambda reached, hit: F.transform(reached, lambda at: F.when(hit["stage"] == at + 1, at + 1).otherwise(at)),
    )


def funnel(silver: DataFrame, stages: Sequence[str] = CHECKOUT_STAGES, gap_seconds: int = GAP_SECONDS,
           stretch_seconds: int = STRETCH_SECONDS) -> DataFrame:
    """How many visits request the endpoints ``stages`` one after the other, other requests in between or not.

    A stretch is summed up as a table from the stage reached before it to the stage
    reached after it.  Applying the tables of a visit in time order gives the stage
    that the visit reaches, so stretches need to know nothing of each other.
    Requests of one moment count in the order of the stages.  Returns one row per
    stage, also for stages that no visit reaches.
    """
    if len(set(stages)) < len(stages):
        raise ValueError("the stages of a funnel must differ")
    numbers = range(1, len(stages) + 1)
    stage = F.coalesce(*[F.when(F.col("endpoint") == name, F.lit(k)) for k, name in zip(numbers, stages)])
    rows = silver.select("ip_address", F.unix_micros("timestamp").alias("_t"), stage.alias("_stage"))
    hit = F.when(F.col("_stage").isNotNull(), F.struct(F.col("_t").alias("t"), F.col("_stage").alias("stage")))
    stretches = rows.groupBy("ip_address", _stretch(F.col("_t"), stretch_seconds).alias("_b")).agg(
        F.min("_t").alias("_start"), F.max("_t").alias("_end"), F.array_sort(F.collect_set(hit)).alias("_hits"))
    step = F.when(F.size("_hits") > 0, F.struct("_b", _advance(F.col("_hits"), len(stages)).alias("after")))
    visits = (
        with_session(stretches.select("ip_address", "_b", "_start", "_end", step.alias("_step")), gap_seconds, "ip_address")
        .groupBy("ip_address", "_session")
        .agg(F.array_sort(F.collect_list("_step")).alias("_steps"))
        .withColumn("_reached", F.aggregate("_steps", F.lit(0), lambda at, s: F.element_at(s["after"], at + 1)))
    )
    clients = visits.groupBy("ip_address").agg(*[F.count_if(F.col("_reached") >= k).alias(f"_{k}") for k in numbers])
    totals = clients.agg(
        *[F.coalesce(F.sum(f"_{k}"), F.lit(0)).cast("bigint").alias(f"sessions_{k}") for k in numbers],
        *[F.count_if(F.col(f"_{k}") > 0).alias(f"clients_{k}") for k in numbers],
    )
    return totals.select(F.inline(F.array(*[
        F.struct(
            F.lit(k).alias("stage"),
            F.lit(name).alias("endpoint"),
            F.col(f"sessions_{k}").alias("sessions"),
            F.col(f"clients_{k}").alias("distinct_clients"),
            (ratio_pct(F.col(f"sessions_{k}"), F.col(f"sessions_{k - 1}")) if k > 1 else F.lit(None).cast("double"))
            .alias("pct_of_previous"),
        )
        for k, name in zip(numbers, stages)
    ])))
