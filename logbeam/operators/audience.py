"""Questions about the people and programs behind the addresses.

Do visitors come back, what do they search for, how fast does one address send
requests, and what would a block list have stopped?  Rows are counted per
address and moment or week before anything is ordered, so that a gateway with a
large part of all traffic doesn't meet in one task row by row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from logbeam.functions import classify
from logbeam.functions.measures import mean_rt, n, pct, ratio_pct, with_scalar
from logbeam.operators.clean import complete_rows
from logbeam.operators.repeats import distinct_rows
from logbeam.profiles import EXTENDED
from logbeam.schema import REQUEST_LOG_SCHEMA

#: A request may arrive this long after it was made; more means a broken clock.
LATEST_ARRIVAL = "INTERVAL 4 DAYS"


def has_broken_clock() -> Column:
    """True for requests made after they arrived, or over four days before."""
    broken = F.expr(f"timestamp > received_at OR timestamp < received_at - {LATEST_ARRIVAL}")
    return F.coalesce(broken, F.lit(False))


def client_retention(silver: DataFrame) -> DataFrame:
    """Per week in which clients were first seen: how many come back in each week since.

    Weeks begin on Sunday.  Every week up to the last one with traffic has a row,
    also if nobody came back.  Rows whose clock is broken (made after they
    arrived, or over four days before) are left out.
    """
    weeks = (
        silver.filter(~has_broken_clock())
        .select("ip_address", F.date_sub("date", F.col("day_of_week") - 1).alias("week"))
        .distinct()
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("ip_address")))
    )
    # From here on there is one row per week at most.
    cohorts = (
        weeks.groupBy("cohort_week", "week").agg(n().alias("active"))
        .groupBy("cohort_week").agg(F.map_from_entries(F.collect_list(F.struct("week", "active"))).alias("active"))
        .withColumn("last_week", F.max(F.array_max(F.map_keys("active"))).over(Window.partitionBy()))
    )
    week = F.date_add("cohort_week", F.col("weeks_later") * 7)
    return (
        cohorts.withColumn("weeks_later", F.explode(F.expr("sequence(0, int(datediff(last_week, cohort_week) div 7))")))
        .select("cohort_week", "weeks_later", F.col("active")[F.col("cohort_week")].alias("cohort_clients"),
                F.coalesce(F.try_element_at("active", week), F.lit(0).cast("bigint")).alias("active_clients"))
        .withColumn("retention_pct", ratio_pct(F.col("active_clients"), F.col("cohort_clients")))
        .orderBy("cohort_week", "weeks_later")
    )


def decoded_query_value(value: Column) -> Column:
    """A query-string value as text: ``+`` is a space and percent escapes are UTF-8.

    If an escape is malformed, or the bytes aren't valid UTF-8, all escapes stay as written.
    """
    spaced = F.replace(value, F.lit("+"), F.lit(" "))
    decoded = F.try_url_decode(spaced)
    # Decoding puts a replacement character wherever bytes are invalid; those that were sent are all right.
    marks = lambda text: F.regexp_count(text, F.lit("\N{REPLACEMENT CHARACTER}|(?i:%EF%BF%BD)"))
    valid = ~spaced.rlike("%(?![0-9A-Fa-f]{2})") & (F.regexp_count(decoded, F.lit("\N{REPLACEMENT CHARACTER}")) == marks(spaced))
    return F.when(valid, decoded).otherwise(spaced)


def search_term_counts(silver: DataFrame, parameter: str = "q") -> DataFrame:
    """Requests and clients per search term, the first ``parameter`` of the endpoint's query string.

    Terms are compared in lower case with single spaces; empty ones don't count.
    """
    parts = F.split(F.expr("substring(endpoint, instr(endpoint, '?') + 1)"), "&")
    named = F.filter(parts, lambda p: (p == parameter) | p.startswith(f"{parameter}="))
    value = F.substr(F.get(named, F.lit(0)), F.lit(len(parameter) + 2))
    term = F.trim(F.regexp_replace(F.lower(decoded_query_value(value)), r"[ \t\r\n]+", " "))
    return (
        silver.filter(F.col("endpoint").contains("?"))
        .select("ip_address", term.alias("search_term"))
        .filter("search_term != ''")
        .groupBy("search_term")
        .agg(n().alias("search_count"), F.count_distinct("ip_address").alias("distinct_clients"))
    )


def search_terms_from(counts: DataFrame) -> DataFrame:
    """Adds each term's share of all searches; the total is the sum over terms (a scalar subquery)."""
    total = counts.agg(F.sum("search_count").alias("searches"))
    share = ratio_pct(F.col("search_count"), F.col("_total.searches"))
    return (
        with_scalar(counts, total, "_total").withColumn("share_pct", share).drop("_total")
        .orderBy(F.desc("search_count"), "search_term")
    )


def client_peak_rates(silver: DataFrame, span_seconds: int = 60) -> DataFrame:
    """The most requests each address sent within any ``span_seconds``, and when that first began.

    Requests delivered twice (equal in all but their arrival) count once.  Time
    is cut into stretches of the span's length; a span that begins in one ends
    in the next at the latest, so each stretch is searched with the one after it.
    """
    span = span_seconds * 1_000_000
    sent = [c for c in REQUEST_LOG_SCHEMA.names if c != "received_at"]
    moments = (
        distinct_rows(silver, sent)
        .groupBy("ip_address", F.unix_micros("timestamp").alias("t")).agg(n().alias("requests"))
    )
    own = F.floor(F.col("t") / F.lit(span))
    ahead = Window.partitionBy("ip_address", "stretch").orderBy("t").rangeBetween(0, span - 1)
    return (
        moments.withColumn("stretch", F.explode(F.array(own, own - 1)))
        .withColumn("within", F.sum("requests").over(ahead))
        .filter(F.col("stretch") == own)
        .groupBy("ip_address")
        .agg(F.max(F.struct("within", (-F.col("t")).alias("t"))).alias("peak"), F.sum("requests").alias("total_requests"))
        .select("ip_address", F.col("peak.within").alias("peak_requests"),
                F.timestamp_micros(-F.col("peak.t")).alias("peak_start"), "total_requests")
    )


def blocklist_backtest(silver: DataFrame, labels: DataFrame) -> DataFrame:
    """Per day: requests that a block list fed by analysts' labels would have stopped, and how many wrongly.

    An address is blocked while its latest review calls it a bot.  Reviews of one
    moment that disagree give no verdict.  A request was blocked wrongly if the
    address's last review of all says that it is no bot.
    """
    agreed = (F.count("is_bot") == F.count(F.lit(1))) & (F.min("is_bot") == F.max("is_bot"))
    reviews = (
        labels.groupBy("ip_address", "labelled_at").agg(F.when(agreed, F.min("is_bot")).alias("verdict"))
        .groupBy("ip_address").agg(F.sort_array(F.collect_list(F.struct("labelled_at", "verdict"))).alias("reviews"))
    )
    moments = silver.groupBy("date", "ip_address", "timestamp").agg(n().alias("requests"))
    so_far = F.filter("reviews", lambda r: r["labelled_at"] <= F.col("timestamp"))
    verdict = lambda found: F.try_element_at(found, F.lit(-1))["verdict"]
    blocked = F.coalesce(verdict(so_far), F.lit(False))
    cleared = F.coalesce(~verdict(F.col("reviews")), F.lit(False))
    count = lambda rows: F.sum(F.when(rows, F.col("requests")).otherwise(0))
    return (
        moments.join(reviews, "ip_address", "left")
        .select("date", "requests", blocked.alias("blocked"), cleared.alias("cleared"))
        .groupBy("date")
        .agg(F.sum("requests").alias("total_requests"), count(F.col("blocked")).alias("blocked_requests"),
             count(F.col("blocked") & F.col("cleared")).alias("wrongly_blocked"))
        .select("date", "total_requests", "blocked_requests",
                ratio_pct(F.col("blocked_requests"), F.col("total_requests")).alias("blocked_pct"), "wrongly_blocked")
        .orderBy("date")
    )


def referrer_traffic(rows: DataFrame) -> DataFrame:
    """Requests, clients, latency and success per referring page and request method; no referrer is a value of its own."""
    succeeded = classify.status_category(F.col("status_code"), EXTENDED) == EXTENDED.success
    return (
        rows.filter(complete_rows())
        .groupBy("referrer", "request_method")
        .agg(
            n().alias("total_requests"),
            F.count_distinct("ip_address").alias("distinct_clients"),
            mean_rt().alias("avg_response_time"),
            pct(succeeded).alias("success_rate"),
        )
    )
