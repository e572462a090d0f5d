"""Routes: request paths with their ids replaced by ``*``, recognised from the paths themselves."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logbeam.functions.measures import cnt, n, ratio_pct
from logbeam.profiles import EXTENDED


def path_of(endpoint: str) -> Column:
    """The endpoint without its query string."""
    return F.substring_index(endpoint, "?", 1)


def find_routes(paths: DataFrame, store: Callable[[DataFrame], DataFrame], max_children: int = 50) -> DataFrame:
    """The ``route`` of each distinct ``path``.

    Segment by segment from the left: where more than ``max_children`` different
    segments follow the same beginning, each becomes ``*``, and what follows them is
    looked at together.  ``store`` writes a table and reads it back, once per segment.
    A beginning that no more than ``max_children`` paths share can't have more
    segments after it, so its paths are settled at once; few steps are needed even if
    some paths are very long.
    """
    rest = F.col("rest")
    begun = store(paths.select("path", F.lit("").alias("route"), F.split("path", "/", -1).alias("rest")))
    settled = []
    while True:
        going = begun.filter(F.size(rest) > 0)
        settled.append(begun.filter(F.size(rest) == 0).select("path", F.substring("route", 2, 2**31 - 1).alias("route")))
        if going.isEmpty():
            break
        shared = going.groupBy("route", F.element_at(rest, 1).alias("_next")).agg(n().alias("_n")).groupBy("route").agg(
            F.sum("_n").alias("_paths"), n().alias("_children"))
        few = F.col("_paths") <= max_children
        step = F.when(few, F.array_join(rest, "/")).when(F.col("_children") > max_children, "*").otherwise(F.element_at(rest, 1))
        begun = store(going.join(shared, "route").select(
            "path", F.concat("route", F.lit("/"), step).alias("route"),
            F.when(few, F.slice(rest, 1, 0)).otherwise(F.slice(rest, F.lit(2), F.size(rest))).alias("rest")))
    found = settled[0]
    for part in settled[1:]:
        found = found.unionByName(part)
    return found


def route_performance(silver: DataFrame, routes: DataFrame) -> DataFrame:
    """Endpoints, requests, clients, exact p95 latency and server-error rate per route.

    Requests are counted per endpoint and client, and per endpoint and latency, before they
    meet their routes, so that a busy path doesn't send all its rows to one task.
    """
    def by_route(*keys: str, **measures: Column) -> DataFrame:
        counted = silver.groupBy("endpoint", *keys).agg(*[measure.alias(name) for name, measure in measures.items()])
        return counted.withColumn("path", path_of("endpoint")).join(routes, "path").groupBy("route")

    clients = by_route("ip_address", requests=n(), errors=cnt(F.col("status_category") == EXTENDED.server_error)).agg(
        F.count_distinct("endpoint").alias("distinct_endpoints"),
        F.sum("requests").alias("total_requests"),
        F.count_distinct("ip_address").alias("distinct_clients"),
        ratio_pct(F.sum("errors"), F.sum("requests")).alias("error_rate"),
    )
    latencies = by_route("response_time_ms", requests=n()).agg(
        F.percentile("response_time_ms", F.lit(0.95), F.col("requests")).alias("p95_response_time"))
    return clients.join(latencies, "route").select(
        "route", "distinct_endpoints", "total_requests", "distinct_clients", "p95_response_time", "error_rate")
