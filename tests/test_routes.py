"""Routes against a plain loop over all beginnings.  All paths are made up for the tests."""

import random
from collections import defaultdict

import numpy as np
import pytest

from logbeam.operators.clean import clean_extended
from logbeam.operators.routes import find_routes
from logbeam.plans import queries
from logbeam.sources.tables import read_request_log
from logbeam.sources.workspace import stored_table


def plain_routes(paths, most):
    routes = {path: [] for path in paths}
    for at in range(max(path.count("/") for path in paths) + 1):
        children = defaultdict(set)
        for path, route in routes.items():
            if at <= path.count("/"):
                children[tuple(route)].add(path.split("/")[at])
        for path, route in routes.items():
            if at <= path.count("/"):
                wide = len(children[tuple(route)]) > most
                route.append("*" if wide else path.split("/")[at])
    return {path: "/".join(route) for path, route in routes.items()}


def test_routes_equal_a_plain_loop(spark):
    draw = random.Random(2)
    paths = {"", "/", "//", "*", "/*", "home", "/api/users/", "/deep" + "/x" * 300}
    paths |= {f"/api/users/{draw.randrange(30)}/{draw.choice(['orders', 'cart', draw.randrange(99)])}" for _ in range(200)}
    paths |= {"/" + "/".join(draw.choice("abcdef") for _ in range(draw.randrange(1, 5))) for _ in range(200)}
    table = spark.createDataFrame([(path,) for path in paths], "path string")
    found = find_routes(table, lambda step: stored_table(spark, "routes", step), max_children=5)
    assert {r.path: r.route for r in found.collect()} == plain_routes(paths, 5)


def test_measures_per_route(spark, sf001):
    rows = clean_extended(read_request_log(spark, sf001)).select(
        "endpoint", "ip_address", "response_time_ms", "status_category").collect()
    routes = plain_routes({r.endpoint.split("?")[0] for r in rows}, 50)
    groups = defaultdict(list)
    for r in rows:
        groups[routes[r.endpoint.split("?")[0]]].append(r)
    got = {r.route: r for r in queries.route_performance(spark, sf001).collect()}
    assert got.keys() == groups.keys()
    for route, members in groups.items():
        r, known = got[route], [m.response_time_ms for m in members if m.response_time_ms is not None]
        assert (r.total_requests, r.distinct_endpoints, r.distinct_clients) == (
            len(members), len({m.endpoint for m in members}), len({m.ip_address for m in members}))
        assert r.p95_response_time == (pytest.approx(np.percentile(known, 95)) if known else None)
        assert r.error_rate == pytest.approx(100 * sum(m.status_category == "SERVER_ERROR" for m in members) / len(members))
