"""Search terms in whatever spelling.  All rows are made up for the tests."""

from logbeam.operators.audience import client_peak_rates, search_term_counts, search_terms_from
from logbeam.operators.clean import clean_extended
from tests.rows import extended_logs, ts


def silver(spark, rows):
    return clean_extended(extended_logs(spark, rows))


def test_search_terms_in_any_spelling(spark):
    expected = {
        "/shop?q=Red+Shoes": "red shoes", "/shop?page=2&q=red%20shoes&q=hat": "red shoes", "/s?q=%20RED%09%0Ashoes+": "red shoes",
        "/s?q=caf%C3%A9": "café", "/s?q=CAF%c3%89": "café", "/s?q=cafe": "cafe", "/s?q=1%2B1=2": "1+1=2",
        "/s?q=50%+off%21": "50% off%21", "/s?q=%C3+a%21": "%c3 a%21", "/s?q=%-1": "%-1", "/s?q=a?b": "a?b",
        "/s?q=%EF%BF%BD": "�", "/s?q=%E2%EF%BF%BD": "%e2%ef%bf%bd",
        "/s?q=": None, "/s?q&q=x": None, "/s?Q=x": None, "/s?qq=x": None, "/q=x": None, "/s?q=+%20": None,
    }
    rows = [("10.1.0.7", "2025-03-04 21:15:40", e, 200, 1, "Lynx/2.9") for e in expected]
    for endpoint, row in zip(expected, rows):
        assert [r.search_term for r in search_term_counts(silver(spark, [row])).collect()] == (
            [expected[endpoint]] if expected[endpoint] else []), endpoint
    found = {r.search_term: r for r in search_terms_from(search_term_counts(silver(spark, rows))).collect()}
    assert (found["red shoes"].search_count, found["red shoes"].distinct_clients) == (3, 1)
    assert abs(sum(r.share_pct for r in found.values()) - 100) < 1e-9


def test_peak_spans_cross_clock_minutes(spark):
    times = ["21:00:00", "21:00:50", "21:01:10", "21:01:49", "21:01:50", "21:05:00"]
    rows = [("10.1.0.7", f"2025-03-04 {t}", "/", 200, 1, "Lynx/2.9") for t in times]
    (row,) = client_peak_rates(silver(spark, rows)).collect()
    assert (row.peak_requests, row.total_requests) == (3, 6)
    assert row.peak_start.timestamp() == ts("2025-03-04 21:00:50").timestamp()
