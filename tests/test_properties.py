"""Generated-input checks: strict text-time parsing against Python's calendar, and
exact half-up rounding of percentages against Python's decimal arithmetic."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from logbeam.functions.timefeatures import parse_strict_utc, utc_date, utc_hour, utc_weekday

fields = st.tuples(
    st.integers(1000, 9999),  # year
    st.integers(0, 13),  # month, including impossible values
    st.integers(0, 32),  # day
    st.integers(0, 25),  # hour
    st.integers(0, 61),  # minute
    st.integers(0, 61),  # second
)


def expected(y, mo, d, h, mi, s):
    try:
        return dt.datetime(y, mo, d, h, mi, s)
    except ValueError:
        return None


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(fields, min_size=50, max_size=200))
def test_parser_matches_python_calendar(spark, values):
    texts = [f"{y:04d}-{mo:02d}-{d:02d} {h:02d}:{mi:02d}:{s:02d}" for y, mo, d, h, mi, s in values]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    parsed = parse_strict_utc(F.col("s"))
    got = df.select(
        "s",
        F.unix_micros(parsed).alias("us"),
        utc_hour(parsed).alias("h"),
        utc_weekday(parsed).alias("w"),
        utc_date(parsed).alias("d"),
    ).collect()
    epoch = dt.datetime(1970, 1, 1)
    for row, v in zip(sorted(got, key=lambda r: r.s), sorted(zip(texts, values))):
        want = expected(*v[1])
        if want is None:
            assert row.us is None, row.s
        else:
            assert row.us == (want - epoch) // dt.timedelta(microseconds=1), row.s
            assert row.h == want.hour and row.d == want.date()
            assert row.w == want.isoweekday() % 7 + 1  # 1 = Sunday


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.integers(1, 10**12), st.integers(0, 10**12)), min_size=50, max_size=200))
def test_half_up_percentage_is_exact(spark, pairs):
    from decimal import ROUND_HALF_UP, Decimal

    from logbeam.functions.measures import round_half_up_pct

    rows = [(min(c, n), n) for n, c in pairs]
    df = spark.createDataFrame(rows, "c long, n long")
    got = df.select("c", "n", round_half_up_pct("c", "n").alias("r")).collect()
    for r in got:
        exact = Decimal(100 * r.c) / Decimal(r.n)
        want = exact.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        assert r.r == float(want), (r.c, r.n)
