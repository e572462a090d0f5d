"""Aggregate measures shared by the reports.

``n`` counts rows, ``mean_rt`` averages non-NULL latencies, ``cnt(p)`` counts
rows where ``p`` holds and ``pct(p)`` is ``100 * cnt(p) / n`` as a double
(NULL on empty input).  All are built-in aggregates with partial (map-side)
aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def n() -> Column:
    return F.count(F.lit(1))


def mean_rt() -> Column:
    return F.avg("response_time_ms")


def cnt(pred: Column) -> Column:
    return F.count_if(pred)


def pct(pred: Column) -> Column:
    return F.try_divide(F.count_if(pred) * F.lit(100.0), F.count(F.lit(1)))


def ratio_pct(part: Column, whole: Column) -> Column:
    """``100 * part / whole`` as a double for already aggregated counts."""
    return F.try_divide(part * F.lit(100.0), whole)


def bytes_total() -> Column:
    return F.sum("bytes_sent").cast("bigint")


def with_scalar(df, one_row, name: str):
    """Attach the single row of ``one_row`` (a global aggregate) to every row of
    ``df`` as struct column ``name``.

    Planned as a scalar subquery: the one row is computed once and inlined as a
    value, so no join is needed.
    """
    return df.withColumn(name, one_row.select(F.struct(*one_row.columns)).scalar())


def round_half_up_pct(part: str, whole: str) -> Column:
    """``100 * part / whole`` rounded half up to 2 decimals, computed exactly in integers."""
    return F.expr(f"(({part} * 20000 + {whole}) div (2 * {whole})) / 100.0").cast("double")
