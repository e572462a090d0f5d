"""Running Spark SQL over the cleaned rows.

Registers the cleaned rows as a session view (``web_logs`` by default) so
analysts can write reports in SQL; Catalyst plans them exactly like the
DataFrame operators.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

DEFAULT_VIEW = "web_logs"


def sql_over_logs(silver: DataFrame, sql: str, view: str = DEFAULT_VIEW) -> DataFrame:
    """Expose ``silver`` as the temporary view ``view`` and run ``sql`` against it."""
    silver.createOrReplaceTempView(view)
    return silver.sparkSession.sql(sql)
