"""Top-k within groups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def slowest_requests(silver: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` slowest requests of each endpoint, keeping ties at the boundary.

    ``rank() <= k`` is planned with a partial window-group limit before the
    shuffle: each map task forwards at most its own top-k (plus ties) per
    endpoint, so even an endpoint with a third of all rows shuffles little.
    """
    w = Window.partitionBy("endpoint", "endpoint_type").orderBy(F.desc("response_time_ms"))
    return (
        silver.filter(F.col("response_time_ms").isNotNull())
        .withColumn("latency_rank", F.rank().over(w))
        .filter(F.col("latency_rank") <= k)
        .select(
            "endpoint",
            "endpoint_type",
            F.col("latency_rank").cast("int").alias("latency_rank"),
            "log_id",
            "ip_address",
            "timestamp",
            "response_time_ms",
            "status_code",
        )
    )
