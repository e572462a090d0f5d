"""Data-quality checks and raw-table profiles.

Checks return small result tables (counts and pass flags) instead of raising,
so they can be stored, monitored and compared across runs.  Each is one
aggregate pass over the table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from logbeam.functions import classify
from logbeam.functions.measures import n, ratio_pct
from logbeam.operators.repeats import split_repeats
from logbeam.profiles import EXTENDED, Profile

# Status codes the raw log is expected to carry.
ALLOWED_STATUS_CODES = (200, 201, 301, 400, 404, 500)

# Required layout of the raw extended log: name and Spark type name, in order.
EXTENDED_LAYOUT = (
    ("log_id", "string"),
    ("ip_address", "string"),
    ("timestamp", "timestamp"),
    ("endpoint", "string"),
    ("status_code", "int"),
    ("response_time_ms", "int"),
    ("user_agent", "string"),
    ("country", "string"),
    ("bytes_sent", "int"),
)


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def check_nulls(df: DataFrame) -> DataFrame:
    """NULL and non-NULL counts for every column: one aggregate pass, then unpivoted."""
    cols = df.columns
    counts = df.agg(
        n().alias("__rows"),
        *[F.count(F.col(_quoted(c))).alias(f"__nn{i}") for i, c in enumerate(cols)],
    )
    pairs = ", ".join(f"'{c.replace(chr(39), chr(92) + chr(39))}', __nn{i}" for i, c in enumerate(cols))
    long = counts.selectExpr("__rows", f"stack({len(cols)}, {pairs}) AS (column_name, non_null_count)")
    return long.select(
        "column_name",
        (F.col("__rows") - F.col("non_null_count")).alias("null_count"),
        F.col("non_null_count").cast("bigint"),
    )


def check_unique(df: DataFrame, key: str = "log_id") -> DataFrame:
    """Total rows against distinct ``key`` values."""
    return df.agg(n().alias("total_rows"), F.count_distinct(F.col(key)).alias("distinct_ids")).select(
        "total_rows",
        "distinct_ids",
        (F.col("total_rows") - F.col("distinct_ids")).alias("repeated_rows"),
        (F.col("total_rows") == F.col("distinct_ids")).alias("is_unique"),
    )


def check_allowed_values(df: DataFrame, column: str = "status_code", allowed=ALLOWED_STATUS_CODES) -> DataFrame:
    """Non-NULL values outside ``allowed``; NULL is never counted as outside."""
    c = F.col(column)
    return df.agg(
        F.count(c).alias("checked_rows"),
        F.count_if(c.isNotNull() & ~c.isin(*allowed)).alias("outside_count"),
    ).withColumn("passed", F.col("outside_count") == 0)


def check_range(df: DataFrame, column: str = "response_time_ms", lo: int = 50, hi: int = 6000) -> DataFrame:
    """Non-NULL values below ``lo`` or above ``hi`` (both ends allowed)."""
    c = F.col(column)
    return (
        df.agg(F.count_if(c < lo).alias("below_count"), F.count_if(c > hi).alias("above_count"))
        .withColumn("outside_count", F.col("below_count") + F.col("above_count"))
        .withColumn("passed", F.col("outside_count") == 0)
    )


_SCHEMA_CHECK = T.StructType(
    [
        T.StructField("column_name", T.StringType(), False),
        T.StructField("position", T.IntegerType(), False),
        T.StructField("expected_type", T.StringType(), False),
        T.StructField("actual_type", T.StringType()),
        T.StructField("present", T.BooleanType(), False),
        T.StructField("type_ok", T.BooleanType(), False),
        T.StructField("order_ok", T.BooleanType(), False),
    ]
)


def check_schema(df: DataFrame, layout=EXTENDED_LAYOUT, spark: SparkSession | None = None) -> DataFrame:
    """Compare the table's columns with ``layout``: presence (case-sensitive),
    type and relative order.  Reads only the schema, never the rows."""
    spark = spark or df.sparkSession
    actual = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    expected_names = [name for name, _ in layout]
    present_in_table_order = [c for c in df.columns if c in set(expected_names)]
    present_in_layout_order = [c for c in expected_names if c in actual]
    rows = []
    for pos, (name, typ) in enumerate(layout, start=1):
        present = name in actual
        order_ok = present and (
            present_in_table_order.index(name) == present_in_layout_order.index(name)
        )
        rows.append((name, pos, typ, actual.get(name), present, present and actual[name] == typ, order_ok))
    return spark.createDataFrame(rows, _SCHEMA_CHECK)


def observed_categories(silver: DataFrame) -> DataFrame:
    """Distinct values (as text) of the derived labels, with their row counts.

    Rows are counted per combination of labels first, so only those few are unpivoted.
    """
    combined = silver.groupBy("endpoint_type", "status_category", "performance_class", "is_bot").agg(n().alias("_n"))
    labels = combined.selectExpr(
        "_n",
        "stack(4, 'endpoint_type', endpoint_type, 'status_category', status_category, "
        "'performance_class', performance_class, 'is_bot', CAST(is_bot AS STRING)) AS (column_name, value)",
    )
    return labels.groupBy("column_name", "value").agg(F.sum("_n").alias("row_count"))


def dataset_profile(raw: DataFrame, time_col: str = "timestamp") -> DataFrame:
    """Size and time span of a raw table."""
    return raw.agg(
        n().alias("row_count"),
        F.min(time_col).alias("first_seen"),
        F.max(time_col).alias("last_seen"),
    ).withColumn("column_count", F.lit(len(raw.columns)).cast("int"))


def cleaning_yield(profile_name: str, raw: DataFrame, valid: Column) -> DataFrame:
    """Valid against total rows for one cleaning step, in one pass over ``raw``.

    ``valid`` is the cleaning step's keep condition evaluated on raw rows.
    """
    return raw.agg(F.count_if(valid).alias("valid_rows"), n().alias("total_rows")).select(
        F.lit(profile_name).alias("profile"),
        "valid_rows",
        "total_rows",
        (F.col("total_rows") - F.col("valid_rows")).alias("dropped_rows"),
    )


def status_code_detail(raw: DataFrame, allowed=ALLOWED_STATUS_CODES, profile: Profile = EXTENDED) -> DataFrame:
    """Requests per raw status code, with the category cleaning gives it."""
    sc = F.col("status_code")
    return (
        raw.groupBy("status_code")
        .agg(n().alias("request_count"))
        .select(
            "status_code",
            "request_count",
            classify.status_category(sc, profile).alias("status_category"),
            F.coalesce(sc.isin(*allowed), F.lit(False)).alias("in_allowed_set"),
        )
        .orderBy(F.desc("request_count"), F.asc_nulls_first("status_code"))
    )


def late_arrivals(raw: DataFrame) -> DataFrame:
    """How late rows reach the collector, bucketed; shares of rows with a time."""
    lag = (F.unix_micros("received_at") - F.unix_micros("timestamp")) / F.lit(1_000_000.0)
    bucket = (
        F.when(F.col("lag") < 0, F.lit("negative"))
        .when(F.col("lag") <= 60, F.lit("seconds"))
        .when(F.col("lag") <= 3600, F.lit("minutes"))
        .when(F.col("lag") <= 86400, F.lit("hours"))
        .otherwise(F.lit("days"))
    )
    per_bucket = (
        raw.filter(F.col("timestamp").isNotNull())
        .select(lag.alias("lag"))
        .groupBy(bucket.alias("lateness_bucket"))
        .agg(n().alias("row_count"), F.max("lag").alias("max_lag_seconds"))
    )
    # At most five bucket rows, so a window over all of them is bounded.
    everything = Window.partitionBy()
    return per_bucket.select(
        "lateness_bucket",
        "row_count",
        ratio_pct(F.col("row_count"), F.sum("row_count").over(everything)).alias("share_pct"),
        "max_lag_seconds",
    )


def dedup_logs(raw: DataFrame, key: str = "log_id", order_by: str = "received_at") -> DataFrame:
    """One row per ``key``: the one with the earliest ``order_by``.

    Rows whose key occurs once pass as they are, neither sorted nor shuffled.
    Of the others, the minimum of a struct led by ``order_by`` picks the first
    arrival and breaks exact-time ties by the remaining columns, so the choice
    never depends on partitioning.  It aggregates partially on the map side, so
    a key repeated many times does not overload one task.
    """
    single, several = split_repeats(raw, [key])
    others = [c for c in raw.columns if c not in (key, order_by)]
    first = several.groupBy(key).agg(F.min(F.struct(order_by, *others)).alias("_first"))
    return single.unionByName(
        first.select(*[F.col(key) if c == key else F.col(f"_first.{c}").alias(c) for c in raw.columns]))


def ip_country_conflicts(silver: DataFrame) -> DataFrame:
    """Client addresses seen with two or more normalised country codes."""
    code = F.upper(F.regexp_replace("country", r"^\s+|\s+\z", ""))
    code = F.when(code != "", code)
    per_code = silver.groupBy("ip_address", code.alias("code")).agg(n().alias("rows"))
    coded = F.col("code").isNotNull()
    per_ip = per_code.groupBy("ip_address").agg(
        F.sum("rows").alias("request_count"),
        F.sort_array(F.collect_list("code")).alias("countries"),
        F.sum(F.when(coded, F.col("rows"))).alias("_coded_rows"),
        F.min(F.when(coded, F.struct((-F.col("rows")).alias("neg"), F.col("code").alias("code")))).alias("_top"),
    )
    return (
        per_ip.filter(F.size("countries") >= 2)
        .select(
            "ip_address",
            "countries",
            F.col("request_count").cast("bigint").alias("request_count"),
            F.col("_top.code").alias("top_country"),
            ratio_pct(-F.col("_top.neg"), F.col("_coded_rows")).alias("top_country_pct"),
        )
        .orderBy(F.desc("request_count"), F.asc_nulls_first("ip_address"))
    )


def preview_logs(raw: DataFrame, k: int = 10) -> DataFrame:
    """Any ``k`` rows, unchanged."""
    return raw.limit(k)
