"""Ingestion of JSON log lines landed under ``year=YYYY/month=MM`` folders.

Each line should hold one JSON object with the nine extended fields.  Lines
are parsed once into Spark's variant type (``try_parse_json``: a malformed
line gives NULL instead of failing the job); every field is then taken only
when its JSON type is the expected one, so ``"200"`` in an integer field or a
number in a text field becomes NULL rather than being coerced.  Key lookups
are exact and case-sensitive.  All of it is built-in expressions inside
whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logbeam.functions.measures import with_scalar
from logbeam.functions.timefeatures import parse_iso_utc

# The nine fields every landed record should carry, in layout order.
EXPECTED_KEYS = (
    "log_id",
    "ip_address",
    "timestamp",
    "endpoint",
    "status_code",
    "response_time_ms",
    "user_agent",
    "country",
    "bytes_sent",
)
TEXT_FIELDS = ("log_id", "ip_address", "endpoint", "user_agent", "country")
INT_FIELDS = ("status_code", "response_time_ms", "bytes_sent")

INT32_MIN, INT32_MAX = -(2**31), 2**31 - 1
# Epoch seconds Spark timestamps can hold (years 0001 to 9999).
EPOCH_SECONDS_MIN, EPOCH_SECONDS_MAX = -62_135_596_800, 253_402_300_799

INGESTED_COLUMNS = EXPECTED_KEYS + ("year", "month")


def _field(v: Column, key: str) -> Column:
    return F.try_variant_get(v, f"$.{key}", "variant")


def _json_type(v: Column) -> Column:
    return F.schema_of_variant(v)


def _text(v: Column, key: str) -> Column:
    f = _field(v, key)
    return F.when(_json_type(f) == "STRING", F.try_variant_get(f, "$", "string"))


def _int32(v: Column, key: str) -> Column:
    f = _field(v, key)
    n = F.try_variant_get(f, "$", "bigint")
    return F.when((_json_type(f) == "BIGINT") & n.between(INT32_MIN, INT32_MAX), n.cast("int"))


def _event_time(v: Column) -> Column:
    f = _field(v, "timestamp")
    secs = F.try_variant_get(f, "$", "bigint")
    return (
        F.when(_json_type(f) == "STRING", parse_iso_utc(F.try_variant_get(f, "$", "string")))
        .when(
            (_json_type(f) == "BIGINT") & secs.between(EPOCH_SECONDS_MIN, EPOCH_SECONDS_MAX),
            F.timestamp_seconds(secs),
        )
    )


def parsed_line(body: str) -> Column:
    """The line's JSON value, or null unless the line is one complete value.

    The parser stops after the first value, so the line is parsed as the first
    item of an array whose second is the line's hash: anything else in the line
    would stand between them.  An object that repeats a key is ambiguous and
    counts as malformed.
    """
    mark = F.xxhash64(body)
    pair = F.try_parse_json(F.concat(F.lit("["), F.col(body), F.lit(","), mark.cast("string"), F.lit("]")))
    return F.when(F.try_variant_get(pair, "$[1]", "bigint") == mark, F.try_variant_get(pair, "$[0]", "variant"))


def _is_object(v: Column) -> Column:
    return F.coalesce(_json_type(v).startswith("OBJECT"), F.lit(False))


def _usable(v: Column) -> Column:
    return _is_object(v) & F.coalesce(_text(v, "log_id") != "", F.lit(False))


def typed_lines(lines: DataFrame, extra_text: Sequence[str] = ()) -> DataFrame:
    """Every line with its typed fields and flags, in one projection.

    ``extra_text`` names further keys whose text is kept, each in a column of that name.

    Keeping all uses of the parsed value in a single projection lets Spark's
    subexpression elimination parse each line once per projection.
    """
    v = parsed_line("body")
    return lines.select(
        "file_path",
        "line_no",
        "body",
        _text(v, "log_id").alias("log_id"),
        _text(v, "ip_address").alias("ip_address"),
        _event_time(v).alias("timestamp"),
        _text(v, "endpoint").alias("endpoint"),
        _int32(v, "status_code").alias("status_code"),
        _int32(v, "response_time_ms").alias("response_time_ms"),
        _text(v, "user_agent").alias("user_agent"),
        _text(v, "country").alias("country"),
        _int32(v, "bytes_sent").alias("bytes_sent"),
        F.col("year").cast("int").alias("year"),
        F.col("month").cast("int").alias("month"),
        _is_object(v).alias("_is_object"),
        _usable(v).alias("_usable"),
        *[_text(v, key).alias(key) for key in extra_text],
    )


def ingest_json_lines(lines: DataFrame) -> DataFrame:
    """Typed extended rows from landed lines (file_path, line_no, year, month, body).

    A line is usable when it is one JSON object whose ``log_id`` is a
    non-empty string; every usable line gives a row (re-delivered lines too).
    """
    return usable_rows(typed_lines(lines))


def usable_rows(typed: DataFrame, extra_text: Sequence[str] = ()) -> DataFrame:
    """The typed log rows of the usable lines of ``typed_lines`` output."""
    return typed.filter(F.col("_usable")).select(*INGESTED_COLUMNS, *extra_text)


def quarantined_lines(flagged: DataFrame) -> DataFrame:
    """Unusable lines, with the reason, from lines carrying ``_is_object`` and ``_usable`` flags."""
    reason = (
        F.when(F.col("body").rlike(r"^\s*$"), F.lit("blank"))
        .when(~F.col("_is_object"), F.lit("malformed"))
        .otherwise(F.lit("missing_log_id"))
    )
    return flagged.filter(~F.col("_usable")).select(
        "file_path", F.col("line_no").cast("int").alias("line_no"), reason.alias("reason"), "body"
    )


def quarantine_json_lines(lines: DataFrame) -> DataFrame:
    """Lines that cannot become log rows, with ``reason`` blank, malformed or missing_log_id."""
    v = parsed_line("body")
    return quarantined_lines(
        lines.select("file_path", "line_no", "body", _is_object(v).alias("_is_object"), _usable(v).alias("_usable"))
    )


def json_schema_drift(lines: DataFrame, expected=EXPECTED_KEYS) -> DataFrame:
    """Top-level keys of the parsable lines against the expected fields.

    One row per key seen in any parsable line plus one per expected key;
    ``line_count`` lines carry it (also with a null value), ``missing_count``
    parsable lines lack it.
    """
    spark = lines.sparkSession
    objects = lines.filter(_is_object(parsed_line("body")))
    seen = (
        objects.select(F.explode(F.array_distinct(F.json_object_keys("body"))).alias("key_name"))
        .groupBy("key_name")
        .agg(F.count(F.lit(1)).alias("line_count"))
    )
    wanted = spark.createDataFrame([(k,) for k in expected], "key_name string")
    total = objects.agg(F.count(F.lit(1)).alias("lines"))
    return (
        with_scalar(seen.join(wanted, "key_name", "full"), total, "_total")
        .withColumn("_parsable", F.col("_total.lines"))
        .select(
            "key_name",
            F.coalesce("line_count", F.lit(0).cast("bigint")).alias("line_count"),
            (F.col("_parsable") - F.coalesce("line_count", F.lit(0).cast("bigint"))).alias("missing_count"),
            F.col("key_name").isin(*expected).alias("is_expected"),
        )
    )


def read_landing_lines(spark: SparkSession, landing_root: str, relative_to: str | None = None) -> DataFrame:
    """Read landed files under ``<landing_root>/year=*/month=*/`` as numbered lines.

    Each file is read whole (files are cut per arrival hour, so a file is a
    bounded unit of work) and split into 1-based numbered lines; a final
    newline does not make an extra empty line.  ``year`` and ``month`` come
    from the folder names.  ``file_path`` is made relative to ``relative_to``
    when given.
    """
    root = landing_root.rstrip("/")
    files = (
        spark.read.option("basePath", root)
        .text(f"{root}/year=*/month=*/*", wholetext=True)
        .select(
            F.col("_metadata.file_path").alias("file_path"),
            F.col("year").cast("int").alias("year"),
            F.col("month").cast("int").alias("month"),
            F.regexp_replace("value", r"\n$", "").alias("text"),
        )
    )
    if relative_to is not None:
        prefix = relative_to.rstrip("/") + "/"
        files = files.withColumn(
            "file_path",
            F.when(F.col("file_path").contains(prefix), F.substring_index("file_path", prefix, -1)).otherwise(
                F.col("file_path")
            ),
        )
    return files.select(
        "file_path",
        F.posexplode(F.split("text", "\n", -1)).alias("pos", "body"),
        "year",
        "month",
    ).select("file_path", (F.col("pos") + 1).cast("int").alias("line_no"), "year", "month", "body")


JSON_INGESTED_SCHEMA = T.StructType(
    [
        T.StructField("log_id", T.StringType()),
        T.StructField("ip_address", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("endpoint", T.StringType()),
        T.StructField("status_code", T.IntegerType()),
        T.StructField("response_time_ms", T.IntegerType()),
        T.StructField("user_agent", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("bytes_sent", T.IntegerType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
    ]
)


def read_json_logs(spark: SparkSession, landing_root: str, schema: T.StructType | None = None) -> DataFrame:
    """Read landed JSON files directly with Spark's JSON reader and a fixed schema.

    ``year`` and ``month`` come from the folder names.  Spark's reader coerces
    values to the declared types (a number in a text field becomes its text),
    so use ``read_landing_lines`` with ``ingest_json_lines`` when type
    mismatches must become NULL and unusable lines must be quarantined.
    """
    from logbeam.schema import EXTENDED_LOG_SCHEMA

    root = landing_root.rstrip("/")
    fields = (schema or EXTENDED_LOG_SCHEMA).fields
    full = T.StructType(
        [T.StructField(f.name, f.dataType, True) for f in fields]
        + [T.StructField("year", T.IntegerType()), T.StructField("month", T.IntegerType())]
    )
    return spark.read.schema(full).option("basePath", root).option("mode", "PERMISSIVE").json(
        f"{root}/year=*/month=*/*"
    )
