"""Log rows without client addresses, for readers outside the company."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logbeam.functions.measures import with_scalar
from logbeam.schema import EXTENDED_DERIVED

SHARED_COLUMNS = ("client_token", "timestamp", "endpoint", "status_code", "response_time_ms", "country", "bytes_sent",
                  *[name for name in EXTENDED_DERIVED.names if name != "processed_at"])
HASH_BLOCK = 64


def with_client_token(rows: DataFrame, secret: bytes) -> DataFrame:
    """Add ``client_token``, the HMAC-SHA256 of ``ip_address`` under ``secret``, as hex digits.

    The key comes from a one-row table, not from literals, so query plans, and logs
    that hold them, don't show it.
    """
    if not secret:
        raise ValueError("the secret must not be empty")
    key = (hashlib.sha256(secret).digest() if len(secret) > HASH_BLOCK else secret).ljust(HASH_BLOCK, b"\0")
    pads = [bytearray(byte ^ mask for byte in key) for mask in (0x36, 0x5C)]
    keyed = with_scalar(rows, rows.sparkSession.createDataFrame([pads], "inner binary, outer binary"), "_key")
    inner = F.sha2(F.concat("_key.inner", F.col("ip_address").cast("binary")), 256)
    return keyed.withColumn("client_token", F.sha2(F.concat("_key.outer", F.unhex(inner)), 256)).drop("_key")


def shareable_rows(silver: DataFrame, secret: bytes) -> DataFrame:
    """Cleaned rows with a token for the client, without query strings and without ids, agents and arrival times."""
    path = F.substring_index("endpoint", "?", 1)
    return with_client_token(silver, secret).withColumn("endpoint", path).select(*SHARED_COLUMNS)
