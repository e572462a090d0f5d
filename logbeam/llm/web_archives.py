"""WARC archives of web pages, written and read in parallel.

Every record is a gzip member of its own.  So a file can be read from any byte on:
a task scans its range for the first bytes of a gzip member and takes a candidate
for a record only if it unpacks to a WARC header.  It reads each record that starts
in its range to the end, also beyond the range.
"""

from __future__ import annotations

import datetime as dt
import gzip
import io
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MAGIC = b"\x1f\x8b\x08"
SPLIT_BYTES = 64_000_000
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = ("warc_type string, record_id string, target_uri string, refers_to string, payload_digest string, "
           "content_length long, payload binary")


# ------------------------------------------------------------------------ writing


def with_revisits(pages: DataFrame, payload: str | Column, page_id: str = "page_id", least: int = 100) -> DataFrame:
    """Adds ``payload_digest`` and ``refers_to``, the smallest id with an equal payload, where that is another page.

    Payloads under ``least`` bytes refer to nothing, nor do rows without an id.  Rows that
    share the smallest id are all kept as they are.  Digests are joined, not payloads; the
    join of a payload that very many pages share is split by adaptive execution.
    """
    digested = pages.withColumn("payload_digest", F.sha2(payload, 256))
    known = digested.filter((F.octet_length(payload) >= least) & F.col(page_id).isNotNull())
    first = known.groupBy(F.col("payload_digest").alias("_digest")).agg(F.min(page_id).alias("_first"), F.max(page_id).alias("_last"))
    joined = digested.join(first.filter("_first <> _last"), F.col("payload_digest") == F.col("_digest"), "left")
    return joined.withColumn("refers_to", F.when(F.col("_first") < F.col(page_id), F.col("_first"))).drop("_digest", "_first", "_last")


def response_record(record_id: Column, target_uri: Column, payload: Column, payload_digest: Column, refers_to: Column,
                    date: dt.datetime) -> Column:
    """The bytes of a WARC record with a page as an HTTP response, or of a revisit without payload if it refers to another."""
    line = lambda name, value: F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.octet_length(payload).cast("string"), F.lit("\r\n\r\n"))
    stored = F.when(refers_to.isNull(), payload).otherwise(F.lit(b""))
    head = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(refers_to.isNull(), "response").otherwise("revisit"),
        F.lit(f"\r\nWARC-Date: {date.astimezone(dt.timezone.utc):%Y-%m-%dT%H:%M:%SZ}\r\n"),
        line("WARC-Record-ID", record_id),
        line("WARC-Target-URI", F.replace(F.replace(target_uri, F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))),
        line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), payload_digest)),
        line("WARC-Refers-To", refers_to),
        line("WARC-Profile", F.when(refers_to.isNotNull(), SAME_PAYLOAD)),
        F.lit("Content-Type: application/http;msgtype=response\r\nContent-Length: "),
        (F.octet_length(http) + F.octet_length(stored)).cast("string"), F.lit("\r\n\r\n"))
    return F.concat(head.cast("binary"), http.cast("binary"), stored, F.lit(b"\r\n\r\n"))


@F.pandas_udf(T.BinaryType())
def _member(records: pd.Series) -> pd.Series:
    """Each record as a gzip member without its last byte, where that is zero as in all members under 16 MB."""
    return records.map(lambda record: gzip.compress(record, 6, mtime=0)).map(lambda m: m if m[-1] else m[:-1])


def write_archives(records: DataFrame, record: Column, folder: str) -> None:
    """Write records (WARC bytes) to files in ``folder``, replacing what is there.

    Spark's text writer puts a zero byte after each row: the member's own last byte or
    padding, which gzip allows.  So archives are committed as safely as any table.
    """
    records.select(_member(record).cast("string").alias("value")).write.mode("overwrite").text(folder, lineSep="\0")


# ------------------------------------------------------------------------ reading


def next_magic(file: BinaryIO, start: int, end: int) -> int | None:
    """Where the next gzip member may start from ``start`` on and before ``end``."""
    kept = b""
    file.seek(start)
    while start < end and (data := file.read(min(1 << 16, end + 2 - start - len(kept)))):
        data = kept + data
        if (found := data.find(MAGIC)) >= 0:
            return start + found
        kept = data[-2:]
        start += len(data) - len(kept)
    return None


def record_at(file: BinaryIO, offset: int) -> tuple[bytes, int] | None:
    """The WARC record packed at ``offset`` and where it ends, or None if there is no whole one."""
    file.seek(offset)
    unpack, out, size = zlib.decompressobj(wbits=31), io.BytesIO(), 1 << 12
    try:
        while not unpack.eof:
            if not (data := file.read(size)):
                return None
            out.write(unpack.decompress(data))
            if not out.getbuffer()[:5] == b"WARC/"[: out.tell()]:
                return None
            offset, size = offset + len(data), min(2 * size, 1 << 24)
    except zlib.error:
        return None
    return out.getvalue(), offset - len(unpack.unused_data)


def records_between(file: BinaryIO, start: int, end: int) -> Iterator[bytes]:
    """The records that start in a range of bytes, each read to its end."""
    at = next_magic(file, start, end)
    while at is not None:
        if found := record_at(file, at):
            record, after = found
            yield record
        at = next_magic(file, after if found else at + 1, end)


def _headers(head: bytes) -> dict[bytes, str]:
    lines = (line.partition(b":") for line in head.split(b"\r\n")[1:])
    return {name.lower(): value.strip().decode("utf-8", "replace") for name, _, value in lines}


def parsed(record: bytes) -> tuple:
    """The columns of ``RECORDS`` of one record."""
    head, _, block = record.partition(b"\r\n\r\n")
    warc, http = _headers(head), {}
    block = block[: int(warc.get(b"content-length", len(block)))]
    if warc.get(b"content-type", "").startswith("application/http"):
        head, _, block = block.partition(b"\r\n\r\n")
        http = _headers(head)
    length = http.get(b"content-length", "")
    return (*(warc.get(name) for name in (b"warc-type", b"warc-record-id", b"warc-target-uri", b"warc-refers-to",
                                          b"warc-payload-digest")), int(length) if length.isdecimal() else None, block)


def read_archives(spark: SparkSession, folder: str, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """The records of all files in ``folder``, whose members each hold one record, ``split_bytes`` of a file to a task.

    Gives a row per record: its type, id, address, the record it refers to, payload digest, the
    ``content_length`` its HTTP header states, and ``payload`` (of other than HTTP records, all
    that follows the header).  Damaged records are passed over.  A record that holds another archive
    without packing it further could be taken for several; archives of archives need one split per file.
    Tasks open the files themselves, so ``folder`` must be on a shared disk or in a store that pyarrow knows.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder).select("path", "length")
    ranges = files.filter("length > 0").select("path", F.explode(F.sequence(F.lit(0), F.col("length") - 1, F.lit(split_bytes))).alias("start"))
    schema = pa.schema([(c.split()[0], {"long": pa.int64(), "binary": pa.binary(), "string": pa.string()}[c.split()[1]])
                        for c in RECORDS.split(", ")])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(*(column.to_pylist() for column in batch.columns)):
                store, inner = fs.FileSystem.from_uri(path if "://" in path else path.replace(":/", ":///", 1))
                with store.open_input_file(inner) as opened, io.BufferedReader(opened, 1 << 20) as file:
                    rows, size = [], 0
                    for record in records_between(file, start, start + split_bytes):
                        rows.append(parsed(record))
                        size += len(record)
                        if size > 1 << 23:
                            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)
                            rows, size = [], 0
                    if rows:
                        yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)

    return ranges.repartition(max(1, ranges.count())).mapInArrow(read, RECORDS)


# -------------------------------------------------------------------------- pages


def archived_pages(spark: SparkSession, pages: DataFrame, folder: str, date: dt.datetime | None = None,
                   split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """Write ``pages`` (``page_id url html``) to archives in ``folder`` and tell what these hold, as read back.

    Of pages with equal payloads of 100 bytes or more, only the one with the smallest id keeps its payload;
    the others are ``revisit`` records that refer to it.  A row for each page: ``page_id``, length and SHA-256 of the
    whole payload, ``record_type`` and ``refers_to``.  A null html is empty, a null url is left out, and a row
    without ``page_id`` is always a response.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    urn = lambda c: F.concat(F.lit("<urn:page:"), F.col(c).cast("string"), F.lit(">"))
    known = with_revisits(pages.select("page_id", "url", payload.alias("payload")), F.col("payload"))
    write_archives(known, response_record(urn("page_id"), F.col("url"), F.col("payload"), F.col("payload_digest"),
                                          urn("refers_to"), date or dt.datetime.now(dt.timezone.utc)), folder)
    number = lambda c: F.regexp_extract(c, "^<urn:page:(-?[0-9]+)>$", 1).try_cast("long")
    whole = F.col("warc_type") == "response"
    return read_archives(spark, folder, split_bytes).select(
        number("record_id").alias("page_id"),
        F.when(whole, F.octet_length("payload")).otherwise(F.col("content_length")).cast("long").alias("payload_bytes"),
        F.when(whole, F.sha2("payload", 256)).otherwise(F.substring_index("payload_digest", ":", -1)).alias("payload_digest"),
        F.col("warc_type").alias("record_type"),
        number("refers_to").alias("refers_to"))
