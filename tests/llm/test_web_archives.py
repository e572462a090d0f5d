"""WARC archives written and read back, whole and in small ranges of bytes."""

import gzip
import hashlib
import io
import os
import random

from logbeam.llm.web_archives import archived_pages, parsed, read_archives, records_between


def made_up_pages():
    """Pages with equal payloads, short ones, missing parts and control characters; made up for the test."""
    rng = random.Random(4)
    long = ["<p>" + "".join(rng.choices("abcdé\n<>\0", k=300)) + str(i) for i in range(20)]
    rows = [(i, f"http://example.com/{i}", rng.choice(long)) for i in range(200)]
    rows += [(300, None, None), (301, "http://example.com/a\r\nX: 1", ""), (302, "u", "short"), (303, "u", "short")]
    return rows + [(None, "http://example.com/none", long[0]), (304, "u", "x" * 100), (304, "u", "x" * 100), (305, "u", "x" * 100)]


def expected(rows):
    first, out = {}, []
    for page_id, _, html in rows:
        if page_id is not None and len((html or "").encode()) >= 100:
            first[html] = min(first.get(html, page_id), page_id)
    for page_id, _, html in rows:
        data = (html or "").encode()
        refers = first.get(html) if page_id is not None and first.get(html) != page_id else None
        out.append((page_id, len(data), hashlib.sha256(data).hexdigest(), "response" if refers is None else "revisit", refers))
    return sorted(out, key=str)


def test_pages_come_back(spark, tmp_path):
    rows = made_up_pages()
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)
    for split_bytes in (64_000_000, 500):
        found = archived_pages(spark, pages, str(tmp_path / str(split_bytes)), split_bytes=split_bytes)
        assert sorted(map(tuple, found.collect()), key=str) == expected(rows)


def test_files_are_gzip_with_a_record_each(spark, tmp_path):
    big = "".join(random.Random(1).choices("ab", k=17_000_000))  # too large to end in a zero byte
    rows = [(1, "u", "x" * 200), (2, "u", big), (3, "u", "y" * 200), (4, "u", "x" * 200)]
    archived_pages(spark, spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1), str(tmp_path / "a"))
    files = [tmp_path / "a" / name for name in os.listdir(tmp_path / "a") if name.startswith("part")]
    whole = b"".join(gzip.decompress(file.read_bytes()) for file in files)
    assert whole.count(b"WARC/1.1\r\n") == 4 and whole.count(b"x" * 200) == 1 and big.encode() in whole


def test_other_members_and_damage_are_passed_over():
    records = [b"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:x:%d>\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n" % i for i in range(5)]
    packed = [gzip.compress(r) for r in records]
    # Made up: a first byte sequence alone, a member that is no record, and a record cut short.
    data = packed[0] + b"\x1f\x8b\x08 no member" + packed[1] + gzip.compress(b"other") + packed[2] + packed[3][:30] + packed[4]
    for size in (1, 7, 50, len(data)):
        found = [r for at in range(0, len(data), size) for r in records_between(io.BytesIO(data), at, at + size)]
        assert found == [records[i] for i in (0, 1, 2, 4)]
    assert parsed(records[1]) == ("resource", "<urn:x:1>", None, None, None, None, b"abc")


def test_no_pages(spark, tmp_path):
    pages = spark.createDataFrame([], "page_id long, url string, html string, payload_digest string")
    assert archived_pages(spark, pages, str(tmp_path / "none")).collect() == []
    assert read_archives(spark, str(tmp_path / "none")).collect() == []
