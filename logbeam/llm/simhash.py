"""Near-duplicate documents by SimHash.

A bit of a document's fingerprint is set if it is set in more than half of the
hashes of its word shingles.  Fingerprints that differ in few bits agree in one
of a few more blocks of bits, so only those that share a block meet; there a
hierarchical index in Gray order finds the links.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logbeam.llm.components import connected_components
from logbeam.llm.gray_index import linked_groups
from logbeam.llm.worker_memory import returns_memory
from logbeam.sources.workspace import stored_table

SHINGLE_WORDS, MOST_BITS = 4, 4
#: Different fingerprints that meet in one cell; larger cells are searched part against part.
CELL_ROWS = 200_000


def simhash(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """The fingerprint as a signed 64-bit number; zero for a text without words."""
    from xxhash import xxh64_intdigest

    found = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not found:
        return 0
    joined = b" ".join(found)
    ends = list(accumulate(len(w) + 1 for w in found))
    starts = [0, *ends]
    spans = zip(starts, (e - 1 for e in ends[words - 1 :])) if len(found) >= words else [(0, len(joined))]
    hashes = np.array([xxh64_intdigest(joined[a:b], 42) for a, b in spans], "<u8")
    bits = np.unpackbits(hashes.view("u1").reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype="i8")
    return int(np.packbits(2 * bits > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint(text: str | Column, words: int = SHINGLE_WORDS) -> Column:
    @F.pandas_udf("long")
    @returns_memory
    def hashed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([simhash(t, words) for t in texts], dtype="int64")

    return hashed(text)


def fingerprint_links(prints: DataFrame, most_bits: int = MOST_BITS, cell_rows: int = CELL_ROWS) -> DataFrame:
    """Links ``a``, ``b`` that connect all ``node`` s whose ``print`` s differ in at most ``most_bits`` bits.

    ``prints`` holds each fingerprint once.  Cut into ``most_bits`` + 1 blocks, two
    such fingerprints agree in one block at least.
    """
    edges = [round(i * 64 / (most_bits + 1)) for i in range(most_bits + 2)]
    blocks = F.array(*[
        F.struct(F.lit(i).alias("block"), F.shiftrightunsigned("print", a).bitwiseAND((1 << (b - a)) - 1).alias("bits"))
        for i, (a, b) in enumerate(zip(edges, edges[1:]))
    ])
    cells = prints.select("node", "print", F.inline(blocks))
    large = cells.groupBy("block", "bits").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > cell_rows)
    large = large.select("block", "bits", F.ceil(F.col("n") / cell_rows).alias("parts"))
    parts = F.coalesce("parts", F.lit(1))
    own, other = F.pmod(F.xxhash64("print"), parts), F.col("other")
    dealt = (
        cells.join(large, ["block", "bits"], "left")
        .select("*", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)).alias("other"))
        .select("node", "print", F.xxhash64("block", "bits", F.least(own, other), F.greatest(own, other)).alias("cell"))
    )

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if rows := list(batches):
            node, prints, cell = (np.concatenate([b.column(i).to_numpy() for b in rows]) for i in range(3))
            order, root = linked_groups(cell, prints.view("u8"), most_bits)
            node, linked = node[order], root != np.arange(len(root))
            yield pa.record_batch({"a": node[linked], "b": node[root[linked]]})

    return dealt.repartition("cell").mapInArrow(link, "a long, b long")


def near_duplicates(spark: SparkSession, documents: DataFrame, words: int = SHINGLE_WORDS,
                    most_bits: int = MOST_BITS, keep: tuple[str, ...] = ()) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` for every row, and the columns to ``keep``.

    Documents are linked if their fingerprints differ in at most ``most_bits``
    bits; ``component_id`` is the smallest ``doc_id`` that links lead to, the
    document's own included.  Null texts and those without words have
    fingerprint zero, linked like any other.  Copies share one fingerprint,
    which takes part in the search once.  A row without ``doc_id`` links no
    others; it has the ``component_id`` of documents with its fingerprint, or
    null if there are none.
    """
    hashed = stored_table(spark, "fingerprints",
                          documents.select("doc_id", *keep, fingerprint("text", words).alias("print")))
    prints = hashed.filter("doc_id is not null").groupBy("print").agg(F.min("doc_id").alias("node"))
    smallest = connected_components(spark, fingerprint_links(prints, most_bits))
    classes = prints.join(smallest, "node", "left").select(
        F.col("print").alias("_print"), F.coalesce("component", "node").alias("component_id"))
    return hashed.join(classes, F.col("print") == F.col("_print"), "left").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id", *keep)
