"""Phrases whose words belong together, mined by dynamic itemset counting.

The corpus lies in shards that are scanned in turn, over and over.  Words are
counted from the start.  As soon as both parts of a longer phrase (all words but
the last, all but the first) have reached the least count, the phrase is counted
too, from the next shard on until every shard has been scanned once.  So phrases
of several lengths are counted in one scan, and the scans end when no phrase is
left that has shards to go.

A phrase that reaches the least count has its share of it in one shard at least.
Its total starts with the first such shard and is complete when all others have
been scanned; rarer phrases, nearly all that there are, take no space between scans.

Before the phrases that are due in a shard are counted by their words, they are counted by
hash alone, as plain numbers.  Only those whose hash has its share there go on as text, so that
the many rare ones cost little memory.  This is left out where few phrases can be due.

What a scan must know about phrases is broadcast as bit maps of a fixed size.  A bit
set by chance only makes a scan count a phrase for nothing: a total keeps account of its
shards, so none is ever counted twice.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from logbeam.llm.worker_memory import returns_memory
from logbeam.sources.workspace import Scratch

#: Tokens that a task codes, and so counts, together.
CODED_TOKENS = 500_000
#: Size of a bit map, as a power of two: 8 MB.  More speeds up corpora with many millions of frequent phrases.
FILTER_BITS = 26
#: Size of a range of hashes that is counted at once, as a power of two.
RANGE_BITS = 18
#: Due phrases are counted by hash first if those that make them due are more than one in so many words.
MANY = 20
#: Rows that a task hands to Spark at a time.
ROWS = 50_000
UNKNOWN_LANGUAGE = "und"

_ENDS = b".,;:!?\n\x0b\x0c\r"
_ONE_END = bytes.maketrans(_ENDS, b"." * len(_ENDS))
_BUCKET = 32768  # bits in a row of Spark's bitmap functions


def pieces_and_words(text: bytes) -> list[bytes]:
    """The words of a text, lower-cased in A-Z, with a full stop where a piece ends."""
    return text.lower().translate(_ONE_END).replace(b".", b" . ").split()


def coded_texts(documents: DataFrame, shards: int) -> DataFrame:
    """Texts as word numbers: per block of one language its words, their hashes, and the numbers in text order.

    Number 0 ends a piece.  Blocks are dealt to ``shards`` in turn.
    """

    @returns_memory
    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made = count(TaskContext.get().partitionId())
        numbers: dict[str, defaultdict[bytes, int]] = {}
        parts: dict[str, list[np.ndarray]] = defaultdict(list)
        sizes: dict[str, int] = defaultdict(int)

        def block(lang: str) -> pa.RecordBatch:
            known, ids = list(numbers.pop(lang)), np.concatenate(parts.pop(lang))
            start = zlib.crc32(lang.encode())
            hashes = np.fromiter((zlib.crc32(word, start) for word in known), "<u4", len(known))
            sizes.pop(lang)
            words = pa.array([known], pa.list_(pa.binary())).cast(pa.list_(pa.string()))
            return pa.record_batch(
                [pa.array([next(made) % shards], pa.int32()), [lang], [int(np.count_nonzero(ids))], words,
                 [hashes.tobytes()], [ids.tobytes()]], ["shard", "lang", "n_words", "words", "hashes", "ids"])

        for batch in batches:
            for row in zip(*batch.columns):
                lang, text = (value.as_py() for value in row)
                if lang not in numbers:
                    numbers[lang] = defaultdict(count().__next__, {})
                    numbers[lang][b"."]
                words = [b".", *pieces_and_words(text)]
                parts[lang].append(np.fromiter(map(numbers[lang].__getitem__, words), "<i4", len(words)))
                sizes[lang] += len(words)
                if sizes[lang] >= CODED_TOKENS:
                    yield block(lang)
            if sum(sizes.values()) >= 2 * CODED_TOKENS:  # many languages
                yield from [block(lang) for lang in list(sizes)]
        yield from [block(lang) for lang in list(sizes)]

    return documents.select(
        F.coalesce("lang", F.lit(UNKNOWN_LANGUAGE)).alias("lang"), F.coalesce("text", F.lit("")).cast("binary").alias("text")
    ).mapInArrow(code, "shard int, lang string, n_words long, words array<string>, hashes binary, ids binary")


def place(hashes: np.ndarray, bits: int = FILTER_BITS) -> np.ndarray:
    """Where phrases with these hashes stand in a map of ``2 ** bits`` places."""
    return (hashes * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - bits)


def bit_at(bits: np.ndarray, places: np.ndarray) -> np.ndarray:
    return (bits[places >> np.uint64(3)] >> (places & np.uint64(7)).astype("u1")) & 1 == 1


def phrases_at(ids: np.ndarray, at: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct phrases of ``size`` words among those that start ``at``: the index of one start and the number of each."""
    known, code = np.int64(ids.max()) + 1, ids[at].astype("i8")
    for word in range(1, size):
        code = code * known + ids[at + word]
        if word < size - 1:
            code = np.unique(code, return_inverse=True)[1]
    _, first, number = np.unique(code, return_index=True, return_counts=True)
    return first, number


def open_phrases(ids: np.ndarray, hashes: np.ndarray, maps: np.ndarray, longest: int, all_words: bool,
                 ) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Size, starts, hashes and due-ness of the phrases in a block whose parts have reached the least count.

    ``maps`` tell which phrases have reached it and which have done so lately.
    A phrase is due to begin if one of its parts has reached it lately.
    """
    reached, recent = maps[:2]
    word_hash, at = hashes.astype("u8"), np.flatnonzero(ids)
    grown, due = word_hash[ids[at]], np.full(len(at), all_words)
    for size in range(1, longest + 1):
        yield size, at, grown, due
        if size < longest:
            places = place(grown)
            alive = bit_at(reached, places)
            at, grown, new = at[alive], grown[alive], bit_at(recent, places[alive])
            both = np.flatnonzero(np.diff(at) == 1)
            at, due = at[both], new[both] | new[both + 1]
            grown = grown[both] * np.uint64(0xD6E8FEB86659FD93) + word_hash[ids[at + size]]


def block_counts(ids: np.ndarray, hashes: np.ndarray, maps: np.ndarray, shared: np.ndarray | None, longest: int, all_words: bool,
                 ) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Size, starts, places in the bit maps, numbers and due-ness of the phrases to count in a block.

    A phrase counts if it has a total begun, as the last of ``maps`` tells, or if it is due to
    begin and ``shared``, if given, tells that it may have its share of the least count in this shard.
    """
    for size, at, grown, due in open_phrases(ids, hashes, maps, longest, all_words):
        places = place(grown)
        if shared is not None:
            due = due & bit_at(shared, places)
        counts = due | bit_at(maps[2], places)
        if counts.any():
            at, places, due = at[counts], places[counts], due[counts]
            first, number = phrases_at(ids, at, size)
            yield size, at[first], places[first], number, due[first]


@lru_cache(1)
def _maps(packed) -> np.ndarray:
    return np.frombuffer(zlib.decompress(packed.value), "u1").reshape(3, -1)


@lru_cache(1)
def _shared(packed) -> np.ndarray:
    return np.frombuffer(zlib.decompress(packed.value), "u1")


def _numbers(batch: pa.RecordBatch, row: int) -> tuple[np.ndarray, np.ndarray]:
    """The word numbers of a block and the words' hashes."""
    return np.frombuffer(batch["ids"][row].as_buffer(), "<i4"), np.frombuffer(batch["hashes"][row].as_buffer(), "<u4")


def hashes_with_share(blocks: DataFrame, maps: Broadcast, longest: int, all_words: bool, share: int, bits: int) -> DataFrame:
    """Which of the phrases that are due may occur ``share`` times in ``blocks``: ``part bits``, parts of a bit map.

    Occurrences are counted at ``2 ** bits`` places by hash, a range of places at a time.
    """
    size, fold = 1 << RANGE_BITS, 1 << bits - FILTER_BITS

    @returns_memory
    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                for _, _, grown, due in open_phrases(*_numbers(batch, row), _maps(maps), longest, all_words):
                    if not due.any():
                        continue
                    found, n = np.unique(place(grown[due], bits), return_counts=True)
                    parts, starts = np.unique(found >> np.uint64(RANGE_BITS), return_index=True)
                    found, n = (found & np.uint64(size - 1)).astype("<u4"), np.minimum(n, share).astype("<u4")
                    ends = [*starts[1:], len(found)]
                    yield pa.record_batch(
                        [pa.array(parts.astype("i8")), *(pa.array([c[i:j].tobytes() for i, j in zip(starts, ends)], pa.binary())
                                                         for c in (found, n))], ["part", "places", "n"])

    @returns_memory
    def bit_map(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, counts = None, np.zeros(size, "u8")

        def reached() -> Iterator[pa.RecordBatch]:
            found = (counts >= share).reshape(-1, fold).any(axis=1)
            if part is not None and found.any():
                yield pa.record_batch([[part], [np.packbits(found, bitorder="little").tobytes()]], ["part", "bits"])

        for batch in batches:
            for row, of in enumerate(batch["part"].to_pylist()):
                if of != part:
                    yield from reached()
                    part, counts[:] = of, 0
                found, n = (np.frombuffer(batch[c][row].as_buffer(), "<u4") for c in ("places", "n"))
                counts[found] += n
        yield from reached()

    return (blocks.select("hashes", "ids").mapInArrow(places, "part long, places binary, n binary")
            .repartition("part").sortWithinPartitions("part").mapInArrow(bit_map, "part long, bits binary"))


def shard_counts(blocks: DataFrame, maps: Broadcast, shared: Broadcast | None, longest: int, all_words: bool) -> DataFrame:
    """Counts per block of the phrases that are counted at present: ``lang phrase size place n due``."""

    @returns_memory
    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                lang, words, (ids, hashes) = batch["lang"][row].as_py(), batch["words"][row].values, _numbers(batch, row)
                with_share = _shared(shared) if shared else None
                for size, first, places, number, due in block_counts(ids, hashes, _maps(maps), with_share, longest, all_words):
                    for some in np.array_split(np.arange(len(first)), len(first) // ROWS + 1):
                        texts = [words.take(pa.array(ids[first[some] + word])) for word in range(size)]
                        phrases = pc.binary_join_element_wise(*texts, " ") if size > 1 else texts[0]
                        yield rows(lang, phrases, size, places[some], number[some], due[some])

    def rows(lang: str, phrases: pa.Array, size: int, *columns: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch(
            [pa.repeat(lang, len(phrases)), phrases, pa.repeat(pa.scalar(size, pa.int32()), len(phrases)),
             *(pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.bool_())))],
            ["lang", "phrase", "size", "place", "n", "due"])

    return blocks.select("lang", "words", "hashes", "ids").mapInArrow(
        counts, "lang string, phrase string, size int, place long, n long, due boolean")


def _bit_maps(state: DataFrame, step: int, shards: int, longest: int) -> tuple[bytes, int, bool]:
    """The bit maps for the scan after ``step``, compressed, how many occurrences the phrases have that make others
    due in it, and if there is anything left to count.

    Whatever the data, at most three maps of ``FILTER_BITS`` come to the driver.
    """
    lately, maps = 0, np.zeros((3, max(1 << FILTER_BITS - 3, _BUCKET // 8)), "u1")
    part = F.col("size") < longest  # of a longer phrase
    kinds = F.array_compact(F.array(
        F.when(part & F.col("reached").isNotNull(), 0),
        F.when(part & (F.col("reached") > step - shards), 1),
        F.when(F.col("since") > step - shards + 1, 2)))
    rows = state.select("total", F.explode(kinds).alias("kind"), (F.col("place") + 1).alias("place")).groupBy(
        "kind", F.bitmap_bucket_number("place").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits"), F.sum("total").alias("total"))
    for row in rows.collect():
        start = (row["bucket"] - 1) * _BUCKET // 8
        maps[row["kind"], start : start + _BUCKET // 8] = np.frombuffer(row["bits"], "u1")
        lately += row["total"] if row["kind"] == 1 else 0
    return zlib.compress(maps, 1), lately, bool(maps[1:].any())


def _map_of_parts(parts: DataFrame) -> bytes:
    """The whole bit map, compressed; at most one map of ``FILTER_BITS`` comes to the driver."""
    whole = np.zeros(1 << FILTER_BITS - 3, "u1")
    for row in parts.collect():
        start = row["part"] * len(row["bits"])
        whole[start : start + len(row["bits"])] = np.frombuffer(row["bits"], "u1")
    return zlib.compress(whole, 1)


def frequent_phrases(documents: DataFrame, least: int = 30, longest: int = 4, shards: int = 3) -> tuple[DataFrame, DataFrame]:
    """Every phrase of up to ``longest`` words with ``least`` or more occurrences in its language, and words per language.

    Returns ``lang phrase size total`` and ``lang n``.  ``documents`` needs ``text`` and ``lang``;
    a null text is empty, a null language is ``und``, repeated rows count each time.
    """
    spark = documents.sparkSession
    scratch = Scratch(spark, "phrases")
    coded = scratch.store("coded", coded_texts(documents, shards), ("shard",))
    words = coded.agg(F.sum("n_words")).first()[0] or 0
    share, bits = -(-least // shards), max(FILTER_BITS, (2 * words // shards).bit_length())
    state = spark.createDataFrame([],
        "lang string, phrase string, size int, place long, since int, shards long, total long, reached int")
    (maps, lately, going), step = _bit_maps(state, 0, shards, longest), 0
    while step < shards or going:
        step += 1
        shard = (step - 1) % shards
        bit = F.lit(1 << shard).cast("long")
        blocks, known = coded.filter(F.col("shard") == shard), spark.sparkContext.broadcast(maps)
        shared = None
        if step <= shards or lately * MANY > words:
            parts = scratch.store(f"share-{step}", hashes_with_share(blocks, known, longest, step <= shards, share, bits))
            shared = spark.sparkContext.broadcast(_map_of_parts(parts))
            scratch.drop(f"share-{step}")
        counted = shard_counts(blocks, known, shared, longest, step <= shards)
        merged = (
            counted.selectExpr("lang", "phrase", "size", "place", "null since", "0L shards", "0L total", "null reached", "n", "due")
            .unionByName(state.selectExpr("*", "0L n", "false due"))
            .groupBy("lang", "phrase")
            .agg(F.sum("n").alias("n"), *[F.max(c).alias(c) for c in ("due", "size", "place", "since", "shards", "total", "reached")])
            .filter(F.col("since").isNotNull() | (F.col("due") & (F.col("n") * shards >= least)))
            .select("lang", "phrase", "size", "place", F.coalesce("since", F.lit(step)).alias("since"),
                    F.col("shards").bitwiseOR(bit).alias("shards"),
                    (F.col("total") + F.when(F.col("shards").bitwiseAND(bit) == 0, F.col("n")).otherwise(0)).alias("total"), "reached")
            .withColumn("reached", F.coalesce("reached", F.when(F.col("total") >= least, F.lit(step))))
            # All shards have been scanned since its total began: the phrase is rare.
            .filter(F.col("reached").isNotNull() | (F.col("since") > step - shards + 1))
        )
        state = scratch.store(f"counts-{step}", merged)
        known.destroy()
        if shared:
            shared.destroy()
        if step > 1:
            scratch.drop(f"counts-{step - 1}")
        maps, lately, going = _bit_maps(state, step, shards, longest)
    return (state.filter("reached is not null").select("lang", "phrase", "size", "total"),
            coded.groupBy("lang").agg(F.sum("n_words").alias("n")))


def collocations(documents: DataFrame, least: int = 30, longest: int = 4, shards: int = 3, best: int = 2000) -> DataFrame:
    """The ``best`` phrases of two to ``longest`` words of each language by how firmly their words belong together.

    Cut after any of its words, a phrase that occurs ``a`` times has a first part with
    ``l`` and a rest with ``r`` occurrences; its score is 2000000 a / (l + r), rounded
    down, at the cut where that is lowest (the first such cut).  Phrases that mostly,
    in 80 of 100 cases, occur inside one longer phrase are left out.  ``n`` is the number
    of words in the language.  For null and repeated rows see ``frequent_phrases``.
    """
    phrases, words = frequent_phrases(documents, least, longest, shards)
    long = phrases.filter("size > 1")

    part = lambda start, size: F.array_join(F.slice("_words", start, size), " ")
    inner = (
        long.filter("size > 2").withColumn("_words", F.split("phrase", " "))
        .select("lang", "total", "size", "_words", F.explode(F.sequence(F.lit(2), F.col("size") - 1)).alias("_size"))
        .select("lang", "total", "_words", "_size", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("_size") + 1)).alias("_start"))
        .groupBy("lang", part(F.col("_start"), F.col("_size")).alias("phrase")).agg(F.max("total").alias("_outer"))
    )
    exact = lambda c: F.col(c).cast("decimal(19,0)")
    free = long.join(inner, ["lang", "phrase"], "left").filter(
        F.col("_outer").isNull() | (exact("_outer") * 100 < exact("total") * 80)).drop("_outer")

    cut = free.select("*", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    for name, text in (("l", "substring_index(phrase, ' ', k)"), ("r", "substring_index(phrase, ' ', k - size)")):
        known = phrases.select("lang", F.col("phrase").alias("_part"), F.col("total").alias(name))
        cut = cut.withColumn("_part", F.expr(text)).join(known, ["lang", "_part"]).drop("_part")
    scored = cut.withColumn("score", F.expr("cast(total as decimal(19,0)) * 2000000 div (cast(l as decimal(19,0)) + r)"))
    weakest = scored.groupBy("lang", "phrase", F.col("total").alias("a")).agg(F.min(F.struct("score", "k", "l", "r")).alias("_cut"))
    ranked = weakest.select("lang", "phrase", "a", "_cut.*").withColumn("rank", F.row_number().over(
        Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")).cast("long"))
    return ranked.filter(F.col("rank") <= best).join(words, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
