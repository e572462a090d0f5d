"""Language identification by rank-order profiles of character n-grams.

A profile lists the most frequent n-grams (one to three letters, words padded
with a space) in order.  A text gets the language from whose profile its own is
least out of place: the sum over its n-grams of the difference between the two
ranks, or the profile's length where the language lacks the n-gram.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logbeam.llm.worker_memory import returns_memory

UNKNOWN = "und"
PROFILE_SIZE = 400
#: Documents of each language that its profile is learned from, about; a hash of doc_id picks them.
TRAINING_DOCUMENTS = 3000
_BITS = 21  # enough for any code point
#: Letters whose n-grams are counted at a time, so that a long text needs little memory.
BLOCK = 250_000


@cache
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def ngram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of the whole text, as numbers in ascending order, and how often each occurs."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), "<u4").astype(np.int64)
    letter = _letters()[codes]
    codes = np.concatenate(([32], np.where(letter, codes, 32), [32]))
    codes = codes[np.concatenate(([True], (codes[1:] != 32) | (codes[:-1] != 32)))]
    blocks = [_block_counts(codes[at : at + BLOCK + 2]) for at in range(0, len(codes), BLOCK)]
    if len(blocks) == 1:
        return blocks[0]
    grams, counts = map(np.concatenate, zip(*blocks))
    grams, place = np.unique(grams, return_inverse=True)
    return grams, np.bincount(place, counts).astype(np.int64)


def _block_counts(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Counts of the n-grams that start in the first ``BLOCK`` of ``codes``."""
    twos = codes[:-1] << _BITS | codes[1:]
    threes = (twos[:-1] << _BITS | codes[2:])[codes[1:-1] != 32]
    ones = codes[:BLOCK]
    return np.unique(np.concatenate((ones[ones != 32], twos[:BLOCK], threes)), return_counts=True)


def most_frequent(text: str, size: int) -> np.ndarray:
    """The text's n-grams by falling frequency, equally frequent ones by code."""
    grams, counts = ngram_counts(text)
    return grams[np.argsort(-counts, kind="stable")[:size]]


def learn_profiles(labelled: DataFrame, documents: int = TRAINING_DOCUMENTS,
                   size: int = PROFILE_SIZE) -> dict[str, list[int]]:
    """Profiles of the values of ``lang`` in rows of ``doc_id``, ``text`` and ``lang``.

    Learns from about ``documents`` rows of each language, or all if it has
    fewer; rows without text or language are left out.  Only the profiles,
    ``size`` numbers for each language, and its number of rows reach the driver.
    """
    known = labelled.filter("lang is not null and text is not null").select("doc_id", "text", "lang")
    sizes = known.groupBy("lang").count().collect()
    if not sizes:
        return {}
    size_of = F.create_map(*[F.lit(x) for row in sizes for x in row])[F.col("lang")]
    chance = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1e6
    chosen = known.filter(chance * size_of < documents).select("lang", "text")

    @returns_memory
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                grams, counts = ngram_counts(" ".join(texts))
                yield pd.DataFrame({"lang": lang, "gram": grams, "n": counts})

    totals = chosen.mapInPandas(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(
        F.sum("n").alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top = totals.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= size)
    profiles: dict[str, list[int]] = {}
    for row in top.orderBy("lang", "rank").select("lang", "gram").collect():
        profiles.setdefault(row["lang"], []).append(row["gram"])
    return profiles


class Profiles:
    """Ranks of all languages' n-grams side by side, so that a text is compared with all at once."""

    def __init__(self, profiles: dict[str, list[int]], size: int):
        self.languages, self.size = sorted(profiles), size
        self.grams = np.unique(np.concatenate([np.array(p, "i8") for p in profiles.values()] + [np.array([-1])]))
        self.ranks = np.full((len(self.grams), len(self.languages)), -1)
        for i, lang in enumerate(self.languages):
            self.ranks[np.searchsorted(self.grams, profiles[lang]), i] = np.arange(len(profiles[lang]))

    def predict(self, text: str | None) -> tuple[str, float]:
        own = most_frequent(text, self.size) if text else ()
        if len(own) == 0 or not self.languages:
            return UNKNOWN, 0.0
        at = np.searchsorted(self.grams, own) % len(self.grams)
        ranks = np.where((self.grams[at] == own)[:, None], self.ranks[at], -1)
        places = np.abs(ranks - np.arange(len(own))[:, None])
        distance = np.where(ranks < 0, self.size, places).sum(axis=0)
        best = int(distance.argmin())
        return self.languages[best], 1.0 - float(distance[best]) / (self.size * len(own))


def predicted_language(text: str | Column, profiles: dict[str, list[int]], size: int = PROFILE_SIZE) -> Column:
    """A struct of ``lang_pred`` and ``score`` for a text column.

    ``score`` is 1 for a text whose profile is the language's own and 0 for one
    that shares no n-gram with it.  A null text, one without letters, and any
    text when no language was learned are ``und`` with score 0.  Languages at
    the same distance go by name.
    """

    @F.pandas_udf("lang_pred string, score double")
    @returns_memory
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        compare = Profiles(profiles, size)
        for texts in batches:
            yield pd.DataFrame([compare.predict(t) for t in texts], columns=["lang_pred", "score"])

    # Spark would predict again for each filter on the result if it took this for deterministic.
    return predict.asNondeterministic()(text)


def is_held_out(doc_id: str | Column) -> Column:
    """A quarter of the documents, by a checksum of their id, never takes part in learning."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2


def identify_languages(documents: DataFrame) -> DataFrame:
    """Add ``held_out``, ``lang_pred`` and ``score`` to every row, learning from the labels of the others."""
    profiles = learn_profiles(documents.filter(~is_held_out("doc_id")))
    return documents.select(
        *[documents[c] for c in documents.columns if c not in ("held_out", "lang_pred", "score")],
        is_held_out("doc_id").alias("held_out"), predicted_language("text", profiles).alias("_language"),
    ).select("*", "_language.*").drop("_language")
