"""Token counts of whole texts by byte-pair merging, without producing token ids.

The symbols of a text stand in a linked list and its mergeable neighbours in a
heap ordered by merge rank.  Popping the lowest rank merges two symbols, so a
text has as many tokens as it had symbols at first, less its merges.  A
character the vocabulary lacks counts as its UTF-8 bytes.

No piece of such a vocabulary continues past a word into the next word's mark,
so words merge independently and the counts of frequent words are remembered.
"""

from __future__ import annotations

import heapq
import re
from functools import cache

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SPACE_MARK = "▁"
REMEMBERED_WORDS = 1_000_000


def merge_ranks(model_path: str) -> dict[str, int]:
    """Rank of every piece of a SentencePiece BPE model; the lowest merges first."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    return {
        model.id_to_piece(i): round(-model.get_score(i))
        for i in range(model.vocab_size())
        if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))
    }


def count_pieces(symbols: str, ranks: dict[str, int]) -> int:
    """Tokens left of ``symbols`` when no neighbours can merge any more."""
    parts = list(symbols)
    tokens = [1 if part in ranks else len(part.encode("utf-8")) for part in parts]
    last = len(parts)
    before, after = list(range(-1, last - 1)), list(range(1, last + 1))
    heap = [(ranks[pair], i, pair) for i in range(last - 1) if (pair := parts[i] + parts[i + 1]) in ranks]
    heapq.heapify(heap)
    count = sum(tokens)
    while heap:
        _, left, pair = heapq.heappop(heap)
        right = after[left]
        if not parts[left] or right == last or parts[left] + parts[right] != pair:
            continue  # one of the two has merged since
        count -= tokens[left] + tokens[right] - 1
        parts[left], parts[right], tokens[left] = pair, "", 1
        after[left] = beyond = after[right]
        if beyond < last:
            before[beyond] = left
            if (grown := pair + parts[beyond]) in ranks:
                heapq.heappush(heap, (ranks[grown], left, grown))
        if (previous := before[left]) >= 0 and (grown := parts[previous] + pair) in ranks:
            heapq.heappush(heap, (ranks[grown], previous, grown))
    return count


class WordCounts(dict):
    """Token count by word, computed when first asked for; emptied when it gets too large."""

    def __init__(self, ranks: dict[str, int]):
        super().__init__()
        self.ranks = ranks
        joined = any(re.search(f"[^{SPACE_MARK}]{SPACE_MARK}|.\n|\n.", piece) for piece in ranks)
        self.words = re.compile("(?s).+" if joined else f"{SPACE_MARK}*[^{SPACE_MARK}\n]+|{SPACE_MARK}+|\n")

    def __missing__(self, word: str) -> int:
        count = count_pieces(word, self.ranks)
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        if len(word) < 100:
            self[word] = count
        return count

    def of_text(self, text: str | None) -> int:
        if not text:
            return 0
        marked = SPACE_MARK + text.replace(" ", SPACE_MARK)
        return sum(map(self.__getitem__, self.words.findall(marked)))


@cache
def _counts_of(broadcast_ranks) -> WordCounts:
    return WordCounts(broadcast_ranks.value)


def token_count(spark: SparkSession, text: str | Column, model_path: str) -> Column:
    """Number of tokens of a text column; null and empty texts have none.

    ``model_path`` is read on the driver; the vocabulary (tens of thousands of
    pieces, whatever the data) is broadcast to the executors.
    """
    ranks = spark.sparkContext.broadcast(merge_ranks(model_path))

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        counts = _counts_of(ranks)
        return pd.Series([counts.of_text(t) for t in texts], dtype="int64")

    return count(text)


def document_token_counts(documents: DataFrame, model_path: str, limit: int = 4096) -> DataFrame:
    """Per document its UTF-8 bytes, its tokens and whether it exceeds ``limit`` tokens.

    One narrow pass: no shuffle, and a row for every input row, repeated ones included.
    """
    return documents.select(
        "doc_id",
        F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"),
        token_count(documents.sparkSession, documents["text"], model_path).alias("n_tokens"),
    ).withColumn("over_limit", F.col("n_tokens") > limit)
