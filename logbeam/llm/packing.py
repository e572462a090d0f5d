"""Packing tokenised documents into sequences of a fixed length.

Each Spark task tokenises its documents and packs them as they come, keeping a
fixed number of sequences open.  A bitset marks the free spaces for which a
sequence is open, so the best fit is the lowest set bit that is large enough.
When too many are open, the fullest one closes.  Nothing is shuffled, and a
lost task repeats its own documents alone.
"""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Iterator
from itertools import pairwise
from weakref import WeakKeyDictionary

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame

from logbeam.llm.worker_memory import returns_memory

#: Sequences a task keeps open; more waste less space and cost no time worth naming.
OPEN_SEQUENCES = 4096
REMEMBERED_WORDS = 350_000
#: Text that is tokenised at once; a longer text is taken alone.
TEXT_BYTES = 4 << 20
PACKED = "doc_id long, piece int, start long, length long, ids binary, sequence_id long, offset long"
_PACKED_ARROW = pa.schema(
    [("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
     ("ids", pa.binary()), ("sequence_id", pa.int64()), ("offset", pa.int64())]
)


class OpenSequences:
    """Online best fit over at most ``most`` open sequences of ``capacity`` tokens."""

    def __init__(self, capacity: int, most: int = OPEN_SEQUENCES, first_id: int = 0):
        self.capacity, self.most, self.next_id = capacity, most, first_id
        self.by_free: dict[int, list[int]] = defaultdict(list)
        self.bits = 0
        self.open = 0

    def _take(self, free: int) -> int:
        """Remove and return one of the sequences with exactly ``free`` tokens left."""
        sequence = self.by_free[free].pop()
        if not self.by_free[free]:
            self.bits ^= 1 << free
        self.open -= 1
        return sequence

    def place(self, length: int) -> tuple[int, int]:
        """The sequence and the offset in it where ``length`` tokens go."""
        if fitting := self.bits >> length:
            free = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(free)
        else:
            free, sequence = self.capacity, self.next_id
            self.next_id += 1
        if left := free - length:
            if self.open == self.most:
                self._take((self.bits & -self.bits).bit_length() - 1)
            self.by_free[left].append(sequence)
            self.bits |= 1 << left
            self.open += 1
        return sequence, free - left - length + (self.capacity - free)


class WordIds:
    """Token ids of texts as little-endian 32-bit bytes, with frequent words remembered.

    Made for tokenizers that lower-case, drop white space, and never join what
    white space or punctuation separates: a text's ids are then those of its
    words in turn, and a Latin word's ids are those of its letters and of the
    marks after it (but for apostrophes).  Other words go through the whole tokenizer.

    Texts stay in Arrow's arrays: each different word of many texts is looked up
    once, and remembered words take few bytes beyond their own.
    """

    #: A Latin word and the marks after it.
    WORD = r"^(?P<stem>[a-zA-ZÀ-ÖØ-öø-įĲ-ſ]+)(?P<marks>[!-&(-/:-@\[-`{-~]*)$"

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer, pre_tokenizers

        self.whole = Tokenizer.from_str(tokenizer_json)
        self.letters = Tokenizer(self.whole.model)
        self.letters.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        vocabulary, suffix = self.letters.get_vocab(), self.letters.model.end_of_word_suffix or ""
        #: Bytes of text that each token stands for; in this alphabet a byte is a character.
        self.token_bytes = np.zeros(max(vocabulary.values()) + 1, "i8")
        self.token_bytes[list(vocabulary.values())] = [len(token.removesuffix(suffix)) for token in vocabulary]
        if self.ids("A,\nb.$- C") != [i for part in ("a", ",", "b", ".$-", "c") for i in self.ids(part)]:
            raise ValueError("the tokenizer keeps case or white space, or joins words with punctuation")
        #: Lower-case stems, marks and other words, and the ids of each.
        self.known, self.known_ids = pa.array([], pa.string()), pa.array([], pa.large_binary())

    def ids(self, text: str) -> list[int]:
        return self.whole.encode(text, add_special_tokens=False).ids

    @staticmethod
    def cut(ids: np.ndarray, ends: np.ndarray) -> pa.Array:
        offsets = np.concatenate([[0], ends * 4]).astype("i8")
        return pa.Array.from_buffers(pa.large_binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(ids.astype("<u4"))])

    def of_others(self, words: pa.Array) -> pa.Array:
        encoding = self.whole.encode(words.to_pylist(), is_pretokenized=True, add_special_tokens=False)
        return self.cut(np.array(encoding.ids, "u4"), np.searchsorted(np.array(encoding.word_ids, "i8"), np.arange(len(words)), "right"))

    def of_stems(self, stems: pa.Array) -> pa.Array:
        """The fast encoding doesn't tell words apart, but their bytes add up to those of their tokens."""
        (encoding,) = self.letters.encode_batch_fast([stems.to_pylist()], is_pretokenized=True, add_special_tokens=False)
        ids = np.array(encoding.ids, "u4")
        ends = np.cumsum(pc.binary_length(stems).to_numpy(), dtype="i8")
        return self.cut(ids, np.searchsorted(np.cumsum(self.token_bytes[ids]), ends, "right"))

    def of_parts(self, parts: pa.Array) -> pa.Array:
        """Ids of stems, marks and other words; new ones are learned."""
        parts = parts.dictionary_encode()
        found = pc.index_in(self.known, value_set=parts.dictionary)
        known = pc.indices_nonzero(found.is_valid())
        places = np.full(len(parts.dictionary), -1)
        places[found.drop_null()] = known
        if len(new := np.flatnonzero(places < 0)):
            if len(self.known) > REMEMBERED_WORDS:  # frequent words are among those of the present texts
                self.known, self.known_ids = self.known.take(known), self.known_ids.take(known)
                places[found.drop_null()] = np.arange(len(known))
            is_stem = pc.match_substring_regex(parts.dictionary.take(new), self.WORD).to_numpy(zero_copy_only=False)
            stems, others = new[is_stem], new[~is_stem]
            places[np.concatenate([stems, others])] = len(self.known) + np.arange(len(new))
            stems, others = parts.dictionary.take(stems), parts.dictionary.take(others)
            self.known = pa.concat_arrays([self.known, stems, others])
            self.known_ids = pa.concat_arrays([self.known_ids, self.of_stems(stems), self.of_others(others)])
        return self.known_ids.take(pa.array(places).take(parts.indices))

    def of_words(self, words: pa.Array) -> pa.Array:
        split = pc.extract_regex(words, self.WORD)
        stems = pc.coalesce(pc.utf8_lower(pc.struct_field(split, "stem")), words)
        ids = self.of_parts(pa.concat_arrays([stems, pc.struct_field(split, "marks").fill_null("")]))
        return pc.binary_join_element_wise(ids[: len(words)], ids[len(words) :], pa.scalar(b"", pa.large_binary()))

    def of_texts(self, texts: pa.Array | list[str | None]) -> Iterator[bytes]:
        if isinstance(texts, list):
            texts = pa.array(texts, pa.string())
        split = pc.ascii_split_whitespace(texts.fill_null(""))
        words = split.flatten().dictionary_encode()
        ids = self.of_words(words.dictionary).take(words.indices)
        _, offsets, flat = ids.buffers()
        ends = np.frombuffer(offsets, "i8")[split.offsets.to_numpy()].tolist()
        for start, end in pairwise(ends):
            yield flat[start:end].to_pybytes()


#: Tokenizers of a Python worker; each goes when Spark drops its definition there, so later work has the memory.
_loaded: WeakKeyDictionary[Broadcast, WordIds] = WeakKeyDictionary()


def _word_ids(definition: Broadcast) -> WordIds:
    if definition not in _loaded:
        _loaded[definition] = WordIds(definition.value)
    return _loaded[definition]


def pack_documents(documents: DataFrame, tokenizer_json: str, capacity: int = 4096, end_id: int = 1,
                   open_sequences: int = OPEN_SEQUENCES) -> DataFrame:
    """Pack every row's text, followed by ``end_id``, into sequences of ``capacity`` tokens.

    ``tokenizer_json`` is the tokenizer's definition (a few MB; broadcast).
    Only texts longer than a sequence are cut, into full pieces and a rest.
    Returns a row per piece: where it starts among its document's tokens, its
    ids (little-endian unsigned 32-bit), its sequence and its offset there.
    Offsets in a sequence have no gaps.  A null text is empty and gives one
    piece holding ``end_id``; repeated rows are packed once for each row.
    """
    definition = documents.sparkSession.sparkContext.broadcast(tokenizer_json)
    end = int(end_id).to_bytes(4, "little")

    @returns_memory
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        words = _word_ids(definition)
        sequences = OpenSequences(capacity, open_sequences, TaskContext.get().partitionId() << 40)
        for batch in batches:
            sizes = pc.binary_length(batch.column(1)).fill_null(0).to_numpy()
            cuts = np.flatnonzero(np.diff(np.cumsum(sizes, dtype="i8") // TEXT_BYTES)) + 1
            for first, after in pairwise(np.unique([0, *cuts, len(batch)]).tolist()):
                part = batch.slice(first, after - first)
                rows: list[tuple] = []
                for doc_id, ids in zip(part.column(0).to_pylist(), words.of_texts(part.column(1))):
                    ids += end
                    for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                        cut = ids[at : at + 4 * capacity]
                        rows.append((doc_id, piece, at // 4, len(cut) // 4, cut, *sequences.place(len(cut) // 4)))
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), _PACKED_ARROW.types)],
                                      schema=_PACKED_ARROW)

    return documents.select("doc_id", "text").mapInArrow(pack, PACKED)
