"""Operators on documents against brute-force versions, on small rows made up for the tests."""

import gc
import hashlib
import os
import random
import re
import tracemalloc
import weakref
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from logbeam.llm import language_id, licences, mixing, packing, repeated_text, simhash, token_counts

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, kept string"


def word_salad(seed, n, letters="ab c\n", longest=400):
    r = random.Random(seed)
    base = "".join(r.choice(letters) for _ in range(600))
    pick = lambda: base[(o := r.randint(0, 500)) : o + r.randint(0, 120)] + r.choice(["", "x", "é", "\U0001f600"])
    return ["".join(pick() for _ in range(r.randint(0, 6)))[:longest] for _ in range(n)]


@pytest.fixture(scope="module")
def texts():
    odd = [None, "", " \n\t", "a" * 3000, "a" * 49, "a" * 50, "word " * 6000, "<s> </turn> <|endoftext|>", "¡Ñandú!\x00 ½"]
    salad = word_salad(1, 60)
    return odd + salad + salad[:9]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Copies, odd texts and columns whose names clash with those that operators add."""
    rows = [(i, t, None, [None, "b", "a"][i % 3], None, "own", "own") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def tokenizers_dir():
    return os.environ.get("TOKENIZER_DIR") or pytest.skip("TOKENIZER_DIR is not set")


def test_token_counts_equal_the_library(docs, texts, tokenizers_dir):
    import sentencepiece

    path = os.path.join(tokenizers_dir, "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    got = {r.doc_id: tuple(r[1:]) for r in token_counts.document_token_counts(docs, path).collect()}
    for i, text in enumerate(texts):
        n = len(library.encode(text or ""))
        assert got[i] == (len((text or "").encode()), n, n > 4096)


def test_packed_pieces_give_back_every_token_without_gaps(docs, texts, tokenizers_dir):
    from tokenizers import Tokenizer

    path = os.path.join(tokenizers_dir, "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        rows = packing.pack_documents(docs, file.read(), capacity=128).collect()
    library, ids, sequences = Tokenizer.from_file(path), {}, {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        own = np.frombuffer(r.ids, "<u4").tolist()
        assert len(own) == r.length and r.start == len(ids.setdefault(r.doc_id, []))
        ids[r.doc_id] += own
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert ids == {i: library.encode(t or "", add_special_tokens=False).ids + [1] for i, t in enumerate(texts)}
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 128


def test_few_open_sequences_close_the_fullest():
    packer = packing.OpenSequences(10, most=2)
    assert [packer.place(n) for n in (6, 7, 8)] == [(0, 0), (1, 0), (2, 0)]  # closes 1, the fullest of 0 and 1
    assert packer.place(3) == (0, 6) and packer.place(2) == (2, 8)


def test_fingerprints_and_groups(spark, docs, texts):
    import xxhash

    def slow(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 4]).encode(), 42) for i in range(max(1, len(words) - 3))]
        return sum(1 << b for b in range(64) if words and 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {i: slow(t) for i, t in enumerate(texts)}
    group = {i: i for i in prints}
    for _ in prints:
        for i in prints:
            group[i] = min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 4)
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(spark, docs).collect()}
    assert got == {i: (f"{prints[i]:016x}", group[i]) for i in prints}


@pytest.mark.parametrize("cell_rows", [200_000, 40])
def test_chained_fingerprints_link_in_large_and_split_cells(spark, cell_rows):
    r = random.Random(4)
    prints = [r.getrandbits(64) for _ in range(60)]
    for _ in range(300):
        prints.append(r.choice(prints) ^ sum(1 << r.randrange(64) for _ in range(3)) & (2**64 - 1))
    prints = list(dict.fromkeys(prints))
    signed = [(i, p - (p >> 63 << 64)) for i, p in enumerate(prints)]
    links = simhash.fingerprint_links(spark.createDataFrame(signed, "node long, print long"), 4, cell_rows)
    root = list(range(len(prints)))
    find = lambda x: x if root[x] == x else find(root[x])
    for a, b in links.collect():
        assert a != b
        root[find(a)] = find(b)
    for i, p in enumerate(prints):
        for j in range(i):
            if (p ^ prints[j]).bit_count() <= 4:
                assert find(i) == find(j)


@pytest.mark.parametrize("sizes", [None, (700, 130, 5000)])
def test_repeated_windows_go(docs, texts, sizes, monkeypatch):
    """Also where texts are larger than the buffer and the blocks they are searched in."""
    for name, size in zip(("BUFFER_BYTES", "ANCHORED_BYTES", "PART_BYTES"), sizes or ()):
        monkeypatch.setattr(repeated_text, name, size)
    first = {}
    encoded = [(t or "").encode() for t in texts]
    for i, data in enumerate(encoded):
        for p in range(len(data) - 49):
            first.setdefault(data[p : p + 50], i)
    got = {r.doc_id: r for r in repeated_text.without_repeats(docs).collect()}
    for i, data in enumerate(encoded):
        gone = np.zeros(len(data) + 1, bool)
        for p in range(len(data) - 49):
            gone[p : p + 50] |= first[data[p : p + 50]] < i
        kept = bytes(b for b, g in zip(data, gone) if not g)
        spans = int((np.diff(gone.astype(int), prepend=0) == 1).sum())
        assert (bytes(got[i].kept), got[i].n_bytes, got[i].n_removed, got[i].n_spans) == (
            kept, len(data), len(data) - len(kept), spans)


def test_spans_of_copies_are_spread_over_tasks(spark, monkeypatch):
    monkeypatch.setattr(repeated_text, "BUFFER_BYTES", 1400)
    monkeypatch.setattr(repeated_text, "PART_BYTES", 1400)
    rows = spark.range(400).select(F.col("id").alias("doc_id"), F.repeat(F.lit("copied "), 20).alias("text"))
    spans = repeated_text.repeated_spans(rows).select("doc_id", F.spark_partition_id().alias("task")).collect()
    assert {r.doc_id for r in spans} == set(range(1, 400)) and len({r.task for r in spans}) > 4


def test_settling_copies_takes_less_memory_than_their_contexts():
    runs = 100_000
    contexts = np.arange(runs * 11, dtype="u8").reshape(runs, 11).view("u1")
    contexts[1::2] = contexts[::2]
    docs, same, hashes = np.arange(runs), np.ones(runs, "i8"), np.repeat(np.arange(runs // 2, dtype="u8"), 2)
    tracemalloc.start()
    settled = repeated_text._settled(docs, same, same, hashes, contexts)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert settled.tolist() == [False, True] * (runs // 2)
    assert most < contexts.nbytes


def test_rows_without_id_have_defined_results(spark):
    shared, own = " ".join(f"word{i}" for i in range(40)), " ".join(f"other{i}" for i in range(40))
    rows = [(None, shared), (None, own), (None, None), (3, shared), (4, shared)]
    made = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    kept = {(r.doc_id, bytes(r.kept).decode()) for r in repeated_text.without_repeats(made).collect()}
    assert kept == {(None, shared), (None, own), (None, ""), (3, shared), (4, "")}
    groups = simhash.near_duplicates(spark, made).collect()
    assert Counter((r.doc_id, r.component_id) for r in groups) == {(None, 3): 1, (None, None): 2, (3, 3): 1, (4, 3): 1}


def test_languages_are_told_apart_on_held_out_documents(spark):
    r = random.Random(6)
    words = {"xa": ["ka", "tosi", "minä", "talo"], "xb": ["the", "house", "with", "stone"]}
    rows = [(i, " ".join(r.choices(words[lang], k=12)), lang) for i in range(200) for lang in [r.choice(["xa", "xb"])]]
    rows += [(200, None, "xa"), (201, "12 %", "xb"), (202, "talo", None)]
    found = language_id.identify_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    got = {x.doc_id: x for x in found.collect()}
    assert all(got[i].lang_pred == lang for i, _, lang in rows[:200])
    assert [got[i].lang_pred for i in (200, 201, 202)] == ["und", "und", "xa"]
    assert all(0 <= x.score <= 1 for x in got.values())
    nothing = language_id.identify_languages(spark.createDataFrame(rows[200:201], "doc_id long, text string, lang string"))
    assert nothing.first().lang_pred == "und"


def test_sources_come_near_their_targets(docs, spark):
    rows = [(i, "w " * (i % 50), ["a", "b", None][i % 3] if i % 7 else "a") for i in range(900)]
    made = spark.createDataFrame(rows, "doc_id long, text string, source string")
    plan = mixing.mix_plan(made, shard_words=3000)
    again = mixing.mix_plan(made.repartition(5), shard_words=3000)
    assert sorted(plan.collect(), key=repr) == sorted(again.collect(), key=repr)
    assert plan.filter("taken > 2 * size or taken < 0").count() == 0 and plan.count() == 900
    for source in plan.groupBy("source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target")).collect():
        assert abs(source.taken - source.target) < 200
    mixed = mixing.mixed_documents(made, shard_words=3000)
    assert mixed.select(F.sum(mixing.word_count("text"))).first()[0] == plan.agg(F.sum("taken")).first()[0]
    assert mixing.mix_plan(docs).count() == docs.count()


def test_repeated_rows_are_taken_one_by_one(spark):
    rows = [(1, "w " * 100, "a")] * 90 + [(i, "w " * 100, "a") for i in range(2, 12)] + [(i, "w " * 100, "b") for i in range(12, 112)]
    plan = mixing.mix_plan(spark.createDataFrame(rows, "doc_id long, text string, source string"), volume=0.5)
    for source in plan.groupBy("source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target")).collect():
        assert abs(source.taken - source.target) <= mixing.BLOCK_WORDS


def test_repeated_rows_and_rows_without_id_are_mixed_once_each(spark):
    rows = [(i, f"{w} " * mixing.BLOCK_WORDS, "a") for i, w, n in ((1, "w", 30), (None, "v", 10), (2, "u", 1)) for _ in range(n)]
    made = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mixing.mixed_documents(made, volume=1.0)
    assert sorted(mixed.collect(), key=repr) == sorted(made.collect(), key=repr)


def test_targets_share_what_small_sources_leave(spark):
    sources = spark.createDataFrame([("a", 10), ("b", 100), (None, 1000)], "source string, source_size long")
    got = {r.source: r.target for r in mixing.source_targets(sources, (3, 1, 2), 1.0, 2).collect()}
    assert got == {"a": 20.0, "b": 200.0, None: 890.0}


def test_seats_follow_the_highest_quotients(spark):
    votes = [53, 24, 23, 1]
    parties = spark.createDataFrame([(0, i, v) for i, v in enumerate(votes)], "g int, p int, votes int")
    for seats in range(12):
        best = sorted((-v / (2 * k + 1), i) for i, v in enumerate(votes) for k in range(seats + 1))[:seats]
        got = mixing.highest_quotients(parties, ["g"], "votes", F.lit(seats), "won").collect()
        assert {r.p: r.won for r in got if r.won} == Counter(i for _, i in best)


def test_seats_of_thousands_of_parties(spark):
    r = random.Random(12)
    votes = [r.choice([0, 1, 5, 1000]) * r.randrange(1, 2000) for _ in range(10_000)] + [3_000_000_000]
    parties = spark.createDataFrame(list(enumerate(votes)), "p int, votes long").withColumn("g", F.lit(0))
    won = {row.p: row.won for row in mixing.highest_quotients(parties, ["g"], "votes", F.lit(70_001), "won").collect()}
    assert sum(won.values()) == 70_001
    # Every seat that was won has a higher quotient than any that was not.
    last = min(votes[p] / (2 * n - 1) for p, n in won.items() if n)
    assert last >= max(votes[p] / (2 * n + 1) for p, n in won.items())


def test_empty_documents_are_dealt_to_several_shards(spark, monkeypatch):
    rows = spark.range(1000).select(F.when(F.col("id") % 2 == 0, F.col("id")).alias("doc_id"), F.lit("s").alias("source"),
                                    F.when(F.col("id") < 10, F.concat(F.lit("word "), F.col("id"))).alias("text"))
    plan = mixing.mix_plan(rows, shard_rows=100).collect()
    assert len(plan) == 1000 and sum(r.taken for r in plan) == pytest.approx(30, abs=64)


def test_word_ids_equal_the_tokenizers(tokenizers_dir):
    with open(os.path.join(tokenizers_dir, "word_bpe_49k.json"), encoding="utf-8") as file:
        words = packing.WordIds(file.read())
    r = random.Random(20)
    letters = ["a", "The", "ING", "é", "ß", "İ", "ſ", "ǅ", "了", "9", "'", "'s", ".", ",", "$$$", "_", "-", "(", "<|endoftext|>", "\x00", "\N{NO-BREAK SPACE}"]
    texts = ["".join(r.choices(letters + [" ", "\n"], k=r.randrange(40))) for _ in range(3000)]
    for text, ids in zip(texts, words.of_texts(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == words.ids(text), text


def test_a_tokenizer_goes_with_its_definition(monkeypatch):
    class Definition:
        value = "{}"

    class Words:
        def __init__(self, tokenizer_json):
            self.definition = tokenizer_json

    monkeypatch.setattr(packing, "WordIds", Words)
    definition = Definition()
    words = weakref.ref(packing._word_ids(definition))
    assert packing._word_ids(definition) is words(), "kept from task to task"
    del definition
    gc.collect()
    assert words() is None


def test_remembered_words_take_little_memory(tokenizers_dir):
    with open(os.path.join(tokenizers_dir, "word_bpe_49k.json"), encoding="utf-8") as file:
        words = packing.WordIds(file.read())
    r = random.Random(21)
    texts = [" ".join("".join(r.choices("etaoinshrd", k=9)) for _ in range(100)) for _ in range(500)]
    tracemalloc.start()
    arrow = pa.total_allocated_bytes()
    for _ in words.of_texts(texts):
        pass
    held = tracemalloc.get_traced_memory()[0] + pa.total_allocated_bytes() - arrow
    tracemalloc.stop()
    assert held < 100 * 50_000


def test_forgotten_words_are_learned_again(tokenizers_dir, monkeypatch):
    monkeypatch.setattr(packing, "REMEMBERED_WORDS", 20)
    with open(os.path.join(tokenizers_dir, "word_bpe_49k.json"), encoding="utf-8") as file:
        words = packing.WordIds(file.read())
    r = random.Random(22)
    for _ in range(30):
        texts = [" ".join(r.choices(["The", "sea,", "SEA", "7th", "жук", "--", "café!"], k=5) + [r.choice("abcdefg") * r.randrange(9)]) for _ in range(4)]
        assert [np.frombuffer(ids, "<u4").tolist() for ids in words.of_texts(texts)] == [words.ids(t) for t in texts]


def test_licences_inside_prose():
    scan = licences.Templates(licences.TEMPLATES).scan
    mit = licences.TEMPLATES["MIT"][2]
    assert scan("Some prose.\nReleased under the MIT licence or the\nReleased under the MIT License.\nMore.") == [("MIT", 1.0, 3, 1)]
    (found,) = scan("A title\n" + mit.replace("Software", "Program", 2) + "\n\nAnd the rest of the text.")
    assert found[0] == "MIT" and 0.9 < found[1] < 1 and found[2] == 2
    assert scan(None) == scan("") == scan("the software is provided to the user") == []


def test_licences_in_the_middle_of_a_line():
    scan = licences.Templates(licences.TEMPLATES).scan
    for text in ("This project is licensed under the MIT License - see the LICENSE file for details.",
                 "Copyright 2020 Jane. Released under the MIT License.", "# It is released under the\n# MIT License, as is all"):
        assert [found[:3] for found in scan("A title\n\n" + text)] == [("MIT", 1.0, 3)]


def test_prose_that_only_sounds_like_a_notice():
    """Made up: sentences with all the words of a notice but the licence's name."""
    scan = licences.Templates(licences.TEMPLATES).scan
    for text in ("The song was released under the Apple Records label.", "Licensed under the Open Software License version 3.0",
                 "The prisoner was released under the terms of the agreement.", "It was released under the GNU project's roof",
                 "released under the terms of a general public pardon", "released under the creative direction of the commons"):
        assert scan(text) == [], text
    assert [found[0] for found in scan("This tool is released under the Unlicense, and that one")] == ["Unlicense"]
    assert [found[0] for found in scan("The program was released under the GPL in 2001.")] == ["GPL"]


def test_licence_spans_equal_those_of_a_search_of_all_spans():
    r = random.Random(8)
    templates = {"x": ("a b c a b d",), "y": ("b c a b", "c c c d a")}
    known = licences.Templates(templates)
    grams = {text: Counter(licences.bigrams(text.split())) for texts in templates.values() for text in texts}
    for _ in range(300):
        words = r.choices("abcd", k=r.randint(0, 14))
        best = max((2 * (own & other).total() / (own.total() + other.total())
                    for i in range(len(words)) for j in range(i + 2, len(words) + 1)
                    for own in [Counter(licences.bigrams(words[i:j]))] for other in grams.values()), default=0)
        found = list(known.spans(words))
        assert bool(found) == (best >= 0.8)
        for name, dice, first, last in found:
            own = Counter(licences.bigrams(words[first : last + 1]))
            assert dice in [2 * (own & grams[t]).total() / (own.total() + grams[t].total()) for t in templates[name]]
        covered = [i for _, _, first, last in found for i in range(first, last + 1)]
        assert len(covered) == len(set(covered))


@pytest.mark.parametrize("operator", [
    lambda s, d: simhash.near_duplicates(s, d), lambda s, d: repeated_text.without_repeats(d),
    lambda s, d: mixing.mix_plan(d), lambda s, d: mixing.mixed_documents(d), lambda s, d: language_id.identify_languages(d),
    lambda s, d: licences.document_licences(d)])
def test_empty_tables_give_empty_results(spark, operator):
    assert operator(spark, spark.createDataFrame([], SCHEMA)).count() == 0


def test_hashes_are_of_the_whole_text(spark):
    text = "ab " * 50_000
    rows = spark.createDataFrame([(0, text), (1, text)], "doc_id long, text string")
    got = {r.doc_id: r for r in repeated_text.without_repeats(rows).collect()}
    assert hashlib.sha256(got[0].kept).digest() == hashlib.sha256(text.encode()).digest() and got[1].kept == b""


def test_counting_ngrams_in_blocks_changes_nothing(monkeypatch):
    text = "Über allen Gipfeln ist Ruh, in allen Wipfeln spürest du " * 3
    grams, counts = language_id.ngram_counts(text)
    for block in (1, 2, 7, 50):
        monkeypatch.setattr(language_id, "BLOCK", block)
        in_blocks = language_id.ngram_counts(text)
        assert (in_blocks[0] == grams).all() and (in_blocks[1] == counts).all()
