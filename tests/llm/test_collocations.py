"""Phrase mining against a plain count of every phrase."""

import random
import re
from collections import Counter

from logbeam.llm import collocations as module
from logbeam.llm.collocations import collocations, frequent_phrases


def all_counts(rows, longest):
    counts, words = Counter(), Counter()
    for text, lang in rows:
        for piece in re.split("[.,;:!?\n\v\f\r]", re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")):
            tokens = re.findall("[^ \t]+", piece)
            words[lang or "und"] += len(tokens)
            for size in range(1, longest + 1):
                counts.update((lang or "und", " ".join(tokens[i : i + size])) for i in range(len(tokens) - size + 1))
    return counts, words


def best_phrases(rows, least, best):
    counts, words = all_counts(rows, 4)
    known = {key: a for key, a in counts.items() if a >= least and " " in key[1]}
    out = []
    for (lang, phrase), a in known.items():
        if any(l == lang and f" {phrase} " in f" {p} " and p != phrase and 100 * b >= 80 * a for (l, p), b in known.items()):
            continue
        tokens = phrase.split(" ")
        cuts = []
        for k in range(1, len(tokens)):
            l, r = counts[lang, " ".join(tokens[:k])], counts[lang, " ".join(tokens[k:])]
            cuts.append((2000000 * a // (l + r), k, l, r))
        score, _, l, r = min(cuts)
        out.append((lang, -score, -a, phrase.encode(), l, r))
    result, rank = [], Counter()
    for lang, score, a, phrase, l, r in sorted(out):
        rank[lang] += 1
        if rank[lang] <= best:
            result.append((lang, rank[lang], phrase.decode(), -a, l, r, words[lang], -score))
    return result


def made_up_rows():
    """Texts of few words, so that many phrases of every length repeat; made up for the test."""
    rng = random.Random(7)
    words = ["red", "Green", "blue", "naïve", "ÀB", "x"]
    rows = []
    for i in range(400):
        text = "".join(rng.choices(words, [6, 5, 4, 3, 1, 1])[0] + rng.choices([" ", "  ", "\t", ", ", "\n", ".", " "], [20, 1, 1, 3, 1, 1, 1])[0]
                       for _ in range(rng.randrange(40)))
        rows.append((text, rng.choice(["en", "en", "en", "fr", None])))
    # Some phrases occur in late documents only, so they start to count in the last shards.
    rows += [("late bloomers grow late bloomers grow tall", "en")] * 60
    return rows + [(None, "en"), ("", None), (" \t ", "de"), ("alone", "de")]


def test_phrases_equal_a_plain_count(spark):
    rows = made_up_rows()
    documents = spark.createDataFrame(rows, "text string, lang string").coalesce(3)
    found, words = frequent_phrases(documents, least=10, longest=4, shards=3)
    counts, total = all_counts(rows, 4)
    expected = {key: a for key, a in counts.items() if a >= 10}
    assert {(r.lang, r.phrase): r.total for r in found.collect()} == expected
    assert {r.lang: r.n for r in words.collect()} == {lang: n for lang, n in total.items()}


def test_best_phrases_equal_a_plain_ranking(spark):
    rows = made_up_rows()
    documents = spark.createDataFrame(rows, "text string, lang string").repartition(5)
    found = collocations(documents, least=10, shards=2, best=40)
    assert sorted(map(tuple, found.collect())) == sorted(best_phrases(rows, 10, 40))


def test_rare_phrases_are_not_counted_as_text(spark, monkeypatch):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(300)]  # each is frequent, but hardly any two of them occur together often
    rows = [("so it goes " + " ".join(rng.choices(words, k=60)), "en") for _ in range(600)]
    documents = spark.createDataFrame(rows, "text string, lang string").repartition(4)
    longer, real = [], module.shard_counts

    def counted(*args):
        counts = real(*args)
        longer.append(counts.filter("size > 1").count())
        return counts

    monkeypatch.setattr(module, "shard_counts", counted)
    found, _ = frequent_phrases(documents, least=30)
    expected = {key: a for key, a in all_counts(rows, 4)[0].items() if a >= 30}
    assert {(r.lang, r.phrase): r.total for r in found.collect()} == expected
    assert 0 < sum(longer) < 1000  # of some 30,000 different pairs


def test_no_documents(spark):
    assert collocations(spark.createDataFrame([], "text string, lang string, n string")).collect() == []
