"""Periodic runs against a plain search of every period."""

import hashlib
import random

import numpy as np

from logbeam.llm import periodic_runs as module
from logbeam.llm.periodic_runs import lyndon_groups, periodic_runs, repeated_stretches, runs


def plain_runs(words, least, times):
    n, found = len(words), set()
    for period in range(1, n // times + 1):
        i = 0
        while i + period < n:
            end = i
            while end + period < n and words[end] == words[end + period]:
                end += 1
            length = end - i + period if end > i else 0
            if length >= max(least, times * period) and not any(
                    all(words[k] == words[k + q] for k in range(i, i + length - q)) for q in range(1, period)):
                found.add((i, length, period))
            i = end + 1
    return found


def periodic_text(rng, letters):
    """Words with loops of random periods, some inside others; made up for the test."""
    words = []
    for _ in range(rng.randrange(1, 5)):
        root = [rng.choice(letters) for _ in range(rng.randrange(1, 12))]
        if rng.random() < 0.3:
            root = root * rng.randrange(1, 5) + [rng.choice(letters)]
        words += (root * 30)[: rng.randrange(1, 5 * len(root) + 20)]
    return words


def test_longest_lyndon_prefixes():
    rng = random.Random(3)
    for _ in range(300):
        words = [rng.randrange(3) for _ in range(rng.randrange(1, 25))]
        group, length = lyndon_groups(words)
        for i in range(len(words)):
            prefixes = [words[i:j] for j in range(i + 1, len(words) + 1)]
            longest = max(len(p) for p in prefixes if all(p < p[k:] for k in range(1, len(p))))
            assert length[i] == longest, (words, i)
        prefix = [tuple(words[i : i + n]) for i, n in enumerate(length)]
        assert len(set(zip(group, prefix))) == len(set(group)) == len(set(prefix))


def test_runs_equal_a_plain_search():
    rng = random.Random(5)
    for _ in range(300):
        words = periodic_text(rng, range(rng.randrange(1, 4)))
        least, times = rng.choice([(24, 3), (6, 3), (1, 4)])
        assert runs(np.array(words), least, times) == plain_runs(words, least, times), words


def test_stretches_hold_every_run():
    rng = random.Random(8)
    for _ in range(300):
        words = [rng.randrange(100) for _ in range(30)] + periodic_text(rng, range(4)) + [rng.randrange(100) for _ in range(30)]
        stretches = list(repeated_stretches(np.array(words), np.zeros(len(words), "i8"), 16))
        for start, length, _ in plain_runs(words, 24, 3):
            assert any(a <= start and start + length <= b for a, b in stretches)


def test_documents(spark):
    rng = random.Random(9)
    texts = [" ".join(f"w{w}" for w in periodic_text(rng, range(3))) for _ in range(60)]
    texts += [None, "", " \t\n", "one", "la " * 5000 + "end", "été " * 24, "la\N{NO-BREAK SPACE}la " * 30]
    rows = [(i, text, "mine") for i, text in enumerate(texts)] + [(None, "la " * 24, "mine")] * 2
    documents = spark.createDataFrame(rows, "doc_id long, text string, start string").repartition(3)
    found = periodic_runs(documents).collect()
    assert len(found) == len(rows)
    for row in found:
        words = (texts[row.doc_id] or "").encode().split() if row.doc_id is not None else [b"la"] * 24
        expected = sorted(plain_runs(words, 24, 3), key=lambda r: (r[0], r[2])) if len(words) < 5000 else [(0, 5000, 1)]
        listed = "".join(f"{a},{b},{c}\n" for a, b, c in expected)
        assert row.runs_sha256 == hashlib.sha256(listed.encode()).hexdigest()
        dropped = {i for a, b, c in expected for i in range(a + c, a + b)}
        assert row.collapsed == b" ".join(w for i, w in enumerate(words) if i not in dropped)
        best = min(expected, key=lambda r: (-r[1] / r[2], r[0], r[2]), default=None)
        assert (row.start, row.length, row.period) == (best or (None,) * 3)
        assert row.n_runs == len(expected) and row.exponent_milli == (best and 1000 * best[1] // best[2])


def test_no_documents(spark):
    assert periodic_runs(spark.createDataFrame([], "text string, period string")).collect() == []


def test_a_last_text_that_fills_its_batch(spark, monkeypatch):
    monkeypatch.setattr(module, "WORDS_AT_ONCE", 30)
    documents = spark.createDataFrame([("one two",), ("la " * 30,)], "text string").coalesce(1)
    assert sorted(row.n_runs for row in periodic_runs(documents).collect()) == [0, 1]
