"""Runs of words that repeat with a period, as loops in generated or scraped text.

A run of three periods or more contains its Lyndon root, the least rotation of its
period under one of the two orders of the words, at least twice in a row.  The first phase of Baier's
suffix sorter groups suffixes by their longest Lyndon prefix, so after it ran under
both orders, suffixes of one group that stand one prefix apart mark the roots.
Longest common extensions to both sides turn them into runs.

Both orders are sorted only where a run can be: in a run that is long enough, each
word belongs to a block of words that occurs twice in the text.
"""

from __future__ import annotations

import hashlib
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Words of several texts that are looked through together.
WORDS_AT_ONCE = 1_000_000


def lyndon_groups(words: list[int]) -> tuple[list[int], list[int]]:
    """For each suffix a number of its longest Lyndon prefix, and that prefix's length.

    Groups of suffixes, at first those with the same first word, are taken from the
    highest down.  A suffix whose next smaller ones are all in the group taken has a
    longer Lyndon prefix: it moves up into a group of its own, above the one it was in.
    """
    n = len(words)
    size, length, start = Counter(words), {}, {}
    at = 0
    for word in sorted(size):
        start[word], at = at, at + size[word]
    group = [start[word] for word in words]
    # A group is known by its first place in the order of suffixes; splits take places from its end.
    members: dict[int, list[int]] = defaultdict(list)
    for i, g in enumerate(group):
        members[g].append(i)
    size = {g: len(m) for g, m in members.items()}
    length = dict.fromkeys(members, 1)
    lower = list(range(-1, n))  # of a suffix that was taken: where to look on for a lower one
    taken = bytearray(n + 1)
    for g in range(n - 1, -1, -1):
        if g not in members:
            continue
        own = [i for i in members[g] if group[i] == g]
        for i in own:
            taken[i] = 1
        hits: dict[int, int] = {}
        for i in own:
            j = i - 1
            while j >= 0 and taken[j]:
                j = lower[j]
            k = i
            while k > j:  # shorten the way for later ones
                lower[k], k = j, lower[k]
            if j >= 0:
                hits[j] = hits.get(j, 0) + 1
        if not hits:
            continue
        moving: dict[tuple[int, int], list[int]] = defaultdict(list)
        for j, times in hits.items():
            moving[-times, group[j]].append(j)
        for (times, old), moved in sorted(moving.items()):
            longer = length[old] - times * length[g]
            if len(moved) == size[old]:
                length[old] = longer
                continue
            size[old] -= len(moved)
            new = old + size[old]
            members[new], size[new], length[new] = moved, len(moved), longer
            for j in moved:
                group[j] = new
    return group, [length[g] for g in group]


def agreement(left: np.ndarray, right: np.ndarray) -> int:
    """How many words two sequences have in common from their start on."""
    most, done, step = min(len(left), len(right)), 0, 16
    while done < most:
        differ = left[done : min(done + step, most)] != right[done : min(done + step, most)]
        if differ.any():
            return done + int(differ.argmax())
        done, step = done + step, 2 * step
    return most


def runs(words: np.ndarray, least: int = 24, times: int = 3) -> set[tuple[int, int, int]]:
    """Start, length and period of every run of ``least`` words and ``times`` periods (3 at least) or more."""
    found = set()
    for order in (words, -words):
        group, length = (np.array(x) for x in lyndon_groups(order.tolist()))
        place = np.arange(len(words))
        after = place + length
        twice = after < len(words)
        twice[twice] = group[after[twice]] == group[twice]
        before = place - length
        first = twice & ~((before >= 0) & (group[before] == group))  # each row of equal roots counts once
        for i in np.flatnonzero(first).tolist():
            period = int(length[i])
            start = i - agreement(words[:i][::-1], words[: i + period][::-1])
            end = i + period + agreement(words[i:], words[i + period :])
            if end - start >= max(least, times * period):
                found.add((start, end - start, period))
    return found


def repeated_stretches(words: np.ndarray, texts: np.ndarray, block: int) -> Iterator[tuple[int, int]]:
    """Stretches of ``words`` covered by blocks of ``block`` words that occur more than once in their text.

    ``texts`` numbers the text of each word.  A stretch never leaves its text.
    """
    if len(words) < 2 * block:
        return
    hashes = (words.astype("u8") + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    span = 1
    while span < block:  # from blocks of ``span`` words to ones of up to twice as many
        step = min(span, block - span)
        hashes = hashes[:-step] * np.uint64(0xD6E8FEB86659FD93) + (hashes[step:] ^ (hashes[step:] >> np.uint64(29)))
        span += step
    whole = np.flatnonzero(texts[: len(hashes)] == texts[block - 1 :])
    keys = hashes[whole] ^ (texts[whole].astype("u8") * np.uint64(0xC2B2AE3D27D4EB4F))
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    again = np.sort(whole[order[np.concatenate((same, [False])) | np.concatenate(([False], same))]])
    if not len(again):
        return
    gap = np.flatnonzero((again[1:] > again[:-1] + block) | (texts[again[1:]] != texts[again[:-1]]))
    yield from zip(again[np.append(0, gap + 1)].tolist(), (again[np.append(gap, len(again) - 1)] + block).tolist())


def _described(words: list[bytes], found: list[tuple[int, int, int]]) -> tuple:
    """The columns of ``periodic_runs`` for one text."""
    listed = "".join(f"{start},{length},{period}\n" for start, length, period in found)
    kept, best = words, (None,) * 4
    if found:
        drop = np.zeros(len(words) + 1, "i8")
        for start, length, period in found:
            drop[start + period] += 1
            drop[start + length] -= 1
        kept = [words[i] for i in np.flatnonzero(np.cumsum(drop[:-1]) == 0)]
        start, length, period = found[0]
        for run in found[1:]:  # the first of equals stays
            if run[1] * period > length * run[2]:
                start, length, period = run
        best = (start, length, period, 1000 * length // period)
    return len(found), *best, hashlib.sha256(listed.encode()).hexdigest(), b" ".join(kept)


def periodic_runs(documents: DataFrame, least: int = 24, times: int = 3) -> DataFrame:
    """Adds to each document its runs of at least ``least`` words and ``times`` periods, and its text without them.

    ``n_runs`` counts them; ``start``, ``length``, ``period`` and ``exponent_milli`` (1000 length / period, rounded
    down) tell the one with most periods, null without runs; ``runs_sha256`` is a digest of all of them, a line
    ``start,length,period`` each; ``collapsed`` is the text with the first period of each run alone, its words
    joined by one space.  Words are what ASCII white space parts.  A null text has no words.  Columns of those
    names in ``documents`` give way.  Nothing is shuffled; a task holds the words of one text at least.
    """
    added = "n_runs long, start long, length long, period long, exponent_milli long, runs_sha256 string, collapsed binary"
    block = least - least // times

    @F.pandas_udf(added)
    def find(texts: pd.Series) -> pd.DataFrame:
        rows: list[tuple] = []
        split: list[list[bytes]] = []
        waiting = 0

        def settle() -> None:
            numbers = defaultdict(count().__next__)
            words = np.fromiter((numbers[w] for words in split for w in words), "i8", waiting)
            sizes = np.array([len(words) for words in split])
            begins = np.cumsum(sizes) - sizes
            owner = np.repeat(np.arange(len(split)), sizes)
            found = defaultdict(set)
            for start, end in repeated_stretches(words, owner, block):
                text = owner[start]
                offset = start - int(begins[text])
                found[text].update((first + offset, *rest) for first, *rest in runs(words[start:end], least, times))
            rows.extend(_described(words, sorted(found[i], key=lambda r: (r[0], r[2]))) for i, words in enumerate(split))
            split.clear()

        for text in texts:
            split.append((text or b"").split())
            waiting += len(split[-1])
            if waiting >= WORDS_AT_ONCE:
                settle()
                waiting = 0
        if split:
            settle()
        return pd.DataFrame(rows, columns=[c.split()[0] for c in added.split(", ")])

    names = [c.split()[0] for c in added.split(", ")]
    return documents.select(*[documents[c] for c in documents.columns if c not in names],
                            find(documents["text"].cast("binary")).alias("_found")).select(
        "*", *[F.col(f"_found.{c}").alias(c) for c in names]).drop("_found")
