"""Licence texts and notices inside documents.

The text is normalised to lower-case words, and spans that start and end at any
word are compared with each template by the Dice coefficient of their word
bigrams, repeats included.  Two texts of very different length can't be alike,
so the number of bigrams decides which spans and templates are compared at all.
"""

from __future__ import annotations

import re
from bisect import bisect
from collections import Counter
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from itertools import accumulate, repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logbeam.llm.licence_templates import TEMPLATES

LEAST_DICE = 0.8
#: Bigrams up to which a template is a mere statement, most of whose words say nothing about the licence.
STATEMENT = 20
WORD = re.compile(r"[^\W_]+")


def bigrams(words: list[str]) -> list[tuple[str, str]]:
    return list(zip(words, words[1:]))


def normalised(text: str) -> list[str]:
    return WORD.findall(text.lower())


def naming_words(statement: str) -> set[str]:
    """The words of a statement that name the licence: those with capitals, after the first word and but for "License"."""
    return {w.lower() for w in WORD.findall(statement)[1:] if w != w.lower()} - {"license", "version"}


class Templates:
    """How often each template has each of the bigrams that any of them has."""

    def __init__(self, templates: dict[str, tuple[str, ...]], least: float = LEAST_DICE):
        self.least = least
        known = [(name, Counter(bigrams(normalised(text)))) for name, texts in templates.items() for text in texts]
        self.names = [name for name, _ in known]
        self.sizes = np.array([grams.total() for _, grams in known])
        self.naming = [naming_words(text) if len(normalised(text)) <= STATEMENT + 1 else set()
                       for texts in templates.values() for text in texts]
        self.number = {gram: i for i, gram in enumerate(dict.fromkeys(gram for _, grams in known for gram in grams))}
        # The last row, of zeros, stands for all other bigrams, whose number is -1.
        self.counts = np.zeros((len(self.number) + 1, len(known)), "u2")
        for template, (_, grams) in enumerate(known):
            self.counts[[self.number[gram] for gram in grams], template] = list(grams.values())

    def spans(self, words: list[str]) -> Iterator[tuple[str, float, int, int]]:
        """Spans of words that are like a template and don't overlap: name, Dice, first and last word.

        Of spans that overlap, the one with the highest product of Dice and shared
        bigrams stands, so a long text isn't lost to a short notice inside it.  A span that
        is like a statement must have all the words that name the licence.
        """
        grams = np.fromiter(map(self.number.get, zip(words, words[1:]), repeat(-1)), "i4", max(len(words) - 1, 0))
        own = np.unique(grams[grams >= 0])
        part = self.least / (2 - self.least)  # of a template's bigrams, a span alike has this part at least
        likely = np.flatnonzero(self.counts[own].sum(axis=0, dtype="i8") >= part * self.sizes - 1e-9) if len(own) else ()
        if not len(likely):
            return
        n, order = len(grams), np.argsort(grams, kind="stable")
        spent, queue = {}, []
        for t in likely.tolist():
            times, size = self.counts[grams, t].astype("i8"), int(self.sizes[t])
            # A bigram counts in spans that start after the place where the template's number of it was used up.
            before = np.arange(n) - times[order]
            same = (before >= 0) & (grams[order][before] == grams[order])
            spent[t] = np.empty(n, "i8")
            spent[t][order] = np.where(same, order[before], -1)
            spent[t][times == 0] = n
            inside = np.append(0, np.cumsum(times > 0))
            most = np.minimum(inside[np.minimum(np.arange(n) + self.longest(size), n)] - inside[:-1], size)
            starts = np.flatnonzero((times > 0) & (most >= part * size - 1e-9))
            bounds = 2 * most[starts] ** 2 / (most[starts] + size)
            queue += zip((-bounds).tolist(), starts.tolist(), repeat(t), repeat(0))
        heapify(queue)
        taken: list[tuple[int, int]] = []
        while queue:
            _, start, t, end = heappop(queue)
            after = bisect(taken, (start, n))
            if after and taken[after - 1][1] >= start:
                continue
            room = taken[after][0] - 1 if after < len(taken) else n
            if end and end <= room:
                taken.insert(after, (start, end))
                shared = int((spent[t][start:end] < start).sum())
                yield self.names[t], 2 * shared / (end - start + int(self.sizes[t])), start, end
                continue
            size = int(self.sizes[t])
            shared = np.cumsum(spent[t][start : min(room, start + self.longest(size))] < start)
            dice = 2 * shared / (np.arange(1, len(shared) + 1) + size)
            if len(dice) and dice[best := int(dice.argmax())] >= self.least and (
                    self.naming[t].issubset(words[start : start + best + 2])):
                heappush(queue, (-float(dice[best] * shared[best]), start, t, start + best + 1))

    def longest(self, size: int) -> int:
        """Bigrams of the longest span that can be like a template of ``size``."""
        return int(size * (2 - self.least) / self.least + 1e-9)

    def scan(self, text: str | None) -> list[tuple[str, float, int, int]]:
        """The most alike span of each licence: name, Dice, first line from 1 and number of lines."""
        best: dict[str, tuple[str, float, int, int]] = {}
        for found in self.spans(normalised(text or "")):
            if found[1] > best.get(found[0], ("", 0.0))[1]:
                best[found[0]] = found
        if not best:
            return []
        ends = list(accumulate(len(normalised(line)) for line in text.split("\n")))
        lines = lambda first, last: (bisect(ends, first) + 1, bisect(ends, last) - bisect(ends, first) + 1)
        return sorted(((name, dice, *lines(first, last)) for name, dice, first, last in best.values()),
                      key=lambda found: (-found[1], found[0]))


def licences(text: str | Column, templates: dict[str, tuple[str, ...]] = TEMPLATES, least: float = LEAST_DICE) -> Column:
    """Array of the licences in a text column, the most alike first; empty for a null text."""

    @F.pandas_udf("array<struct<licence:string,dice:double,first_line:int,lines:int>>")
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known, names = Templates(templates, least), ("licence", "dice", "first_line", "lines")
        for texts in batches:
            yield pd.Series([[dict(zip(names, found)) for found in known.scan(t)] for t in texts], dtype="object")

    return scan(text)


def document_licences(documents: DataFrame) -> DataFrame:
    """Every row's ``doc_id``, its most alike ``licence`` and ``dice``, both null if it has none, and all ``licences``."""
    return documents.select("doc_id", licences("text").alias("licences")).select(
        "doc_id", F.get("licences", F.lit(0))["licence"].alias("licence"), F.get("licences", F.lit(0))["dice"].alias("dice"),
        "licences")
