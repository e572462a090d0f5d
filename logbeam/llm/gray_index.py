"""A hierarchical index of 64-bit fingerprints in Gray order, for links within a few bits.

Sorted by Gray rank, neighbours share most bits.  A node keeps the bits that all
fingerprints below it share and that its parent hasn't kept already.  Going
down, a query adds up its differences from these patterns, and leaves a whole
group as soon as they exceed the limit.
"""

from __future__ import annotations

import numpy as np

FAN_OUT = 8
FRONTIER = 400_000


def gray_rank(fingerprints: np.ndarray) -> np.ndarray:
    """The position of each fingerprint in the Gray code."""
    rank = fingerprints.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class GrayIndex:
    """One tree for each cell of fingerprints; ``cells`` and, within a cell, Gray ranks ascend."""

    def __init__(self, cells: np.ndarray, fingerprints: np.ndarray):
        self.fingerprints = fingerprints
        node = {"first": np.arange(len(cells)), "pattern": fingerprints, "some": fingerprints}
        self.levels = [node]
        while (same := cells[1:] == cells[:-1]).any():
            begins = np.concatenate(([True], ~same))
            place = np.arange(len(cells)) - np.flatnonzero(begins)[np.cumsum(begins) - 1]
            starts = np.flatnonzero(place % FAN_OUT == 0)
            node["parent"] = np.cumsum(place % FAN_OUT == 0) - 1
            node = {
                "first": node["first"][starts],
                "pattern": np.bitwise_and.reduceat(node["pattern"], starts),
                "some": np.bitwise_or.reduceat(node["some"], starts),
                "below": starts,
                "counts": np.diff(np.append(starts, len(cells))),
            }
            self.levels.append(node)
            cells = cells[starts]
        for level in self.levels:
            level["shared"] = ~(level["pattern"] ^ level.pop("some"))
            level["spread"] = np.bitwise_count(~level["shared"])
        for lower, upper in zip(self.levels, self.levels[1:]):
            lower["own"] = lower["shared"] & ~upper["shared"][lower["parent"]]

    def links(self, most: int):
        """Arrays of linked pairs of positions: all pairs within ``most`` bits, or pairs that connect them.

        A group that lies within ``most`` bits as a whole is linked through its
        first member, so copies with few changes don't give all their pairs.
        """
        top = len(self.levels) - 1
        every = np.arange(len(self.fingerprints))
        at = np.searchsorted(self.levels[top]["first"], every, "right") - 1
        waiting = [(top, every, at, np.zeros(len(every), np.uint8))]
        while waiting:
            level, query, node, different = waiting.pop()
            if len(query) > FRONTIER:
                half = len(query) // 2
                waiting += [(level, query[p], node[p], different[p]) for p in (slice(half), slice(half, None))]
                continue
            here = self.levels[level]
            close = different + here["spread"][node] <= most
            yield query[close], here["first"][node[close]]
            if level == 0:
                continue
            query, node, different = query[~close], node[~close], different[~close]
            counts = here["counts"][node]
            ends = np.cumsum(counts)
            below = np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - counts, counts)
            below += np.repeat(here["below"][node], counts)
            query, different = np.repeat(query, counts), np.repeat(different, counts)
            lower = self.levels[level - 1]
            different = different + np.bitwise_count(
                (self.fingerprints[query] ^ lower["pattern"][below]) & lower["own"][below])
            keep = (different <= most) & (lower["first"][below] <= query)
            if keep.any():
                waiting.append((level - 1, query[keep], below[keep], different[keep]))


def roots(root: np.ndarray, of: np.ndarray) -> np.ndarray:
    while len(of) and (root[of] != of).any():
        of = root[of]
    return of


def linked_groups(cells: np.ndarray, fingerprints: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Order the fingerprints and give each position in that order the first one it is connected with."""
    order = np.lexsort((gray_rank(fingerprints), cells))
    root = np.arange(len(order))
    if len(order):
        for a, b in GrayIndex(cells[order], fingerprints[order]).links(most):
            while len(a):
                a, b = roots(root, a), roots(root, b)
                apart = a != b
                a, b = a[apart], b[apart]
                np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
    return order, roots(root, root)
