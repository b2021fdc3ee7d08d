"""K-d trees over letter-count vectors, searched for many vectors at once.

An inserted letter raises one count of a word by one, a deleted letter lowers one, and a
replaced letter does both. A tree halves a set of count vectors by one letter's count at a
time, so that every leaf is a box, and a search passes over all boxes that would need more
letters to be added or taken away.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

#: Columns of a count vector. Letters that share one can only bring boxes closer.
COLUMNS = 64
#: Vectors searched together; bounds a search's memory.
SEARCHED = 2048
#: Counts by which a column may be cut, and a bound above all counts.
CUTS, MOST = 4, 30_000


def letter_codes(words: list[str]) -> np.ndarray:
    """The code points of words of equal length, one row per word."""
    return np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"),
                         "<u4").reshape(len(words), -1)


def letter_counts(codes: np.ndarray) -> np.ndarray:
    """How often each letter occurs in each row."""
    rows = np.repeat(np.arange(len(codes)) * COLUMNS, codes.shape[1])
    counts = np.bincount(rows + codes.ravel() % COLUMNS, minlength=len(codes) * COLUMNS)
    return np.minimum(counts, MOST - 1).astype(np.int16).reshape(-1, COLUMNS)


class LetterTree(NamedTuple):
    """Node k splits by the count of ``letter[k]``: up to ``cut[k]`` goes to ``left[k]``.

    Negative children are leaves: ``~child`` is their number. ``low`` and ``high`` bound that
    letter's count in the whole of node k. The leaves cover all possible vectors.
    """

    letter: np.ndarray
    cut: np.ndarray
    left: np.ndarray
    right: np.ndarray
    low: np.ndarray
    high: np.ndarray
    leaves: int

    def reached(self, counts: np.ndarray, more: int, less: int
                ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of a vector and a leaf, in arrays of bounded size.

        A leaf is reached if its box holds a vector with at most ``more`` letters added and
        ``less`` taken away. With 0 for both that is the leaf a vector belongs to.
        """
        for first in range(0, len(counts), SEARCHED):
            block = counts[first:first + SEARCHED]
            at = np.arange(len(block))
            node = np.full(len(block), 0 if len(self.letter) else ~0)
            added = taken = np.zeros(len(block), np.int16)
            while len(at):
                inner = node >= 0
                if not inner.all():
                    yield first + at[~inner], ~node[~inner]
                    at, node, added, taken = (x[inner] for x in (at, node, added, taken))
                count, cut = block[at, self.letter[node]], self.cut[node]
                low, high = self.low[node], self.high[node]
                # what this letter cost in the whole node makes way for its cost in each half
                added = added - np.maximum(low - count, 0)
                taken = taken - np.maximum(count - high, 0)
                halves = (
                    (self.left, added + np.maximum(low - count, 0),
                     taken + np.maximum(count - cut, 0)),
                    (self.right, added + np.maximum(cut + 1 - count, 0),
                     taken + np.maximum(count - high, 0)))
                near = [(a <= more) & (t <= less) for _, a, t in halves]
                at, node, added, taken = map(np.concatenate, zip(*(
                    (at[ok], child[node[ok]], a[ok], t[ok])
                    for ok, (child, a, t) in zip(near, halves))))


def grow(counts: np.ndarray, leaf: int) -> tuple[LetterTree, np.ndarray]:
    """A tree whose leaves hold at most ``leaf`` of the vectors, and the leaf of each vector.

    Only vectors that no cut tells apart can fill a larger leaf.
    """
    nodes: list[list[int]] = []
    home = np.zeros(len(counts), np.int64)
    leaves = 0
    bounds = np.array([[0] * COLUMNS, [MOST] * COLUMNS])
    waiting = [(np.arange(len(counts)), bounds, -1, 0)]
    while waiting:
        held, bounds, parent, side = waiting.pop()
        part = counts[held]
        share = np.array([(part <= cut).mean(axis=0) for cut in range(CUTS)]
                         if len(held) > leaf else [[0.0]])
        even = np.minimum(share, 1 - share)
        if even.max() > 0:
            cut, letter = divmod(int(even.argmax()), COLUMNS)
            here = len(nodes)
            nodes.append([letter, cut, 0, 0, *bounds[:, letter]])
            below = part[:, letter] <= cut
            left, right = bounds.copy(), bounds.copy()
            left[1, letter], right[0, letter] = cut, cut + 1
            waiting += [(held[below], left, here, 2), (held[~below], right, here, 3)]
        else:
            home[held] = leaves
            here, leaves = ~leaves, leaves + 1
        if parent >= 0:
            nodes[parent][side] = here
    return LetterTree(*np.array(nodes, np.int64).reshape(-1, 6).T, leaves), home
