"""Periodic runs of words, such as a sentence written over and over.

A run is a stretch whose words repeat with some period, at least twice over
and as far as it goes.  It is found at its last square, two equal halves that
the next word breaks.  The suffix array and the common prefixes of its
neighbours, cut into intervals, say where to look: the halves of such a
square head two suffixes in one interval of that depth, but in different
children.  So it is enough to look a half's length to both sides of the
suffixes in all children but the largest.  Turning a square to the left, word
by word, leads to the start of its run; squares that arrive at the same run
are one.  All steps work on arrays over many documents at once.
"""

from __future__ import annotations

import sys
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, count

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Code from this module runs in Python workers; ship it by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MOST_WORDS = 200_000


def _suffixes(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[np.ndarray]]:
    """Suffix array, its inverse, the common prefix of each suffix with the one
    before it, and ``ranks``: ``ranks[k]`` is equal where ``2**k`` symbols are.

    Sorts by prefixes of doubling length; only suffixes that still share
    theirs with another are sorted again.
    """
    n = len(symbols)
    order = np.argsort(symbols, kind="stable")
    starts = np.ones(n, bool)
    starts[1:] = symbols[order[1:]] != symbols[order[:-1]]
    # Places past the end have a rank of their own, below all others.
    rank = np.full(n + 1, -1, np.int32)
    shared, ranks, joined = np.arange(n), [], []
    while True:
        first = np.maximum.accumulate(np.where(starts, np.arange(len(shared)), 0))
        rank[order[shared]] = shared[first]
        ranks.append(rank.copy())
        joined.append(shared[~starts])
        ends = np.append(starts[1:], True)
        shared = shared[~(starts & ends)]
        if not len(shared):
            break
        suffixes = order[shared]
        key = rank[suffixes].astype(np.int64) * (n + 1) + rank[np.minimum(suffixes + (1 << len(ranks) - 1), n)] + 1
        by = np.argsort(key, kind="stable")
        order[shared], key = suffixes[by], key[by]
        starts = np.ones(len(key), bool)
        starts[1:] = key[1:] != key[:-1]
    common = np.zeros(n, np.int32)
    for k in range(len(ranks) - 1, -1, -1):
        at = joined[k]
        a, b = order[at - 1] + common[at], order[at] + common[at]
        same = ranks[k][np.minimum(a, n)] == ranks[k][np.minimum(b, n)]
        common[at[same]] += 1 << k
    return order, ranks[-1][:n], common, ranks


def _reach(values: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Around each of ``at``, the widest stretch ``[low, high)`` of ``values``
    that are no smaller."""
    least, tables = values, []
    while len(least):
        tables.append(least)
        width = 1 << len(tables) - 1
        least = np.minimum(least[:-width], least[width:]) if len(least) > width else least[:0]
    low, high, own = at.copy(), at.copy(), values[at]
    for k in range(len(tables) - 1, -1, -1):
        width, last = 1 << k, len(tables[k]) - 1
        low -= width * ((low >= width) & (tables[k][np.maximum(low - width, 0)] >= own))
        high += width * ((high <= last) & (tables[k][np.minimum(high, last)] >= own))
    return low, high


def _squares(symbols: np.ndarray, order: np.ndarray, place: np.ndarray, common: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and half length of every square that the next symbol breaks."""
    n = len(symbols)
    cuts = np.flatnonzero(common)
    if not len(cuts):
        return cuts, cuts
    low, high = _reach(common, cuts)
    low -= 1
    # Cuts of one interval side by side: each begins a child, and so does the interval.
    by = np.argsort(low * (n + 1) + high, kind="stable")
    cuts, low, high = cuts[by], low[by], high[by]
    new = np.ones(len(cuts), bool)
    new[1:] = (low[1:] != low[:-1]) | (high[1:] != high[:-1])
    heads = np.flatnonzero(new)
    interval = np.cumsum(new) - 1
    ends = np.append(cuts[1:], 0)
    last = np.append(new[1:], True)
    ends[last] = high[last]
    child = np.concatenate((cuts, low[heads]))
    size = np.concatenate((ends, cuts[heads])) - child
    owner = np.concatenate((interval, np.arange(len(heads))))
    largest = np.lexsort((size, owner))
    small = np.delete(largest, np.flatnonzero(np.append(owner[largest][1:] != owner[largest][:-1], True)))
    child, size, owner = child[small], size[small], owner[small]

    owner = np.repeat(owner, size)
    suffix = order[np.arange(len(owner)) + np.repeat(child - np.cumsum(size) + size, size)]
    left, right, half = low[heads][owner], high[heads][owner], common[cuts[heads]][owner].astype(np.int64)
    symbols = np.append(symbols, -1)
    starts, halves = [], []
    for start, other in ((suffix, suffix + half), (suffix - half, suffix - half)):
        inside = (other >= 0) & (other < n)
        found = place[np.where(inside, other, 0)]
        inside &= (found >= left) & (found < right)
        start, step = start[inside], half[inside]
        broken = symbols[start + step] != symbols[start + 2 * step]
        starts.append(start[broken])
        halves.append(step[broken])
    return np.concatenate(starts), np.concatenate(halves)


def periodic_runs(texts: list[list[bytes]], shortest: int = 12) -> np.ndarray:
    """Rows ``text, start, length, period`` of all runs of ``shortest`` words
    or more, in that order; ``text`` is an index into ``texts``."""
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    if not sizes.sum():
        return np.empty((0, 4), np.int64)
    number: defaultdict = defaultdict(count().__next__)
    symbols = np.fromiter(map(number.__getitem__, chain.from_iterable(texts)), np.int64, sizes.sum())
    # Texts have no symbol in common, so nothing repeats from one to the next.
    text = np.repeat(np.arange(len(texts)), sizes)
    symbols += text * len(number)
    order, place, common, ranks = _suffixes(symbols)
    start, period = _squares(symbols, order, place, common)
    end = start + 2 * period
    for k in range(len(ranks) - 1, -1, -1):
        before = start - (1 << k)
        same = (before >= 0) & (ranks[k][np.maximum(before, 0)] == ranks[k][np.maximum(before, 0) + period])
        start = np.where(same, before, start)
    long = end - start >= shortest
    start, end, period = start[long], end[long], period[long]
    by = np.lexsort((period, end, start))
    start, end, period = start[by], end[by], period[by]
    first = np.ones(len(by), bool)
    first[1:] = (start[1:] != start[:-1]) | (end[1:] != end[:-1])
    start, length, period = start[first], (end - start)[first], period[first]
    offsets = np.cumsum(sizes) - sizes
    found = np.stack((text[start], start - offsets[text[start]], length, period), 1)
    return found[np.lexsort((found[:, 3], found[:, 1], found[:, 0]))]


def _collapsed(words: list[bytes], runs: np.ndarray) -> str:
    """``words`` with only the first period of every run."""
    if len(runs):
        change = np.zeros(len(words) + 1, np.int64)
        np.add.at(change, runs[:, 1] + runs[:, 3], 1)
        np.add.at(change, runs[:, 1] + runs[:, 2], -1)
        words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
    return b" ".join(words).decode("utf-8", "replace")


def _grouped(texts: pd.Series) -> Iterator[list[list[bytes]]]:
    """The words of the texts, in lists of about ``MOST_WORDS`` words."""
    held, n = [], 0
    for text in texts:
        # On bytes, split() cuts at ASCII white space only.
        words = (text or "").encode("utf-8", "replace").split()
        if held and n + len(words) > MOST_WORDS:
            yield held
            held, n = [], 0
        held.append(words)
        n += len(words)
    if held:
        yield held


def find_repeats(docs: DataFrame, text_col: str = "text", shortest: int = 12, result_col: str = "repeats") -> DataFrame:
    """``docs`` with ``result_col``: ``runs``, an array of ``start, length,
    period`` in words, by start and period, and ``collapsed``, the words that
    stay when each run keeps its first period only, joined by single spaces.

    Every row stays; null, empty and blank texts have no runs and an empty
    ``collapsed``.  A column already called ``result_col`` is replaced.
    """

    @F.pandas_udf("runs array<struct<start: long, length: long, period: long>>, collapsed string")
    def find(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for group in _grouped(texts):
            runs = periodic_runs(group, shortest)
            at = np.searchsorted(runs[:, 0], np.arange(len(group) + 1))
            for k, words in enumerate(group):
                own = runs[at[k]:at[k + 1]]
                rows.append(([dict(zip(("start", "length", "period"), r)) for r in own[:, 1:].tolist()], _collapsed(words, own)))
        return pd.DataFrame(rows, columns=["runs", "collapsed"])

    return docs.withColumn(result_col, find(F.col(text_col)))
