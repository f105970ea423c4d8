"""Passages that repeat back to back inside a text: ``a b c a b c a b c``.

Two places of a text form a maximal pair if the same words follow both and
neither the words before them nor those after the shared part agree.  A pair
that is no farther apart than its shared part is long is a run, complete at
both ends: the distance is its period.

Shared parts come from the LCP-interval tree of the sorted suffixes, visited
from the leaves up.  An interval keeps its places in order, each in the class
of its left word, and two intervals meet where their parent begins.  Places of
the same words within their own length lie at equal steps, so all of them but
the first have the same left word: for each place of the smaller interval only
the nearest later and the farthest earlier place in reach can make a new pair.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from itertools import chain

import numpy as np
from pyspark.sql import DataFrame

from matchflow.llm.batches import map_texts
from matchflow.llm.words import Codes

RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"


def _neighbours(groups: np.ndarray, left: np.ndarray) -> np.ndarray:
    """Places whose group has two or more left words."""
    order = np.argsort(groups)
    ordered, before = groups[order], left[order]
    new = np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]])
    mixed = np.minimum.reduceat(before, new) != np.maximum.reduceat(before, new)
    return np.sort(order[np.repeat(mixed, np.diff(np.r_[new, len(order)]))])


def _sorted_suffixes(words: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``places`` in the order of the suffixes there, and how many words each shares with the one before."""
    ranks = [np.unique(words, return_inverse=True)[1].astype(np.int32)]
    while len(np.unique(ranks[-1][places])) < len(places):
        now, step = ranks[-1].astype(np.int64), 1 << (len(ranks) - 1)
        after = np.zeros_like(now)
        after[:-step] = now[step:] + 1
        ranks.append(np.unique(now * (len(now) + 1) + after, return_inverse=True)[1].astype(np.int32))
    order = places[np.argsort(ranks[-1][places])]
    a, b = order[:-1].copy(), order[1:].copy()
    for level in range(len(ranks) - 1, -1, -1):
        inside = np.maximum(a, b) < len(words)
        same = np.zeros(len(a), bool)
        same[inside] = ranks[level][a[inside]] == ranks[level][b[inside]]
        a[same] += 1 << level
        b[same] += 1 << level
    return order, a - order[:-1]


def _close_pairs(order: list[int], shared: list[int], left: list[int], least: int) -> dict[tuple[int, int], int]:
    """Smallest distance of the maximal pairs by the stretch they cover, as (start, end)."""
    found: dict[tuple[int, int], int] = {}

    def pair(first: int, second: int, depth: int) -> None:
        if left[first] != left[second]:
            stretch, period = (first, second + depth), second - first
            found[stretch] = min(period, found.get(stretch, period))

    def meet(a: list[int], b: list[int], depth: int) -> list[int]:
        small, large = (a, b) if len(a) < len(b) else (b, a)
        for place in small:
            at = bisect_left(large, place)
            if at < len(large) and large[at] - place <= depth:
                pair(place, large[at], depth)
            reach = bisect_left(large, place - depth, 0, at)
            if reach < at:
                pair(large[reach], place, depth)
        if 8 * len(small) > len(large):
            return sorted(large + small)
        for place in small:
            insort(large, place)
        return large

    enclosing: list[tuple[int, list[int]]] = []
    here = order[:1]
    for place, depth in zip(order[1:], shared, strict=True):
        while enclosing and enclosing[-1][0] >= depth:
            top, before = enclosing.pop()
            here = meet(before, here, top)
        if depth >= least:
            enclosing.append((depth, here))
        here = [place]
    while enclosing:
        top, before = enclosing.pop()
        here = meet(before, here, top)
    return found


def word_runs(texts: list[list], min_words: int = 12) -> list[list[tuple[int, int, int]]]:
    """``(start, length, period)`` of every run of each text, given as lists of words.

    A run has at least ``min_words`` words and two periods, its period is the
    smallest it has, and no neighbouring word continues it.  Runs are ordered
    by start, then period.
    """
    runs: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    sizes = np.array([len(t) for t in texts], np.int64)
    total, least = int(sizes.sum()), (min_words + 1) // 2
    if not total:
        return runs
    codes = Codes()
    ids = np.fromiter(map(codes.__getitem__, chain.from_iterable(texts)), np.int64, total)
    text = np.repeat(np.arange(len(texts)), sizes)
    starts = np.cumsum(sizes) - sizes
    left = np.r_[-1, ids[:-1]]
    left[starts[sizes > 0]] = -1

    # A run's two places share at least half its words.  Places whose next
    # `least` words occur after one left word only can't begin a maximal pair.
    mixed = np.random.default_rng(0).integers(0, 2**63, len(codes), np.uint64)[ids]
    groups = text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    for ahead in range(min(least, total)):
        groups[:total - ahead] = groups[:total - ahead] * np.uint64(0xD6E8FEB86659FD93) + mixed[ahead:]
    inside = np.flatnonzero(np.arange(total) + least <= (starts + sizes)[text])
    if not len(inside):
        return runs
    places = inside[_neighbours(groups[inside], left[inside])]
    if not len(places):
        return runs

    # Only texts with such places are sorted; equal words of two texts differ.
    used = np.zeros(len(texts), bool)
    used[text[places]] = True
    kept = np.flatnonzero(used[text])
    new_place = np.zeros(total, np.int64)
    new_place[kept] = np.arange(len(kept))
    order, shared = _sorted_suffixes(text[kept] * len(codes) + ids[kept], new_place[places])
    pairs = _close_pairs(order.tolist(), shared.tolist(), left[kept].tolist(), least)
    for (start, end), period in pairs.items():
        if end - start >= min_words:
            at = kept[start]
            runs[text[at]].append((int(at - starts[text[at]]), end - start, period))
    for found in runs:
        found.sort(key=lambda run: (run[0], run[2]))
    return runs


def collapse(words: list, runs: list[tuple[int, int, int]]) -> list:
    """``words`` without those that a run repeats: its first period stays."""
    if not runs:
        return words
    keep = np.ones(len(words), bool)
    for start, length, period in runs:
        keep[start + period:start + length] = False
    return [words[i] for i in np.flatnonzero(keep)]


def find_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 12) -> DataFrame:
    """``id_col``, ``runs`` and ``collapsed`` for each row of ``docs``.

    Words end at ASCII white space and compare exactly.  ``runs`` lists start
    (word number from 0), length and period of every run; ``collapsed`` is the
    text with one period left of each, its words joined by one space.  Null
    and empty texts have no runs and an empty ``collapsed``.  Repeated rows
    and null ids stay as they are; other columns are ignored.
    """
    def start():
        def compute(texts: list[bytes | None]):
            words = [(t or b"").split() for t in texts]
            runs = word_runs(words, min_words)
            return runs, [b" ".join(collapse(w, r)).decode() for w, r in zip(words, runs, strict=True)]
        return compute

    return map_texts(docs.select(id_col, text_col), text_col, {"runs": RUNS, "collapsed": "string"}, start)
