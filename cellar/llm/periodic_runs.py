"""Stretches of a text that repeat one phrase over and over.

A run is a longest stretch of words with some smallest period: words that far apart are
equal. All runs of a text are found from its suffix array, extended by the lengths of
common prefixes (LCPs):

1. Suffixes that share their first ``d`` words form an interval of the array. Two of them that
   start ``d`` words apart, and go on differently after those ``d`` words, mark a square (a
   phrase of ``d`` words said twice) that cannot be moved to the right. Every run ends in one.
2. Of each interval only the suffixes outside its largest part are tried, with their
   neighbours ``d`` words before and after them, so a word is tried a logarithmic number of times.
3. Squares are rotated to the left as far as they go and merged into their run.

Many texts are searched at once: a word of one text never equals a word of another.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_EXPONENT = 4
MIN_WORDS = 6
#: Words that are searched at once; a longer text is searched by itself.
BATCH_WORDS = 1 << 18

RUNS = "array<struct<start:long,length:long,period:long>>"


def suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Suffix array, its inverse, and the LCP of each suffix with the one before it in the array.

    Suffixes are sorted by their first word, then by twice as many words in each round, in
    which only those that are still tied take part.
    """
    n = len(symbols)
    order = np.argsort(symbols, kind="stable")
    first = np.concatenate([[True], symbols[order][1:] != symbols[order][:-1]])
    rank = np.empty(n + 1, dtype=np.int64)
    rank[n] = -1
    rank[order] = np.maximum.accumulate(np.where(first, np.arange(n), 0))
    levels, width = [rank.copy()], 1
    tied = np.flatnonzero(~(first & np.append(first[1:], True)))
    while len(tied):
        suffixes = order[tied]
        key = rank[suffixes] * (n + 1) + rank[np.minimum(suffixes + width, n)] + 1
        by_key = np.argsort(key, kind="stable")
        suffixes, key = suffixes[by_key], key[by_key]
        first = np.concatenate([[True], key[1:] != key[:-1]])
        order[tied] = suffixes
        rank[suffixes] = np.maximum.accumulate(np.where(first, tied, 0))
        tied = tied[~(first & np.append(first[1:], True))]
        levels.append(rank.copy())
        width *= 2
    lcp = np.zeros(n, dtype=np.int64)
    at = np.flatnonzero(levels[0][order[1:]] == levels[0][order[:-1]]) + 1
    a, b = order[at - 1], order[at]
    for level in range(len(levels) - 1, -1, -1):
        same = (levels[level][a] == levels[level][b]) * (1 << level)
        a, b = np.minimum(a + same, n), np.minimum(b + same, n)
        lcp[at] += same
    return order, rank[:n], lcp


def lcp_intervals(lcp: np.ndarray) -> np.ndarray:
    """``depth, first, last, part, size``: every interval, with the start and size of its largest part."""
    found: list[tuple[int, int, int, int, int]] = []
    # Depth, first slot, start of the part now open, start and size of the largest part so far.
    stack: list[list[int]] = []
    depths = np.append(lcp, 0)
    slots = np.flatnonzero(depths | np.append(0, lcp))  # those in an interval, and the first one after it
    for slot, depth in zip(slots.tolist(), depths[slots].tolist()):
        first = slot - 1
        while stack and stack[-1][0] > depth:
            closed, first, open_part, part, size = stack.pop()
            if slot - open_part > size:
                part, size = open_part, slot - open_part
            found.append((closed, first, slot - 1, part, size))
        if stack and stack[-1][0] == depth:
            top = stack[-1]
            if slot - top[2] > top[4]:
                top[3], top[4] = top[2], slot - top[2]
            top[2] = slot
        elif depth:
            stack.append([depth, first, slot, first, slot - first])
    return np.array(found, dtype=np.int64).reshape(-1, 5)


def branching_squares(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``end, period`` of every square that cannot be moved to the right."""
    n = len(symbols)
    order, slot_of, lcp = suffix_array(symbols)
    depth, first, last, part, size = lcp_intervals(lcp).T
    tried = last - first + 1 - size
    of = np.repeat(np.arange(len(depth)), tried)
    slot = np.arange(len(of)) - np.repeat(np.cumsum(tried) - tried, tried) + first[of]
    slot += np.where(slot >= part[of], size[of], 0)
    here, d = order[slot], depth[of]
    padded = np.append(symbols, -1)
    ends, periods = [], []
    for left in (here, here - d):
        right = left + d
        other = right if left is here else left
        inside = (other >= 0) & (other < n)
        x, y = slot_of[other[inside]], of[inside]
        inside[inside] = (first[y] <= x) & (x <= last[y])
        left, right, of_two = left[inside], right[inside], d[inside]
        ends_here = padded[right] != padded[np.minimum(right + of_two, n)]
        ends.append((right + of_two)[ends_here])
        periods.append(of_two[ends_here])
    both = np.unique(np.concatenate(ends) * (n + 1) + np.concatenate(periods))
    return both // (n + 1), both % (n + 1)


def _start(symbols: np.ndarray, end: int, period: int) -> int:
    """Where the run of a period that ends at ``end`` starts, by rotating its last square to the left."""
    at, step = end - 2 * period, 64
    while at > 0:
        low = max(0, at - step)
        differ = np.flatnonzero(symbols[low:at] != symbols[low + period : at + period])
        if len(differ):
            return low + int(differ[-1]) + 1
        at, step = low, 2 * step
    return at


def find_runs(symbols: np.ndarray, min_exponent: int = MIN_EXPONENT, min_words: int = MIN_WORDS) -> list[tuple[int, int, int]]:
    """``start, length, period`` of all runs of at least ``min_words`` words and ``min_exponent`` periods."""
    if min_exponent < 2:
        raise ValueError("a run repeats its period at least twice")
    if len(symbols) < 2:
        return []
    ends, periods = branching_squares(symbols)
    least = np.maximum(min_words, min_exponent * periods)
    low = ends - least
    # A run long enough still repeats at its least allowed start; most squares don't.
    likely = low >= 0
    likely[likely] = symbols[low[likely]] == symbols[low[likely] + periods[likely]]
    runs: list[tuple[int, int, int]] = []
    ending: dict[int, list[tuple[int, int]]] = defaultdict(list)
    for end, period in zip(ends[likely].tolist(), periods[likely].tolist()):  # by end, then period
        known = ending[end]
        if any(period % q == 0 and start <= end - 2 * period for start, q in known):
            continue  # a phrase that repeats a shorter one
        start = _start(symbols, end, period)
        known.append((start, period))
        if end - start >= max(min_words, min_exponent * period):
            runs.append((start, end - start, period))
    return sorted(runs, key=lambda r: (r[0], r[2]))


def _search(texts: list[bytes | None], min_exponent: int, min_words: int) -> tuple[list[list[dict]], list[str]]:
    """Runs of each text, and each text without the repeats."""
    words = [(t or b"").split() for t in texts]
    number: dict[bytes, int] = defaultdict(count().__next__)
    ids = np.array(list(map(number.__getitem__, chain.from_iterable(words))), dtype=np.int64)
    sizes = np.array([len(w) for w in words])
    starts = np.cumsum(sizes) - sizes
    symbols = ids + np.repeat(np.arange(len(words)), sizes) * len(number)
    runs: list[list[dict]] = [[] for _ in words]
    keep = np.ones(len(ids), dtype=bool)
    for start, length, period in find_runs(symbols, min_exponent, min_words):
        of = int(np.searchsorted(starts, start, side="right")) - 1
        runs[of].append({"start": start - int(starts[of]), "length": length, "period": period})
        keep[start + period : start + length] = False
    collapsed = [
        b" ".join(w if not r else [x for x, k in zip(w, keep[at : at + len(w)].tolist()) if k]).decode()
        for w, r, at in zip(words, runs, starts.tolist())
    ]
    return runs, collapsed


def collapse_runs(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_exponent: int = MIN_EXPONENT,
    min_words: int = MIN_WORDS,
) -> DataFrame:
    """``id_col, runs, collapsed`` for every row of ``docs``.

    ``runs`` lists ``start`` (words before it), ``length`` and ``period`` in words, by start, then
    period. ``collapsed`` has the words joined by one space, of each run only its first period.
    Words are split at spaces and the control characters from tab to carriage return. A null or
    empty text has no runs and collapses to the empty text. Each row is searched by itself, so
    repeated rows give equal rows and other columns are ignored.
    """

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1)
            # A word and what separates it take two bytes at least, on average far more.
            sizes = np.cumsum([len(t.as_buffer() or b"") for t in texts]) // (4 * BATCH_WORDS)
            for part in np.unique(sizes):
                at = np.flatnonzero(sizes == part)
                rows = batch.slice(int(at[0]), len(at))
                runs, collapsed = _search(rows.column(1).to_pylist(), min_exponent, min_words)
                yield pa.RecordBatch.from_arrays(
                    [
                        rows.column(0),
                        pa.array(runs, pa.list_(pa.struct([(n, pa.int64()) for n in ("start", "length", "period")]))),
                        pa.array(collapsed, pa.string()),
                    ],
                    names=["id", "runs", "collapsed"],
                )

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    return rows.mapInArrow(searched, f"id {kind}, runs {RUNS}, collapsed string").withColumnRenamed("id", id_col)
