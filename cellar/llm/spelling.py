"""Spelling variants: rare words grouped under the common word that they differ from by one edit.

Near words are found in sorted lists of words. A word is compared with a whole list by the
edit distance table, of which only the band of one edit is kept. Neighbours in a sorted list
share a beginning (their LCP), and so the table's rows up to there, which are computed once for
all of them; once a shared beginning is more than one edit away, the whole range that has it is
skipped. All words of a list are looked up together, one row of the table after another.

Two words one edit apart have one half in common, so a list holds the words that share a
half. Lists are cut into blocks of bounded size, and each block is compared with each, so a half
that very many words share is spread over as many tasks as it needs.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import chain
from math import ceil, log2, log10

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellar.jobs.context import materialize
from cellar.llm.batches import parts

MIN_LENGTH = 7
MIN_COUNT = 2
#: How many times as common as a variant its form is.
RATIO = 10
WORDS = re.compile("[A-Za-zÀ-ÿ]+")
#: Words that a task counts before it passes them on, about 150 bytes each.
COUNTED_WORDS = 1_000_000
#: Words of one block of a list.
BLOCK_WORDS = 10_000
#: Words that are looked up at once, from one or more lists.
LOOKED_UP = 20_000


def count_words(docs: DataFrame, text_col: str = "text", min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """``word, n``: runs of Latin letters, A to Z lower-cased, of at least ``min_length`` letters and ``min_count`` uses."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[str] = Counter()

        def pass_on() -> pa.RecordBatch:
            words = [w for w in found if len(w) >= min_length]
            out = pa.RecordBatch.from_arrays(
                [pa.array(words, pa.string()), pa.array([found[w] for w in words], pa.int64())], names=["word", "n"]
            )
            found.clear()
            return out

        for batch in parts(batches):
            for text in batch.column(0):
                found.update(WORDS.findall((text.as_py() or b"").lower().decode()))
                if len(found) >= COUNTED_WORDS:
                    yield pass_on()
        yield pass_on()

    texts = docs.select(F.col(text_col).cast("binary").alias("text"))
    words = texts.mapInArrow(counted, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return words.where(F.col("n") >= min_count)


def _letters(words: list[str], width: int) -> np.ndarray:
    """Code points of the words, one row each, filled up with zeros."""
    sizes = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    table = np.zeros((len(words), width), dtype=np.uint16)
    table[np.arange(width) < sizes[:, None]] = np.frombuffer("".join(words).encode("utf-16-le"), dtype="<u2")
    return table


def one_edit_apart(listed: np.ndarray, lists: np.ndarray, words: np.ndarray, of: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``word, entry`` for all words and entries of their list that differ by exactly one edit.

    ``listed`` has the letters of the entries, sorted within their list, with two zeros at the
    end of each row at least; ``lists`` the list of each entry, in order. ``words`` and ``of`` are the
    same for the words to look up, sorted or not.
    """
    n, width = listed.shape
    differs = np.ones((n, width), dtype=bool)
    differs[1:] = listed[1:] != listed[:-1]
    new_list = np.append(True, lists[1:] != lists[:-1])
    lcp = np.where(new_list, -1, np.where(differs.any(axis=1), differs.argmax(axis=1), width))
    sought = np.pad(words, ((0, 0), (1, 2)))
    sizes = (words != 0).sum(axis=1)

    # A range of entries (from, to) shares its first `depth` letters; the band holds the distances between
    # them and the first depth - 1, depth and depth + 1 letters of the word.
    low, high = np.searchsorted(lists, of), np.searchsorted(lists, of, side="right")
    word = np.flatnonzero(low < high)
    low, high = low[word], high[word]
    band = np.tile(np.array([[2], [0], [1]], dtype=np.int8), len(word))
    found = []
    for depth in range(width):
        if not len(word):
            break
        starts = np.flatnonzero(lcp <= depth)  # of ranges that share one letter more
        first, last = np.searchsorted(starts, low), np.searchsorted(starts, high)
        times = last - first
        at = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times - first, times)
        word, band = np.repeat(word, times), np.repeat(band, times, axis=1)
        low, high = starts[at], np.append(starts, n)[at + 1]
        letter = listed[low, depth]
        ended = letter == 0
        if ended.any():
            rest = sizes[word[ended]] - depth
            near = np.abs(rest) <= 1
            distance = band[:, ended][:, near][rest[near] + 1, np.arange(near.sum())]
            found.append((word[ended][near][distance == 1], low[ended][near][distance == 1]))
        before, here, after = band
        left = np.minimum(here + 1, before + (letter != sought[word, depth]))
        middle = np.minimum(np.minimum(here + (letter != sought[word, depth + 1]), after + 1), left + 1)
        right = np.minimum(after + (letter != sought[word, depth + 2]), middle + 1)
        band = np.stack([left, middle, right])
        alive = ~ended & (band.min(axis=0) <= 1)
        word, low, high, band = word[alive], low[alive], high[alive], band[:, alive]
    if not found:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    return np.concatenate([w for w, _ in found]), np.concatenate([e for _, e in found])


def _flat(blocks: pa.ListArray) -> tuple[np.ndarray, list[str], np.ndarray, np.ndarray]:
    """Row, letters, count and whole length of every word of the blocks."""
    words = blocks.flatten()
    of = np.repeat(np.arange(len(blocks)), np.diff(blocks.offsets.to_numpy()))
    return of, words.field("rest").to_pylist(), words.field("n").to_numpy(), words.field("length").to_numpy()


def _near(rows: pa.RecordBatch) -> pa.RecordBatch:
    """For pairs of blocks: how many near words each word of the first has in the second, and the commonest."""
    sizes, backward = (rows.column(c).to_numpy(zero_copy_only=False) for c in ("size", "back"))
    halves = rows.column("half").to_pylist()
    of, words, _, whole = _flat(rows.column("words"))
    lists, entries, count, whole_entry = _flat(rows.column("others"))
    width = max(map(len, chain(words, entries)), default=0) + 2
    sought, letters = _letters(words, width), _letters(entries, width)
    word, entry = one_edit_apart(letters, lists, sought, of)

    # Each pair is counted in one list: that of the shorter word's length, and of the first half if they share it.
    a, b, row = whole[word], whole_entry[entry], of[word]
    longer = np.where((a > b)[:, None], sought[word], letters[entry])
    shorter = np.where((a > b)[:, None], letters[entry], sought[word])
    in_both = backward[row] & (a != b) & (longer[:, 1:] == shorter[:, :-1]).all(axis=1)
    keep = (np.minimum(a, b) == sizes[row]) & ~in_both
    word, entry = word[keep], entry[keep]

    # Lists of last halves hold the words' beginnings reversed; equally common words are compared as they read.
    read = [x[::-1] if b else x for x, b in zip(entries, backward[lists].tolist())]
    place = np.empty(len(read), dtype=np.int64)
    place[sorted(range(len(read)), key=read.__getitem__)] = np.arange(len(read))
    order = np.lexsort((place[entry], -count[entry], word))
    word, entry = word[order], entry[order]
    word, at, near = np.unique(word, return_index=True, return_counts=True)
    best = entry[at]

    def spelled(texts: list[str], which: np.ndarray) -> pa.Array:
        of_row = zip(map(texts.__getitem__, which.tolist()), of[word].tolist())
        return pa.array([text[::-1] + halves[r] if backward[r] else halves[r] + text for text, r in of_row], pa.string())

    return pa.RecordBatch.from_arrays(
        [spelled(words, word), pa.array(near), pa.array(count[best]), spelled(entries, best)],
        names=["word", "n_near", "near_n", "near"],
    )


def near_words(words: DataFrame) -> DataFrame:
    """``word, n_near, near, near_n``: number of words one edit away, and the commonest of them; only words that have any.

    ``words`` holds different ``word`` with their ``n``, of four letters at least.
    """
    size = F.length("word")
    halves = []
    for of in (size, size - 1):  # as the shorter or equal word of a pair, or as the longer one
        cut = F.floor(of / 2).cast("int")
        halves.append(F.struct(of.alias("size"), F.lit(False).alias("back"), F.substring("word", F.lit(1), cut).alias("half"), F.substring("word", cut + 1, size).alias("rest")))
        cut = size - of + cut
        halves.append(F.struct(of.alias("size"), F.lit(True).alias("back"), F.substring("word", cut + 1, size).alias("half"), F.reverse(F.substring("word", F.lit(1), cut)).alias("rest")))
    key = ["size", "back", "half"]
    keyed = words.select("n", size.alias("length"), F.explode(F.array(*halves)).alias("h")).select("h.*", "n", "length")
    crowded = keyed.groupBy(*key).count().where(F.col("count") > BLOCK_WORDS)
    crowded = crowded.select(*key, F.ceil(F.col("count") / BLOCK_WORDS).cast("int").alias("blocks"))
    blocks = materialize(
        keyed.join(crowded, key, "left")
        .withColumn("blocks", F.coalesce("blocks", F.lit(1)))
        .withColumn("block", F.pmod(F.xxhash64("rest", "length"), "blocks").cast("int"))
        .groupBy(*key, "blocks", "block")
        .agg(F.sort_array(F.collect_list(F.struct("rest", "n", "length"))).alias("words"))
        .where((F.size("words") > 1) | (F.col("blocks") > 1))
    )
    others = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    pairs = blocks.where("blocks = 1").select(*key, "words", F.col("words").alias("others")).unionByName(
        blocks.where("blocks > 1")
        .select(*key, "words", F.col("block").alias("a"), others.alias("b"))
        .join(
            blocks.where("blocks > 1").select(*key, F.col("words").alias("others"), F.col("block").alias("b"), others.alias("a")),
            [*key, "a", "b"],
        )
        .select(*key, "words", "others")
    )

    def looked_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            portion = np.cumsum(np.diff(batch.column("words").offsets.to_numpy())) // LOOKED_UP
            for n in np.unique(portion):
                at = np.flatnonzero(portion == n)
                yield _near(batch.slice(int(at[0]), len(at)))

    found = pairs.mapInArrow(looked_up, "word string, n_near long, near_n long, near string")
    best = F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("best")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best).select(
        "word", "n_near", F.col("best.near").alias("near"), (-F.col("best.n")).alias("near_n")
    )


def group_spellings(
    docs: DataFrame,
    text_col: str = "text",
    min_length: int = MIN_LENGTH,
    min_count: int = MIN_COUNT,
    ratio: int = RATIO,
) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every word of the texts, see ``count_words``.

    ``form`` is the commonest word one edit away (of equally common ones the first by code
    points) if it is at least ``ratio`` times as common, else null. ``root`` is where following
    the forms ends, the word itself if it has none. Null and empty texts have no words;
    repeated rows count as often as they stand there; other columns are ignored.
    """
    if min_length < 4 or ratio < 2:
        raise ValueError("words need four letters at least, and forms must be more common than their variants")
    words = materialize(count_words(docs, text_col, min_length, min_count))
    is_form = F.col("near_n") >= ratio * F.col("n")
    found = materialize(
        words.join(near_words(words), "word", "left").select(
            "word",
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(is_form, F.col("near")).alias("form"),
            F.when(is_form, F.col("near_n")).alias("form_n"),
        )
    )
    # Each step to a form multiplies the count by the ratio, which bounds the steps; each round doubles them.
    steps = log10(max(2, found.agg(F.max("n")).first()[0] or 0)) / log10(ratio)
    roots = found.where("form is not null").select("word", F.col("form").alias("root"))
    for _ in range(ceil(log2(max(1.0, steps)))):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = materialize(roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root")))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
