"""Periodic runs against a search of every start and period, on made-up texts."""

from __future__ import annotations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from cellar.llm.periodic_runs import collapse_runs, find_runs


def all_runs(words: list, min_exponent: int, min_words: int) -> list[tuple[int, int, int]]:
    n, found = len(words), []
    for start in range(n):
        for period in range(1, (n - start) // 2 + 1):
            end = start + period
            while end < n and words[end] == words[end - period]:
                end += 1
            longest = start == 0 or words[start - 1] != words[start - 1 + period]
            smallest = not any(words[start : end - q] == words[start + q : end] for q in range(1, period))
            if longest and smallest and end - start >= max(min_words, min_exponent * period):
                found.append((start, end - start, period))
    return found


@given(
    st.lists(st.tuples(st.lists(st.integers(0, 2), min_size=1, max_size=7), st.integers(1, 8)), max_size=5),
    st.sampled_from([(4, 6), (2, 2), (3, 1)]),
)
@settings(max_examples=400, deadline=None)
def test_runs_are_those_of_a_full_search(phrases, limits):
    words = [w for phrase, times in phrases for w in phrase * times]
    assert find_runs(np.array(words, dtype=np.int64), *limits) == all_runs(words, *limits)


def test_runs_of_odd_documents(spark):
    texts = [
        None, "", " \n\t ", "a", "no no no no no no", "no no no no no",
        "x \x1c \x1c \x1c \x1c \x1c \x1c", "ä b\nä b ä\tb  ä b c", "spam " * 60_000, "la la la la la la",
    ]
    rows = [(i, t, "r") for i, t in enumerate(texts)] + [(4, texts[4], "r"), (None, texts[7], None)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, runs string")
    got = {(r.doc_id, r.collapsed): [tuple(x) for x in r.runs] for r in collapse_runs(docs).collect()}
    assert got == {
        (0, ""): [], (1, ""): [], (2, ""): [], (3, "a"): [], (4, "no"): [(0, 6, 1)], (5, texts[5]): [],
        (6, "x \x1c"): [(1, 6, 1)], (7, "ä b c"): [(0, 8, 2)], (8, "spam"): [(0, 60_000, 1)],
        (9, "la"): [(0, 6, 1)], (None, "ä b c"): [(0, 8, 2)],
    }
    assert collapse_runs(docs).count() == len(rows)
    assert collapse_runs(docs.limit(0)).collect() == []
