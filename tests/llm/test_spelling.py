"""Spelling groups against a comparison of every word with every other, on made-up texts."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cellar.llm import spelling


def one_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def grouped(counts: dict[str, int], ratio: int = 10) -> set[tuple]:
    near = {w: [x for x in counts if one_apart(w, x)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda x: (-counts[x], x), default=None)
        if best and counts[best] >= ratio * counts[w]:
            form[w] = best

    def root(w: str) -> str:
        return root(form[w]) if w in form else w

    return {(w, form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()}


@given(st.lists(st.text("abß", min_size=1, max_size=6), min_size=1, max_size=30, unique=True))
@settings(max_examples=200, deadline=None)
def test_one_pass_over_a_sorted_list_finds_all_near_words(words):
    words.sort()
    letters, lists = spelling._letters(words, 8), np.zeros(len(words), dtype=np.int64)
    found = spelling.one_edit_apart(letters, lists, letters, lists)
    want = [(i, j) for i, a in enumerate(words) for j, b in enumerate(words) if one_apart(a, b)]
    assert sorted(zip(*map(np.ndarray.tolist, found))) == want


@pytest.mark.parametrize("block_words", [3, 10_000])
def test_groups_equal_a_full_comparison(spark, monkeypatch, block_words):
    monkeypatch.setattr(spelling, "BLOCK_WORDS", block_words)
    rng = np.random.default_rng(5)
    counts = Counter({"straßen": 4000, "strassen": 300, "strasen": 25, "strasse": 25, "straen": 2, "xstraßen": 2, "seltenes": 2})
    for stem in ("abcdefg", "abcdefgh", "bcdefgh", "aaaaaaa"):
        for _ in range(60):
            word = list(stem)
            for _ in range(rng.integers(0, 3)):
                word[rng.integers(len(word))] = "abx"[rng.integers(3)]
            counts["".join(word)] += int(rng.integers(2, 90))
    text = [" ".join([w] * n) for w, n in counts.items()]
    rows = [(t, "r") for t in text] + [(None, "r"), ("", None), ("Einzeln; seltenes-STRASSEn ÜBERALL überall", "r")]
    docs = spark.createDataFrame(rows, "text string, word string")
    counts.update(["seltenes", "strassen"])
    want = grouped({w: n for w, n in counts.items() if len(w) >= 7})
    assert {tuple(r) for r in spelling.group_spellings(docs).collect()} == want


def test_no_documents(spark):
    assert spelling.group_spellings(spark.createDataFrame([], "text string")).collect() == []
