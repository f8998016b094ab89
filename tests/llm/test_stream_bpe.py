"""Streamed BPE against the tokenizers library, on made-up texts."""

from __future__ import annotations

import os
import struct

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cellar.llm.stream_bpe import round_trip, stream_bpe, words_of

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
LIBRARY = Tokenizer.from_file(FILE)
PARTS = ["a", "th", "ing", "é", "1", "'s", "'", "!", "日", "🙂", "ss", "<|endoftext|>", "\x1c", " ", "\x85", "Σ", "İ", "̱", "Ab"]


@pytest.fixture(scope="module")
def coder():
    return stream_bpe(open(FILE, encoding="utf-8").read())


def pack(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


@given(st.lists(st.sampled_from(PARTS), max_size=12), st.integers(1, 9))
@settings(max_examples=400, deadline=None)
def test_ids_and_decoded_text_equal_the_library(coder, pieces, portion):
    text = "".join(pieces)
    want = LIBRARY.encode(text, add_special_tokens=False).ids
    ids, decoder = coder.encode(text), coder.decoder()
    assert ids == pack(want)
    decoded = "".join(decoder.feed(ids[at : at + portion]) for at in range(0, len(ids), portion))
    decoder.finish()
    assert decoded == LIBRARY.decode(want, skip_special_tokens=False)


@given(st.lists(st.sampled_from(["a", "e", "n", "s", "t", "in", "th", "er"]), min_size=1, max_size=400))
@settings(max_examples=200, deadline=None)
def test_a_window_no_longer_than_needed_gives_the_same_tokens(coder, pieces):
    word, window = "".join(pieces), coder.window
    coder.window = coder.merges.lookahead + coder.merges.longest
    try:
        assert list(coder.stream(word)) == LIBRARY.encode(word, add_special_tokens=False).ids
    finally:
        coder.window = window


def test_decoded_tokens_are_readable(coder):
    assert words_of(coder.decoder().feed(coder.encode("Große  Wörter,\n日本!"))) == "große wörter , 日本 !"


def test_an_incomplete_id_is_an_error(coder):
    decoder = coder.decoder()
    decoder.feed(b"\1\0\0")
    with pytest.raises(ValueError):
        decoder.finish()


def test_round_trip_of_odd_documents(spark):
    texts = [None, "", " \n", "It's 10", "<|endoftext|> a<|startoftext|>", "x" * 30_000, "b c " * 50_000, "It's 10"]
    docs = spark.createDataFrame([(i % 7, t, 1) for i, t in enumerate(texts)] + [(None, "a", 1)], "doc_id int, text string, ids int")
    got = sorted((str(r.doc_id), r.n_tokens, bytes(r.ids), r.decoded) for r in round_trip(docs, FILE).collect())
    want = []
    for r in docs.collect():
        ids = LIBRARY.encode(r.text or "", add_special_tokens=False).ids
        want.append((str(r.doc_id), len(ids), pack(ids), LIBRARY.decode(ids, skip_special_tokens=False)))
    assert got == sorted(want)
    assert round_trip(docs.limit(0), FILE).collect() == []
