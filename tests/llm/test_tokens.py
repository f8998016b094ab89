"""Token ids and token files against the tokenizer libraries, on made-up texts."""

from __future__ import annotations

import base64
import os
import struct
import zlib

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cellar.llm import byte_bpe, token_files
from cellar.llm.elias_fano import EliasFano
from cellar.llm.word_ids import word_ids

WORD_FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
RANKS_FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")

# Made up for the test: scripts, marks, separators and strings that look like special tokens.
ODD = [
    None, "", " ", "\n\n", "It's 10,000.5 \x1c a\x1db", "H̱a Áb İstanbul", "<|endoftext|> a<|endoftext|>b",
    "日本語 🙂🙂!", "a  b \n c\t", "don't we'll 'S", "x" * 3000, " " * 3000 + "y", "é.é " * 900, "a'r e're " * 700,
]
SCHEMA = "text string, doc_id long, row string, ids int"


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts, a null id, repeated rows, and extra columns named like the operators' own."""
    rows = [(t, i, "r", 1) for i, t in enumerate(ODD)]
    return spark.createDataFrame(rows + [rows[9], rows[12], ("null id", None, None, None)], SCHEMA)


@pytest.fixture(scope="module")
def encoding():
    lines = open(RANKS_FILE, "rb").read().splitlines()
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    return tiktoken.Encoding("test", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})


@given(st.lists(st.integers(0, 10**6), max_size=700))
@settings(max_examples=60, deadline=None)
def test_elias_fano_returns_every_value(steps):
    values = np.cumsum(np.array(steps, dtype=np.int64))
    coded = EliasFano.encode(values)
    assert (coded.values() == values).all()
    assert [coded.select(i) for i in range(len(values))] == values.tolist()


@given(st.lists(st.sampled_from(["Ab", "é", "'s", " ", "\n", "\x1c", "H̱", "12", ".", "ſ", "<|endoftext|>"]), max_size=9))
@settings(max_examples=200, deadline=None)
def test_word_ids_equal_the_library(parts):
    text, encoder = "".join(parts), word_ids(open(WORD_FILE, encoding="utf-8").read())
    assert encoder.encode(text) == encoder.whole(text)


def test_token_files_hold_all_ids_in_order(spark, docs, tmp_path):
    tokenizer = Tokenizer.from_file(WORD_FILE)
    token_files.write_token_files(docs, str(tmp_path / "t"), WORD_FILE, end_id=2, block_tokens=50)
    got = [tuple(r) for r in token_files.read_token_files(spark, str(tmp_path / "t")).orderBy("start").collect()]
    rows = sorted(((r.doc_id, r.text) for r in docs.collect()), key=lambda r: (r[0] is not None, r[0], r[1] or ""))
    want, start = [], 0
    for doc_id, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        want.append((doc_id, start, len(ids), struct.pack(f"<{len(ids)}I", *ids)))
        start += len(ids)
    assert [(a, b, c, zlib.crc32(d)) for a, b, c, d in got] == [(a, b, c, zlib.crc32(d)) for a, b, c, d in want]


def test_token_files_of_no_documents(spark, docs, tmp_path):
    token_files.write_token_files(docs.limit(0), str(tmp_path / "t"), WORD_FILE, end_id=2)
    assert token_files.read_token_files(spark, str(tmp_path / "t")).count() == 0


@pytest.mark.parametrize("chunk", [7, 100, 1 << 16])
def test_byte_bpe_in_chunks_equals_the_library(docs, encoding, chunk):
    encoded = byte_bpe.encode(docs, RANKS_FILE, chunk_chars=chunk)
    rows = byte_bpe.decode(encoded, RANKS_FILE).collect()
    got = sorted((str(r.doc_id), r.n_tokens, bytes(r.ids), bytes(r.bytes)) for r in rows)
    want = []
    for r in docs.collect():
        ids = encoding.encode_ordinary(r.text or "")
        want.append((str(r.doc_id), len(ids), struct.pack(f"<{len(ids)}I", *ids), (r.text or "").encode()))
    assert got == sorted(want)


def test_byte_bpe_of_no_documents(docs):
    assert byte_bpe.encode(docs.limit(0), RANKS_FILE).count() == 0


@given(st.text(alphabet="ab '\n\ts1.é", max_size=40), st.integers(1, 30))
@settings(max_examples=300, deadline=None)
def test_common_boundaries_are_boundaries_of_the_whole(text, middle):
    import regex

    at = byte_bpe.common_boundary(text, middle) if middle < len(text) else None
    assert at is None or at in {m.end() for m in regex.finditer(byte_bpe.PATTERN, text)}
