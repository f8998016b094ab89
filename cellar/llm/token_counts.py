"""Token counts by greedy longest match, in one pass over each word's bytes.

The vocabulary becomes a trie whose nodes also know what to do when no longer match
exists: which node to fall back to, and how many tokens are complete by then. Walking a
word through it adds up these counts, so the number of pieces comes out without any
piece being cut, and no byte is looked at again however long the partial matches are.

The last byte of a word is a symbol of its own, since vocabularies hold separate pieces
for the end of a word.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellar.llm.batches import parts
from cellar.llm.word_ids import byte_alphabet

#: Added to the last byte of a word.
LAST = 256
#: Letters, single digits, and runs of anything else, after common contractions.
WORD_PARTS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
#: Words whose counts a worker keeps, about 120 bytes each; beyond it starts afresh.
CACHED_WORDS = 300_000


class LongestMatch:
    """Automaton over a list of tokens, each a sequence of symbols."""

    def __init__(self, tokens: list[tuple[int, ...]]):
        self.next: list[dict[int, int]] = [{}]
        self.back: list[int | None] = [None]
        self.popped: list[int] = [0]
        ends = {self._node(t) for t in tokens if t}
        queue = [(0, symbol, node) for symbol, node in self.next[0].items()]
        for parent, symbol, node in queue:
            if node in ends:
                self.back[node], self.popped[node] = 0, 1
            else:
                at, count = self.back[parent], self.popped[parent]
                while at is not None and symbol not in self.next[at]:
                    count += self.popped[at]
                    at = self.back[at]
                if at is not None:
                    self.back[node], self.popped[node] = self.next[at][symbol], count
            queue += [(node, s, n) for s, n in self.next[node].items()]

    def _node(self, token: tuple[int, ...]) -> int:
        at = 0
        for symbol in token:
            if symbol not in self.next[at]:
                self.next[at][symbol] = len(self.next)
                self.next.append({})
                self.back.append(None)
                self.popped.append(0)
            at = self.next[at][symbol]
        return at

    def count(self, word: bytes) -> int:
        """Tokens of one word by greedy longest match; one if the vocabulary can't spell it."""
        next_, back, popped = self.next, self.back, self.popped
        at = total = 0
        for symbol in (*word[:-1], word[-1] + LAST):
            while symbol not in next_[at]:
                total += popped[at]
                at = back[at]
                if at is None:
                    return 1
            at = next_[at][symbol]
        while at:
            total += popped[at]
            at = back[at]
            if at is None:
                return 1
        return total


def word_end_tokens(tokenizer_json: str) -> list[tuple[int, ...]]:
    """Tokens of a byte-level vocabulary with a word-end suffix, as symbols."""
    model = json.loads(tokenizer_json)["model"]
    suffix, of = model["end_of_word_suffix"], {c: b for b, c in byte_alphabet().items()}
    out = []
    for token in model["vocab"]:
        body = token.removesuffix(suffix)
        if body and all(c in of for c in body):
            symbols = [of[c] for c in body]
            symbols[-1] += LAST * (body != token)
            out.append(tuple(symbols))
    return out


class WordCounts(dict):
    """White-space delimited word -> its number of tokens."""

    def __init__(self, tokenizer_json: str):
        super().__init__()
        self.automaton = LongestMatch(word_end_tokens(tokenizer_json))

    def __missing__(self, word: str) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        parts = WORD_PARTS.findall(unicodedata.normalize("NFC", word).lower())
        n = self[word] = sum([self.automaton.count(p.encode()) for p in parts])
        return n


@lru_cache(maxsize=2)
def word_counts(tokenizer_json: str) -> WordCounts:
    """The worker's own counter, kept between tasks."""
    return WordCounts(tokenizer_json)


def count_tokens(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, n_words, n_tokens`` for every row of ``docs``, without a shuffle.

    Texts are lower-cased. A null, empty or blank text has no words and no tokens.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = word_counts(tokenizer_json)
        for batch in parts(batches):
            words = [(t.as_py() or "").split() for t in batch.column(1)]
            n_tokens = [sum([counts[w] for w in ws]) for ws in words]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(map(len, words), pa.int64()), pa.array(n_tokens, pa.int64())],
                names=[id_col, "n_words", "n_tokens"],
            )

    schema = f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, n_words long, n_tokens long"
    return docs.select(id_col, text_col).mapInArrow(counted, schema)
