"""Word-by-word encoding with a ``tokenizers`` vocabulary that drops white space.

Such a tokenizer never joins text across white space, so the ids of a text are
those of its words in order. Natural text repeats its words, so each worker keeps
the ids of the words it has met (a bounded number) and the library encodes only
new ones. Plain words (letters, then punctuation) go straight to the library's BPE
model; every other word takes its full pipeline.
"""

from __future__ import annotations

import json
from array import array
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

#: Words whose ids a worker keeps, about 200 bytes each; beyond it starts afresh.
CACHED_WORDS = 1_000_000
TRAILING = ".,;:!?#$%&*|"
#: Python splits words at these, the tokenizers library does not.
SEPARATORS = "\x1c\x1d\x1e\x1f"


def byte_alphabet() -> dict[int, str]:
    """Byte -> the printable character that stands for it in byte-level vocabularies."""
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in own]
    return {b: chr(b) for b in own} | {b: chr(256 + i) for i, b in enumerate(others)}


class WordIds(dict):
    """Word -> its ids as little-endian bytes of ``dtype``."""

    def __init__(self, tokenizer_json: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.model = self.tokenizer.model
        size = max(self.tokenizer.get_vocab().values()) + 1
        self.dtype = np.dtype("<u2" if size <= 1 << 16 else "<u4")
        self.letters = byte_alphabet()
        self.whole_if = [*SEPARATORS, *(t["content"] for t in json.loads(tokenizer_json)["added_tokens"])]

    def pack(self, ids: list[int]) -> bytes:
        return array("H" if self.dtype.itemsize == 2 else "I", ids).tobytes()

    def whole(self, text: str) -> bytes:
        return self.pack(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def __missing__(self, word: str) -> bytes:
        core = word.rstrip(TRAILING)
        if not core.isalpha() or max(core) >= "Ā":
            ids = self.whole(word)
        elif core != word:
            ids = self[core] + self[word[len(core) :]]
        elif (lower := word.lower()) != word:
            ids = self[lower]
        else:
            mapped = word.encode().decode("latin-1").translate(self.letters)
            ids = self.pack([t.id for t in self.model.tokenize(mapped)])
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        """Ids of a whole text, as ``tokenizer.encode(text, add_special_tokens=False)``."""
        if not text:
            return b""
        if any(s in text for s in self.whole_if):
            return self.whole(text)
        return b"".join([self[w] for w in text.split()])


@lru_cache(maxsize=2)
def word_ids(tokenizer_json: str) -> WordIds:
    """The worker's own encoder, kept between tasks."""
    return WordIds(tokenizer_json)
