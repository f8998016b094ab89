"""Fuzzy keys for 23-bit words from the perfect binary Golay code.

Every 23-bit word lies within 3 bits of exactly one of the 4,096 codewords. The keys of
a word are the codewords within 4 bits: its own, and, where that one is 3 bits away,
five more. Any two words that differ in at most 2 bits share a key, because the word
between them decodes to a codeword that is near both.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import combinations

import numpy as np

BITS = 23
#: x^11 + x^9 + x^7 + x^6 + x^5 + x + 1, which generates the code.
GENERATOR = 0b101011100011


@lru_cache(maxsize=1)
def nearest_codeword() -> np.ndarray:
    """For every 23-bit word the number (0 to 4095) of its codeword."""
    messages = np.arange(1 << 12, dtype=np.uint32)
    codewords = np.zeros_like(messages)
    for i in range(12):
        codewords ^= (messages >> i & 1) * np.uint32(GENERATOR << i)
    table = np.zeros(1 << BITS, dtype=np.uint16)
    for weight in range(4):
        for places in combinations(range(BITS), weight):
            table[codewords ^ np.uint32(sum(1 << p for p in places))] = messages
    return table


def fuzzy_keys(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(row, key)``: every key of every word, each once, rows ascending."""
    table = nearest_codeword()
    flips = np.array([0, *(1 << i for i in range(BITS))], dtype=np.uint32)
    keys = np.sort(table[words.astype(np.uint32)[:, None] ^ flips], axis=1)
    first = np.ones(keys.shape, dtype=bool)
    first[:, 1:] = keys[:, 1:] != keys[:, :-1]
    return np.nonzero(first)[0], keys[first]
