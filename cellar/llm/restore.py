"""Noisy-channel restoration of words that were disguised.

A disguised word is read as the output of a channel that swaps letters for look-alikes,
repeats them and puts spaces or other characters between them. All ways to undo that form a
lattice; the Viterbi algorithm finds the likeliest path through it under a character
language model, three letters at a time.
"""

from __future__ import annotations

import re

import numpy as np

#: Letters that a character may stand for.
LOOK_ALIKES = {
    "0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "€": "e", "£": "l", "¡": "i",
}
LOOK_ALIKE_COST = -1.0
DROP_COST = -1.5
REPEAT_COST = -0.5
JOIN_COST = -1.0

#: Symbols of the model: 0 is anything but a letter, then a to z, then the Latin-1 letters.
SYMBOLS = 60
LETTER_RUN = re.compile(r"(\w)\1")


def symbol_table() -> np.ndarray:
    """Code point (up to 256, which stands for all others) -> symbol."""
    table = np.zeros(257, dtype=np.int64)
    table[97:123] = range(1, 27)
    table[0xDF:0x100] = range(27, SYMBOLS)
    return table


TABLE = symbol_table()


def symbols(text: str) -> np.ndarray:
    """Symbols of a lower-cased text, with a boundary on both sides."""
    codes = np.frombuffer(f" {text} ".encode("utf-32-le", "surrogatepass"), dtype="<u4")
    return TABLE[np.minimum(codes, 256)]


def count_trigrams(text: str) -> np.ndarray:
    s = symbols(text)
    return (s[:-2] * SYMBOLS + s[1:-1]) * SYMBOLS + s[2:]


def log_model(counts: np.ndarray) -> np.ndarray:
    """Log probabilities of a symbol after two others, smoothed by its own frequency."""
    cube = counts.reshape(SYMBOLS, SYMBOLS, SYMBOLS).astype(np.float64)
    single = cube.sum(axis=(0, 1)) + 1
    pair = cube.sum(axis=0) + 5 * single / single.sum()
    pair /= pair.sum(axis=1, keepdims=True)
    full = cube + 5 * pair[None]
    return np.log(full / full.sum(axis=2, keepdims=True)).astype(np.float32)


def is_disguised(word: str) -> bool:
    """Whether a lower-case word has anything for the channel to undo."""
    return word != "" and (not word.isalpha() or LETTER_RUN.search(word) is not None)


def may_say(c: str) -> str:
    """The letters that a character may stand for."""
    return LOOK_ALIKES.get(c, "") + (c if c.isalpha() else "")


def restore(word: str, model: np.ndarray) -> str:
    """The likeliest letters behind a lower-case word, or words with the spaces that are likely; may be empty."""
    paths: dict[tuple[int, int], tuple[float, tuple | None]] = {(0, 0): (0.0, None)}
    before = ""
    for c in word:
        options = [(x, LOOK_ALIKE_COST) for x in LOOK_ALIKES.get(c, "")]
        if c == " ":
            options += [(c, 0.0), ("", JOIN_COST)]
        elif c.isalpha():
            options.append((c, 0.0))
            if c == before:
                options.append(("", REPEAT_COST))
        else:
            options.append(("", DROP_COST))
        before = c
        coded = [(x, cost, int(TABLE[min(ord(x), 256)]) if x else 0) for x, cost in options]
        step: dict[tuple[int, int], tuple[float, tuple | None]] = {}
        for (a, b), (score, out) in paths.items():
            for letter, cost, s in coded:
                if letter:
                    key, value = (b, s), score + cost + float(model[a, b, s])
                else:
                    key, value = (a, b), score + cost
                if key not in step or value > step[key][0]:
                    step[key] = (value, (out, letter) if letter else out)
        paths = step
    out = max(((score + float(model[a, b, 0]), out) for (a, b), (score, out) in paths.items()), key=lambda x: x[0])[1]
    letters = []
    while out:
        out, letter = out
        letters.append(letter)
    return "".join(reversed(letters))
