"""BPE of words as a stream: tokens come out as soon as no later character can change them.

Byte-pair encoding merges neighbouring tokens in the order of a merge list, so what follows
a token can take its end away. How far that reaches is fixed by the list. A token is lost
only if it, or a piece at its end, merges to the right by an earlier rule; the right part
of that rule must itself not lose its start to a still earlier one; and so on. The longest
such chain is the ``lookahead``: a token with that many characters after it is final. A word of any
length is therefore encoded in a window that moves from one final token to the next.

Decoding is a state machine as well: it takes bytes of ids in any portions, keeps an
incomplete id for the next one, and gives text.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import islice
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cellar.llm.batches import parts
from cellar.llm.word_ids import byte_alphabet

#: What the vocabulary's split pattern takes for white space.
WHITE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
WORDS = re.compile(f"[^{WHITE}]+")
#: Python's ``split`` takes these for white space, the vocabulary does not.
NOT_WHITE = re.compile("[\x1c-\x1f]")
TRAILING = ".,;:!?#$%&*|"
#: Words whose ids a task keeps, about 200 bytes each; beyond it starts afresh.
CACHED_WORDS = 500_000


class MergeRules:
    """The merge list by token ids, and how far it looks ahead."""

    def __init__(self, vocabulary: dict[str, int], merges: Iterable[tuple[str, str]]):
        self.ranks: dict[tuple[int, int], int] = {}
        self.results: list[int] = []
        size = {i: len(token.removesuffix("</w>")) for token, i in vocabulary.items()}
        # Characters after a token that decide whether it is formed at all, and whether a rule so far takes it.
        forming, taking = dict.fromkeys(size, 0), dict.fromkeys(size, 0)
        for rank, (left, right) in enumerate(merges):
            a, b, whole = vocabulary[left], vocabulary[right], vocabulary[left + right]
            self.ranks[a, b] = rank
            self.results.append(whole)
            forming[whole] = max(forming[b], taking[b])
            taking[a] = max(taking[a], size[b] + forming[whole])
        self.longest = max(size.values())
        self.lookahead = max(*forming.values(), *taking.values())

    def merge(self, tokens: list[int]) -> list[int]:
        """Apply the rules to ``tokens`` in place: always the first of the list that fits, at its first place."""
        rank, results, none = self.ranks.get, self.results, len(self.results)
        fits = [rank(pair, none) for pair in zip(tokens, tokens[1:])]
        fits.append(none)
        while (rule := min(fits)) != none:
            at = fits.index(rule)
            whole = tokens[at] = results[rule]
            del tokens[at + 1], fits[at]
            if at:
                fits[at - 1] = rank((tokens[at - 1], whole), none)
            if at + 1 < len(tokens):
                fits[at] = rank((whole, tokens[at + 1]), none)
        return tokens


class StreamBpe(dict):
    """One worker's encoder and decoder; as a mapping: a word between white space -> its ids as bytes."""

    def __init__(self, tokenizer_json: str):
        super().__init__()
        described = json.loads(tokenizer_json)
        if described["model"]["end_of_word_suffix"] != "</w>" or described["decoder"]:
            raise ValueError("not a vocabulary of words with </w> at their ends")
        vocabulary = described["model"]["vocab"]
        self.library = Tokenizer.from_str(tokenizer_json)
        self.special = {t["content"]: t["id"] for t in described["added_tokens"]}
        self.at_special = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")")
        self.merges = MergeRules(vocabulary, map(tuple, described["model"]["merges"]))
        self.letters = byte_alphabet()
        self.inner = {c: vocabulary[c] for c in self.letters.values()}
        self.final = {c: vocabulary[c + "</w>"] for c in self.letters.values()}
        self.tokens = {i: token for token, i in [*vocabulary.items(), *self.special.items()]}
        #: Characters that are merged at once.
        self.window = 4 * (self.merges.lookahead + self.merges.longest)

    def stream(self, letters: Iterable[str]) -> Iterator[int]:
        """Ids of one word, given by its characters in the byte alphabet; keeps ``window`` of them at most."""
        rest, held = iter(letters), ""
        while len(held := held + "".join(islice(rest, self.window + 1 - len(held)))) > self.window:
            inner = held[:-1]  # the last character is another token if the word ends there
            end = stable = 0
            for token in self.merges.merge(list(map(self.inner.__getitem__, inner))):
                end += len(self.tokens[token])
                if len(inner) - end < self.merges.lookahead:
                    break
                stable = end
                yield token
            held = held[stable:]
        if held:
            yield from self.merges.merge([*map(self.inner.__getitem__, held[:-1]), self.final[held[-1]]])

    def word(self, letters: str) -> list[int]:
        if len(letters) > self.window:
            return list(self.stream(letters))
        return self.merges.merge([*map(self.inner.__getitem__, letters[:-1]), self.final[letters[-1]]])

    def __missing__(self, word: str) -> bytes:
        core = word.rstrip(TRAILING)
        if not core.isalpha() or max(core) >= "\u0100":
            pieces = self.library.pre_tokenizer.pre_tokenize_str(self.library.normalizer.normalize_str(word))
            ids = array("I", [i for letters, _ in pieces for i in self.word(letters)]).tobytes()
        elif core != word:
            return self[core] + self[word[len(core) :]]
        elif (lower := word.lower()) != word:
            return self[lower]
        else:
            letters = word if word.isascii() else word.encode().decode("latin-1").translate(self.letters)
            ids = array("I", self.word(letters)).tobytes()
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        """Ids of a text as little-endian unsigned 32-bit integers, without special tokens of its own."""
        if not text:
            return b""
        if "<" in text and len(pieces := self.at_special.split(text)) > 1:
            ids = [self.special[p].to_bytes(4, "little") if p in self.special else self.encode(p) for p in pieces]
            return b"".join(ids)
        words = WORDS.findall(text) if NOT_WHITE.search(text) else text.split()
        return b"".join(map(self.__getitem__, words))

    def decoder(self) -> TokenText:
        return TokenText(self.tokens)


class TokenText:
    """Bytes of ids, in any portions -> the tokens as text, separated by spaces as the vocabulary's own decoder does."""

    def __init__(self, tokens: dict[int, str]):
        self.tokens = tokens
        self.held = b""
        self.started = False

    def feed(self, portion: bytes) -> str:
        ids = self.held + portion
        whole = len(ids) - len(ids) % 4
        self.held = ids[whole:]
        if not whole:
            return ""
        text = " ".join(map(self.tokens.__getitem__, memoryview(ids)[:whole].cast("I")))
        text = " " + text if self.started else text
        self.started = True
        return text

    def finish(self) -> None:
        if self.held:
            raise ValueError("the ids end within an id")


def words_of(decoded: str) -> str:
    """Readable words behind decoded tokens: lower-cased, one space between them."""
    letter = {c: b for b, c in byte_alphabet().items()}
    words = decoded.replace(" ", "").split("</w>")
    return " ".join(bytes(map(letter.__getitem__, w)).decode(errors="replace") for w in words).rstrip(" ")


@lru_cache(maxsize=2)
def stream_bpe(tokenizer_json: str) -> StreamBpe:
    """The worker's own encoder, kept between tasks."""
    return StreamBpe(tokenizer_json)


def round_trip(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, n_tokens, ids, decoded`` for every row of ``docs``: its ids, and the text that they decode to.

    ``ids`` are little-endian unsigned 32-bit integers. A null or empty text has none and
    decodes to the empty text. Each row is encoded by itself, so repeated rows give equal
    rows and other columns are ignored.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = stream_bpe(tokenizer_json)
        for batch in parts(batches):
            ids, texts = [], []
            for text in batch.column(1):
                ids.append(coder.encode(text.as_py()))
                decoder = coder.decoder()
                texts.append(decoder.feed(ids[-1]))
                decoder.finish()
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(ids, pa.binary()), pa.array(texts, pa.string())], names=["id", "ids", "decoded"]
            )
        coder.clear()  # workers live on, and the next stage needs the memory

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(coded, f"id {kind}, ids binary, decoded string").select(
        F.col("id").alias(id_col), (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids", "decoded"
    )
