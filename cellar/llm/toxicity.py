"""Toxicity scores that see through disguised words.

Words are first restored by a noisy-channel decoder (``restore``), whose character model
is counted over all documents. The restored words are then matched with a lexicon of
word beginnings that is learned from labelled documents.

The lexicon is a short one that explains the toxic examples: of all beginnings that
hardly ever stand in clean examples, the one that explains most toxic examples is taken
first, then the next, until each example is explained a few times over. What toxic
documents merely share, such as the words of copied texts, explains little that is new
and stays out.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Collection, Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellar.jobs.context import materialize
from cellar.llm.batches import parts
from cellar.llm.restore import SYMBOLS, count_trigrams, is_disguised, log_model, may_say, restore

#: Labelled documents that the lexicon is learned from, chosen by a hash of the id among those with a text.
TRAINING_ROWS = 20_000
PREFIXES = range(4, 8)
#: Examples that a beginning needs, as a number and as a share of the toxic ones, and how
#: often each toxic example is explained.
LEAST_EXAMPLES = 3
LEAST_SHARE = 0.005
EXPLAINED = 3
#: Toxic examples that weigh as much as one clean example with the same beginning.
CLEAN_WEIGHT = 10
EDGES = ".,;:!?'\"()[]{}#%&*-_~/\\<>"
#: Edges that stand for no letter.
SILENT_EDGES = EDGES.replace("!", "")
#: Letters standing alone in a row that are read together.
SPACED = 4
#: Characters whose trigrams are counted at once.
COUNTED = 1 << 20
#: Words whose evidence a task keeps, about 120 bytes each; beyond it starts afresh.
CACHED_WORDS = 100_000


@dataclass(frozen=True)
class ToxicityModel:
    """``lexicon``: word beginning, or whole word with a final space -> chance that its document is toxic."""

    characters: np.ndarray
    lexicon: dict[str, float] = field(default_factory=dict)
    base: float = 0.5


class Readings:
    """What a word, or words with spaces, may say: itself without edges, and restored if it looks disguised.

    Restoring is the costly part. With ``entries`` (beginnings, see ``beginnings``) only those
    words are restored whose letters, however read, lead to an entry or to the start of one.
    """

    def __init__(self, characters: np.ndarray, entries: Collection[str] | None = None):
        self.entries = None if entries is None else frozenset(entries)
        self.starts = {b[:n] for b in entries or () for n in range(1, len(b.rstrip()) + 1)}
        self.restored = lru_cache(CACHED_WORDS // 10)(lambda word: restore(word, characters).split())

    def leads_on(self, word: str, heads: Collection[str]) -> bool:
        """Whether ``word``, read on from one of ``heads``, may reach an entry or end inside one."""
        at, before = set(heads), ""
        for c in word:
            stays = not c.isalpha() or c == before
            found = {x for head in at for letter in may_say(c) if (x := head + letter) in self.starts}
            if not self.entries.isdisjoint(found):
                return True
            at = found | at if stays else found
            if c == " ":
                if any(head + " " in self.entries for head in at):
                    return True
                at.add("")
            elif not at and " " not in word:
                return False
            before = c
        return at != {""}

    def __call__(self, word: str, heads: Collection[str] = ("",)) -> set[str]:
        lower = word.lower()
        plain = lower.strip(EDGES)
        said = set() if " " in plain else {plain}
        for w in {plain, lower.strip(SILENT_EDGES)}:
            if is_disguised(w) and (self.entries is None or self.leads_on(w, heads)):
                said.update(self.restored(w))
        return said - {""}


def beginnings(word: str) -> list[str]:
    return [*(word[:n] for n in PREFIXES if n <= len(word)), word + " "]


def text_words(text: str | None) -> set[str]:
    """The distinct words of a text, and each row of letters that stand alone, with its spaces."""
    words = (text or "").split()
    found = set(words)
    single = bytes([len(w) == 1 for w in words])
    at = single.find(b"\1" * SPACED)
    while at >= 0:
        end = single.find(b"\0", at)
        end = len(words) if end < 0 else end
        found.add(" ".join(words[at:end]))
        at = single.find(b"\1" * SPACED, end)
    return found


class Evidence(dict):
    """Word -> the strongest lexicon entry it matches, or None."""

    def __init__(self, model: ToxicityModel):
        super().__init__()
        self.model = model
        self.read = Readings(model.characters, model.lexicon.keys())
        self.stems = frozenset(b[:n] for b in model.lexicon for n in range(1, len(b.rstrip())))
        self.starts: dict[str, set[str]] = {}

    def __missing__(self, word: str) -> str | None:
        lexicon = self.model.lexicon
        said = self.read(word)
        if stems := said & self.stems:
            self.starts[word] = stems
        hits = [b for r in said for b in beginnings(r) if b in lexicon]
        best = self[word] = max(hits, key=lexicon.__getitem__, default=None)
        return best

    def split_words(self, text: str) -> set[str]:
        """Neighbouring words that may be pieces of one in the lexicon, with their spaces."""
        found, words = set(), text.split()
        for i, word in enumerate(words):
            heads, end = self.starts.get(word), i + 1
            while heads and end < len(words):
                joined = {h + r for h in heads for r in self.read(words[end], heads)}
                end += 1
                if any(b in self.model.lexicon for x in joined for b in beginnings(x)):
                    found |= {" ".join(words[i:end]), " ".join(words[i : end + 1])}
                heads = joined & self.stems
        return found

    def score(self, text: str | None) -> float:
        """Chance that at least one of a text's lexicon entries makes it toxic."""
        if len(self) >= CACHED_WORDS:
            self.clear()
            self.starts.clear()
        hits = {self[w] for w in text_words(text)}
        hits = (hits | {self[w] for w in self.split_words(text or "")}) - {None}
        clean = 1.0
        for h in sorted(hits):
            clean *= 1 - self.model.lexicon[h]
        return 1 - clean if hits else self.model.base


def character_model(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """Character language model of all texts; the driver gets one count per kind of trigram."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SYMBOLS**3, dtype=np.int64)
        for batch in parts(batches):
            texts = "\n".join([t or "" for t in batch.column(0).to_pylist()]).lower()
            for at in range(0, len(texts), COUNTED):
                total += np.bincount(count_trigrams(texts[at : at + COUNTED]), minlength=SYMBOLS**3)
        kinds = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(kinds), pa.array(total[kinds])], names=["trigram", "n"])

    rows = docs.select(text_col).mapInArrow(counted, "trigram long, n long").groupBy("trigram").agg(F.sum("n").alias("n"))
    found = rows.toArrow()
    counts = np.zeros(SYMBOLS**3, dtype=np.int64)
    counts[found.column("trigram").to_numpy()] = found.column("n").to_numpy()
    return log_model(counts)


def _lexicon_counts(examples: DataFrame, characters: np.ndarray, only: frozenset[str] | None) -> dict[str, int]:
    """Beginning -> number of examples (``text``) that have it, for all of them or for some."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[str] = Counter()
        read = lru_cache(CACHED_WORDS // 10)(Readings(characters, only))
        for batch in batches:
            for text in batch.column(0):
                mine = {b for w in text_words(text.as_py()) for r in read(w) for b in beginnings(r)}
                found.update(mine if only is None else mine & only)
        yield pa.RecordBatch.from_arrays(
            [pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], names=["beginning", "n"]
        )

    rows = examples.select("text").mapInArrow(counted, "beginning string, n long").groupBy("beginning").agg(F.sum("n").alias("n"))
    least = LEAST_EXAMPLES if only is None else 1
    return {r.beginning: r.n for r in rows.where(F.col("n") >= least).toLocalIterator()}


def _explained_by(examples: DataFrame, characters: np.ndarray, strong: frozenset[str]) -> dict[str, set[int]]:
    """Strong beginning -> the examples (``example, text``) that have it."""

    def paired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read = lru_cache(CACHED_WORDS // 10)(Readings(characters, strong))
        for batch in parts(batches):
            found = [
                (example, b)
                for example, text in zip(batch.column(0).to_pylist(), batch.column(1))
                for b in {b for w in text_words(text.as_py()) for r in read(w) for b in beginnings(r)} & strong
            ]
            yield pa.RecordBatch.from_arrays(
                [pa.array([x for x, _ in found], pa.int64()), pa.array([b for _, b in found], pa.string())],
                names=["example", "beginning"],
            )

    found: dict[str, set[int]] = defaultdict(set)
    for row in examples.select("example", "text").mapInArrow(paired, "example long, beginning string").toLocalIterator():
        found[row.beginning].add(row.example)
    return found


def learn(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    usable: Column | None = None,
    training_rows: int = TRAINING_ROWS,
) -> ToxicityModel:
    """Fit a model on at most ``training_rows`` labelled documents, after the character model on all.

    ``usable`` restricts which rows of ``labels`` may be learned from. Equal texts are one
    example, toxic if any of them is labelled so. Without a toxic example every text scores the share of toxic labels.
    """
    characters = character_model(docs, text_col)
    chosen = labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull() & (F.lit(True) if usable is None else usable))
    chosen = chosen.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("toxic"))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    chosen = chosen.join(texts.where("text is not null").select("id"), "id", "left_semi").orderBy(F.xxhash64("id"), "id")
    chosen = chosen.limit(training_rows).dropDuplicates(["id"])
    examples = materialize(texts.join(F.broadcast(chosen), "id").groupBy("text").agg(F.max("toxic").alias("toxic")))
    examples = examples.withColumn("example", F.monotonically_increasing_id())
    toxic, clean = examples.where("toxic = 1"), examples.where("toxic != 1")
    n_toxic, n_clean = toxic.count(), clean.count()
    base = (n_toxic + 0.5) / (n_toxic + n_clean + 1)

    in_toxic = _lexicon_counts(toxic, characters, None)
    in_clean = _lexicon_counts(clean, characters, frozenset(in_toxic))
    chance = {b: (n + 0.5) / (n + in_clean.get(b, 0) + 1) for b, n in in_toxic.items()}
    strong = frozenset(b for b, p in chance.items() if p >= 0.8)

    examples_of = _explained_by(toxic, characters, strong)
    lexicon: dict[str, float] = {}
    explained = Counter()
    while examples_of:
        gain = lambda b: len(examples_of[b]) - CLEAN_WEIGHT * in_clean.get(b, 0)
        best = max(examples_of, key=lambda b: (gain(b), chance[b], -len(b), b))
        if len(examples_of[best]) < max(LEAST_EXAMPLES, LEAST_SHARE * n_toxic):
            break
        lexicon[best] = chance[best]
        explained.update(examples_of[best])
        done = {i for i in examples_of[best] if explained[i] >= EXPLAINED}
        examples_of = {
            b: e - done for b, e in examples_of.items() if not (b.startswith(best) or best.startswith(b)) and e - done
        }
    left = n_toxic - len(explained)
    missed = (left + 0.5) / (left + n_clean + 1)
    return ToxicityModel(characters, lexicon, missed if lexicon else base)


def score(docs: DataFrame, model: ToxicityModel, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """``docs`` with each text's score between 0 and 1 as ``score_col``, which replaces a column of that name.

    A null or empty text scores like one without any evidence. Every row is scored by its
    text alone, so repeated rows score alike.
    """
    docs = docs.drop(score_col)
    at = docs.columns.index(text_col)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        evidence = Evidence(model)
        for batch in parts(batches):
            scores = pa.array([evidence.score(t.as_py()) for t in batch.column(at)], pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], names=[*batch.schema.names, score_col])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema) + f", `{score_col}` double"
    return docs.mapInArrow(scored, schema)
