"""Byte-level BPE over whole documents, long ones in pieces that many tasks share.

A split pattern cuts a text into pre-tokens, and each is merged by itself, so a text may
be encoded in pieces as long as every cut is a pre-token boundary. For texts longer than
``chunk_chars``:

1. *Pre-tokenise chunks in parallel.* Each task sees two neighbouring chunks and splits
   them twice: from the start of the first and from the start of the second.
2. *Stitch.* From the first boundary that both splits share they agree for good, so the
   text is cut there. If a single pre-token spans the whole second chunk there is no such
   boundary; from there on the document stays one piece.
3. *Encode the pieces* in parallel and put their ids together again.

Other texts are one piece and are encoded where they are read, without a shuffle.
Decoding joins the bytes of the ids.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellar.jobs.context import materialize
from cellar.llm.batches import parts

#: The split pattern of the GPT-2 family of vocabularies.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK_CHARS = 1 << 16
#: Characters that an alternative of the pattern can look ahead.
LOOK_AHEAD = 4
#: Words whose ids a task keeps, about 200 bytes each; beyond it starts afresh.
CACHED_WORDS = 100_000


class _Irregular(Exception):
    """A word that white space follows directly on a space; such texts go through the library whole."""


class ByteBpe(dict):
    """One worker's encoder; as a mapping: a word -> ids of that word after a space.

    A space before anything but white space always starts a pre-token, so texts that
    only have such spaces are encoded word by word and each word's ids are kept.
    """

    def __init__(self, ranks: str, pattern: str):
        super().__init__()
        pairs = (line.split() for line in ranks.splitlines() if line)
        merges = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.encoding = tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=merges, special_tokens={})
        self.tokens = {rank: token for token, rank in merges.items()}

    def whole(self, text: str) -> bytes:
        return np.array(self.encoding.encode_ordinary(text), dtype="<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        if not word or word[0].isspace():
            raise _Irregular
        if len(self) >= CACHED_WORDS:
            self.clear()
        ids = self[word] = self.whole(" " + word)
        return ids

    def encode(self, text: str | None) -> bytes:
        """Ids of a text as little-endian unsigned 32-bit integers."""
        if not text:
            return b""
        first, *words = text.split(" ")
        try:
            return self.whole(first) + b"".join([self[w] for w in words])
        except _Irregular:
            return self.whole(text)

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=2)
def byte_bpe(ranks: str, pattern: str = PATTERN) -> ByteBpe:
    """The worker's own encoder, kept between tasks."""
    return ByteBpe(ranks, pattern)


def common_boundary(window: str, middle: int, pattern: str = PATTERN) -> int | None:
    """First pre-token boundary from ``middle`` on that a split from 0 and one from ``middle`` share."""
    split = regex.compile(pattern)
    right, at = split.finditer(window, middle), middle
    for match in split.finditer(window):
        while at < match.end():
            at = next(right).end()
        if at == match.end():
            return at if at <= len(window) - LOOK_AHEAD else None
    return None


def _pieces(long: DataFrame, chunk: int, pattern: str) -> DataFrame:
    """``row, piece, text``: the texts of ``long`` (``row, text``), cut where chunks resynchronise."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            found = [common_boundary(t.as_py(), chunk, pattern) for t in rows.column(2)]
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), rows.column(1), pa.array(found, pa.int64())], names=["row", "k", "cut"]
            )

    count = F.ceil(F.length("text") / chunk).cast("int")
    windows = (
        long.select("row", "text", F.explode(F.sequence(F.lit(0), count - 2)).alias("k"))
        .select("row", "k", F.substring("text", F.col("k") * chunk + 1, F.lit(2 * chunk)).alias("window"))
        .repartition("row", "k")
    )
    cuts = (
        windows.mapInArrow(cut, "row long, k int, cut long")
        .groupBy("row")
        .agg(F.sort_array(F.collect_list(F.struct("k", (F.col("k") * chunk + F.col("cut")).alias("at")))).alias("c"))
        .select("row", F.col("c.at").alias("at"), F.array_position(F.transform("c.at", F.isnull), True).alias("lost"))
        .select("row", F.when(F.col("lost") == 0, F.col("at")).otherwise(F.slice("at", 1, F.col("lost") - 1)).alias("at"))
    )
    starts = F.concat(F.array(F.lit(0).cast("long")), "at")
    return (
        long.join(cuts, "row")
        .select("row", "text", "at", F.posexplode(starts).alias("piece", "start"))
        .withColumn("end", F.coalesce(F.get("at", F.col("piece")), F.length("text")))
        .select("row", "piece", F.substring("text", F.col("start") + 1, F.col("end") - F.col("start")).alias("text"))
        .repartition("row", "piece")
    )


def encode(
    docs: DataFrame,
    ranks_file: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    pattern: str = PATTERN,
    chunk_chars: int = CHUNK_CHARS,
    decoded: bool = False,
) -> DataFrame:
    """``id_col, n_tokens, ids`` for every row of ``docs``; no special tokens.

    ``ids`` are little-endian unsigned 32-bit integers. A null or empty text has none.
    Repeated rows each give their row; other columns are ignored. With ``decoded`` the ids
    are decoded again in the same pass, as ``bytes``.
    """
    ranks = Path(ranks_file).read_text(encoding="ascii")
    kind = docs.schema[id_col].dataType
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    is_long = F.coalesce(F.length("text") > chunk_chars, F.lit(False))

    names = ["ids", "bytes"] if decoded else ["ids"]
    columns = ", ".join(f"{n} binary" for n in names)

    def encode_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_bpe(ranks, pattern)
        for batch in parts(batches):
            *keys, texts = batch.columns
            ids = [encoder.encode(t.as_py()) for t in texts]
            out = [ids, [encoder.decode(i) for i in ids]] if decoded else [ids]
            yield pa.RecordBatch.from_arrays(
                [*keys, *(pa.array(x, pa.binary()) for x in out)], names=[*batch.schema.names[:-1], *names]
            )
        encoder.clear()  # workers live on, and the next stage needs the memory

    def join_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = (piece for batch in batches for piece in zip(*(c.to_pylist() for c in batch.columns)))
        for row, of_row in groupby(pieces, key=itemgetter(0)):
            whole = [b"".join(x) for x in list(zip(*of_row))[1:]]
            yield pa.RecordBatch.from_arrays(
                [pa.array([row], pa.int64()), *(pa.array([x], pa.binary()) for x in whole)], names=["row", *names]
            )

    id_type = kind.simpleString()
    short = rows.where(~is_long).mapInArrow(encode_texts, f"id {id_type}, {columns}")
    long = materialize(rows.where(is_long).withColumn("row", F.monotonically_increasing_id()))
    joined = (
        _pieces(long.select("row", "text"), chunk_chars, pattern)
        .mapInArrow(encode_texts, f"row long, piece int, {columns}")
        .repartition("row")
        .sortWithinPartitions("row", "piece")
        .select("row", *names)
        .mapInArrow(join_pieces, f"row long, {columns}")
        .join(long.select("row", "id"), "row")
        .select("id", *names)
    )
    return short.unionByName(joined).select(
        F.col("id").alias(id_col), (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), *names
    )


def decode(encoded: DataFrame, ranks_file: str, ids_col: str = "ids", out_col: str = "bytes") -> DataFrame:
    """``encoded`` with the bytes of its ids in ``out_col``; null ids give null."""
    ranks = Path(ranks_file).read_text(encoding="ascii")
    at = encoded.columns.index(ids_col)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema) + f", `{out_col}` binary"

    def decode_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = byte_bpe(ranks)
        for batch in parts(batches):
            ids = (x.as_py() for x in batch.column(at))
            out = pa.array([None if x is None else decoder.decode(x) for x in ids], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns, out], names=[*batch.schema.names, out_col])

    return encoded.mapInArrow(decode_ids, schema)
