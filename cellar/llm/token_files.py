"""Token-id files: concatenated ids with Elias-Fano document boundaries.

``write_token_files`` encodes documents in ascending id order and writes a folder of
blocks. Each block is one row: the documents' ids, their token ids as one
little-endian array, and the end of each document in it as an Elias-Fano sequence
(``ends_*``), which a reader can select from without decoding the rest. Spark's own
writer commits the files, so a lost executor or a repeated task leaves no half block,
and any store that Spark reaches will do.

A document is found by its place in the whole sequence: ``start`` counts the ids of
all documents before it.
"""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cellar.llm.elias_fano import EliasFano
from cellar.llm.word_ids import word_ids

#: Ids after which a block is closed.
BLOCK_TOKENS = 1 << 20

BLOCKS = (
    "shard int, start_in_shard long, n_tokens long, doc_ids array<long>, id_bytes int, ids binary, "
    "ends_width int, ends_low binary, ends_high binary, ends_samples binary"
)
DOCUMENTS = "doc_id long, start long, n_tokens long, ids binary"


def _block(shard: int, start: int, doc_ids: list, parts: list[bytes], id_bytes: int) -> pa.RecordBatch:
    ends = np.cumsum([len(p) // id_bytes for p in parts])
    ef = EliasFano.encode(ends)
    row = {
        "shard": (shard, pa.int32()),
        "start_in_shard": (start, pa.int64()),
        "n_tokens": (int(ends[-1]), pa.int64()),
        "doc_ids": (doc_ids, pa.list_(pa.int64())),
        "id_bytes": (id_bytes, pa.int32()),
        "ids": (b"".join(parts), pa.binary()),
        "ends_width": (ef.width, pa.int32()),
        "ends_low": (ef.low, pa.binary()),
        "ends_high": (ef.high, pa.binary()),
        "ends_samples": (ef.samples, pa.binary()),
    }
    return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in row.values()], names=list(row))


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
    block_tokens: int = BLOCK_TOKENS,
) -> None:
    """Encode ``docs`` with a white-space dropping ``tokenizers`` file into a new folder ``path``.

    Every document ends with ``end_id``. A null or empty text is that id alone. Documents
    stand in ascending order of id, a null id first, repeated ids by text. An empty table
    gives an empty folder. Only texts and ids are shuffled, once, by ranges of the id.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_ids(tokenizer_json)
        end, width = encoder.pack([end_id]), encoder.dtype.itemsize
        shard, start, size = TaskContext.get().partitionId(), 0, 0
        doc_ids: list = []
        parts: list[bytes] = []
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                doc_ids.append(doc_id)
                parts.append(encoder.encode(text.as_py()) + end)
                size += len(parts[-1]) // width
                if size >= block_tokens:
                    yield _block(shard, start, doc_ids, parts, width)
                    start, size, doc_ids, parts = start + size, 0, [], []
        if parts:
            yield _block(shard, start, doc_ids, parts, width)

    (
        docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(encode, BLOCKS)
        .write.parquet(path)
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of a folder: ``doc_id, start, n_tokens, ids``.

    ``ids`` are little-endian unsigned 32-bit integers. A shard is one writing task, so
    the table of shard offsets has a row per task and is broadcast.
    """
    blocks = spark.read.schema(BLOCKS).parquet(path)
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        blocks.groupBy("shard")
        .agg(F.sum("n_tokens").alias("total"))
        .select("shard", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("shard_start"))
    )

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for b in batch.to_pylist():
                ends = EliasFano(
                    len(b["doc_ids"]), b["ends_width"], b["ends_low"], b["ends_high"], b["ends_samples"]
                ).values()
                starts = np.concatenate([[0], ends[:-1]])
                ids = np.frombuffer(b["ids"], f"<u{b['id_bytes']}").astype("<u4", copy=False)
                offsets = pa.array(np.concatenate([[0], 4 * ends]), pa.int64()).buffers()[1]
                binary = pa.Array.from_buffers(
                    pa.large_binary(), len(ends), [None, offsets, pa.py_buffer(ids.tobytes())]
                )
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(b["doc_ids"], pa.int64()),
                        pa.array(starts + b["start"], pa.int64()),
                        pa.array(ends - starts, pa.int64()),
                        binary.cast(pa.binary()),
                    ],
                    names=["doc_id", "start", "n_tokens", "ids"],
                )

    return (
        blocks.join(F.broadcast(offsets), "shard")
        .withColumn("start", F.col("shard_start") + F.col("start_in_shard"))
        .select("start", "doc_ids", "id_bytes", "ids", "ends_width", "ends_low", "ends_high", "ends_samples")
        .mapInArrow(decode, DOCUMENTS)
    )
