"""SimHash near-duplicate detection with Golay-code keys.

A document's 64-bit fingerprint has a bit set where over half of its word shingles'
hashes have it set. Documents whose fingerprints differ in at most 3 bits are linked.

Equal fingerprints are one class from the start, so copies never meet in a join. The
64 bits fall into two Golay segments A and B of 23 bits and a rest R of 18. However
3 errors fall, one of these keys stays the same (``~`` marks the fuzzy key of a segment,
which bears 2 errors):

==========================  ===========================
errors                      key
==========================  ===========================
R none, A at most 2         ~A with R
R none, A 3                 B with R
R some, A none              A with ~B
R some, B none              B with ~A
one in each                 ~A with half of B, half of R
==========================  ===========================

Fingerprints that share a key are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from cellar.jobs.context import materialize
from cellar.llm.components import connected_components
from cellar.llm.golay import BITS, fuzzy_keys

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
SEED = 42
#: Shingles whose bits are counted at once, which bounds the memory of a long text.
COUNTED = 1 << 16


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a UTF-8 text; zero without words. Only A-Z are lower-cased."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(min(shingle_words, len(words)))))
    hashes = np.fromiter(map(xxh64_intdigest, map(b" ".join, shingles), repeat(SEED)), dtype="<u8")
    counts = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), COUNTED):
        part = hashes[at : at + COUNTED].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """``doc_id, fp`` for every row, the fingerprint as a signed 64-bit integer."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column(1)], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], names=["doc_id", "fp"])

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    return texts.mapInArrow(hashed, "doc_id long, fp long")


def match_keys(fps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(row, key)`` such that fingerprints within 3 bits of each other share a key."""
    rows = np.arange(len(fps))
    a, b, r = fps & (1 << BITS) - 1, fps >> BITS & (1 << BITS) - 1, fps >> 2 * BITS & (1 << 18) - 1
    row_a, near_a = fuzzy_keys(a)
    row_b, near_b = fuzzy_keys(b)
    near_a, near_b = near_a.astype(np.int64), near_b.astype(np.int64)
    found = [
        (row_a, near_a << 18 | r[row_a]),
        (rows, b << 18 | r),
        (row_b, near_b << BITS | a[row_b]),
        (row_a, near_a << BITS | b[row_a]),
    ]
    found += [
        (row_a, (near_a << 12 | b[row_a] >> i & 0xFFF) << 9 | r[row_a] >> j & 0x1FF) for i in (0, 12) for j in (0, 9)
    ]
    return np.concatenate([x for x, _ in found]), np.concatenate([k | n << 60 for n, (_, k) in enumerate(found)])


def links(classes: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``a, b``: representatives (``rep``) of distinct fingerprints (``fp``) within ``max_distance`` bits."""
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"the keys find distances up to {MAX_DISTANCE}")

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, keys = match_keys(batch.column(1).to_numpy(zero_copy_only=False))
            found = batch.take(pa.array(rows))
            yield pa.RecordBatch.from_arrays([pa.array(keys), *found.columns], names=["key", "rep", "fp"])

    keys = materialize(classes.select("rep", "fp").mapInArrow(keyed, "key long, rep long, fp long"))
    x, y = keys.alias("x"), keys.alias("y")
    near = F.bit_count(F.col("x.fp").bitwiseXOR(F.col("y.fp"))) <= max_distance
    return (
        x.join(y, (F.col("x.key") == F.col("y.key")) & (F.col("x.rep") < F.col("y.rep")) & near)
        .select(F.col("x.rep").alias("a"), F.col("y.rep").alias("b"))
    )


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """``doc_id, fp, component_id`` for every row of ``docs``.

    ``component_id`` is the smallest id that can be reached over links, the document's own
    included. Texts without words have fingerprint zero and link like any other. A row
    with a null id gets its class's component, or null if no row of its class has an id.
    """
    found = materialize(fingerprints(docs, id_col, text_col, shingle_words))
    classes = materialize(found.groupBy("fp").agg(F.min("doc_id").alias("rep")))
    components = connected_components(links(classes.where("rep is not null"), max_distance))
    class_of = classes.join(components, F.col("rep") == F.col("node"), "left").select(
        "fp", F.coalesce("component", "rep").alias("component_id")
    )
    return found.join(class_of, "fp").select("doc_id", "fp", "component_id")


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``docs`` without near-duplicates: the row with the smallest id of each component stays.

    Of rows that repeat both id and text one stays. Rows with a null id cannot be told
    apart by id and all stay. Columns are unchanged.
    """
    found = near_duplicates(docs, id_col, text_col, **options)
    dropped = found.where("doc_id != component_id").select(F.col("doc_id").alias("dropped_id")).distinct()
    repeated = found.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").limit(1)
    kept = docs.join(dropped, docs[id_col].cast("long") == F.col("dropped_id"), "left_anti")
    if repeated.isEmpty():
        return kept
    return kept.where(F.col(id_col).isNotNull()).dropDuplicates([id_col, text_col]).unionByName(kept.where(F.col(id_col).isNull()))
