"""Version resolution and version-level audits.

A cell ``(row_key, family, qualifier)`` may hold many versions. Its latest
version is the greatest ``ts`` in the time range, ties going to the greater
value in unsigned byte order. Resolution is one aggregate keyed by the cell
coordinate: Spark combines versions map-side before the shuffle, so a hot row
with many versions of a few cells shrinks before it moves, and its distinct
cells spread over tasks by the full coordinate rather than by row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cellar.functions.keys import hashed
from cellar.functions.keys import KEY_HASH, hashed
from cellar.functions.text import is_valid_text
from cellar.functions.versions import MAX_TS, MIN_TS, in_time_range, newest
from cellar.operators.scan import time_range_cells
from cellar.sources.cells import CELL_COLUMNS

CELL_KEY = ("row_key", "family", "qualifier")


def latest_versions(cells: DataFrame, keys: Sequence[str] = CELL_KEY) -> DataFrame:
    """Newest version of each cell among the rows given (no time filter here).

    ``keys`` defaults to the full cell coordinate; pass ``("row_key",
    "qualifier")`` when the input is already one family.
    """
    resolved = cells.groupBy(*hashed(*keys)).agg(newest().alias("_latest"))
    return resolved.select(*keys, F.col("_latest.ts").alias("ts"), F.col("_latest.value").alias("value"))


def latest_cells(cells: DataFrame, lo: int = MIN_TS, hi: int = MAX_TS) -> DataFrame:
    """Latest version of every cell that has a version in ``[lo, hi)``."""
    return latest_versions(time_range_cells(cells, lo, hi)).select(*CELL_COLUMNS)


def cells_as_of(cells: DataFrame, moment_ms: int) -> DataFrame:
    """Snapshot of the table as it stood at ``moment_ms``: versions with ``0 <= ts < moment``."""
    return latest_cells(cells, MIN_TS, moment_ms)


def compact(cells: DataFrame) -> DataFrame:
    """The table with only the latest in-range version of each cell.

    Out-of-range versions, older versions and repeats are dropped. Compacting
    a compacted table changes nothing.
    """
    return latest_cells(cells)


# Share of all versions from which on a single cell is too much for one task.
FREQUENT_SHARE = 0.001


def in_frequent_cell(cells: DataFrame, keys: Sequence[str] = CELL_KEY) -> Column:
    """Whether a version belongs to one of the few cells that hold a large share of ``cells``.

    Reads the keys once. The list of cells may name smaller ones too, but has at most
    ``1 / FREQUENT_SHARE`` entries.
    """
    cell = F.xxhash64(*keys)
    frequent = cells.select(cell.alias(KEY_HASH)).freqItems([KEY_HASH], FREQUENT_SHARE).first()[0]
    return cell.isin(frequent or [])


def superseded_versions(cells: DataFrame) -> DataFrame:
    """Every in-range cell row that the latest version hides.

    That is all older versions, tied versions with a smaller value, and
    extra copies of the latest row beyond the first. Together with
    ``latest_cells`` it is the in-range input as a multiset. Nulls equal nothing,
    so a version with a null part is always listed.

    Versions move once, to be walked cell by cell from the newest on. A cell with
    millions of versions would land in one task that way, so the few cells that hold a
    large share of the table are found first and resolved by ``_hidden_in_frequent_cells``.
    """
    in_range = time_range_cells(cells)
    is_frequent = in_frequent_cell(in_range)
    return _hidden_in_small_cells(in_range.where(~is_frequent)).unionByName(
        _hidden_in_frequent_cells(in_range.where(is_frequent))
    )


def _hidden_in_small_cells(in_range: DataFrame) -> DataFrame:
    """All rows but the newest of each cell, found in one walk; the hash that speeds up the sort is not shuffled."""
    dealt = in_range.repartition(*CELL_KEY).select(*hashed(*CELL_KEY), "ts", "value")
    newest_first = Window.partitionBy(KEY_HASH, *CELL_KEY).orderBy(F.desc("ts"), F.desc("value"))
    has_null = F.greatest(*(F.col(c).isNull() for c in (*CELL_KEY, "value")))
    walked = dealt.withColumn("_place", F.row_number().over(newest_first))
    return walked.where((F.col("_place") > 1) | has_null).select(*CELL_COLUMNS)


def _hidden_in_frequent_cells(in_range: DataFrame) -> DataFrame:
    """The same for cells of any number of versions, which are spread over tasks.

    Exact repeats are counted per version (combined
    map-side), the latest version is resolved per cell, and each counted
    version looks for itself among the latest ones. The join key is the whole
    version, so those of one cell spread over tasks. Each version then comes
    out as many times as it is hidden: all copies, or all but one for the
    latest version.
    """
    counted = in_range.groupBy(*CELL_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    counted = counted.select(*hashed(*CELL_KEY), "ts", "value", "_copies")
    latest = counted.groupBy(KEY_HASH, *CELL_KEY).agg(newest().alias("_latest"))
    latest = latest.select(KEY_HASH, *CELL_KEY, "_latest.ts", "_latest.value", F.lit(1).alias("_shown"))
    joined = counted.join(latest, [KEY_HASH, *CELL_KEY, "ts", "value"], "left")
    hidden = F.col("_copies") - F.coalesce("_shown", F.lit(0))
    repeated = joined.select(*CELL_COLUMNS, hidden.alias("_n")).where(F.col("_n") > 0)
    return expand_copies(repeated, "_n").select(*CELL_COLUMNS)


# Copies made from one generated array in ``expand_copies``.
COPIES_PER_CHUNK = 1024


def expand_copies(rows: DataFrame, count: str, chunk: int = COPIES_PER_CHUNK) -> DataFrame:
    """Each row repeated ``count`` times, in bounded memory however large the count.

    A row stored a billion times must not become one billion-element array:
    the count is first cut into chunks of at most ``chunk`` copies (one small
    row per chunk), and each chunk is then exploded into its copies. No
    generated array holds more than ``count / chunk`` numbers or ``chunk``
    rows. ``count`` is dropped from the result.
    """
    n = F.col(count).cast("bigint")
    chunk_ids = F.sequence(F.lit(0).cast("bigint"), F.floor((n - 1) / F.lit(chunk)).cast("bigint"))
    others = [c for c in rows.columns if c != count]
    per_chunk = rows.select(*others, n.alias("_total"), F.explode(chunk_ids).alias("_chunk"))
    size = F.least(F.lit(chunk).cast("bigint"), F.col("_total") - F.col("_chunk") * F.lit(chunk)).cast("int")
    copies = per_chunk.select(*others, F.explode(F.array_repeat(F.lit(True), size)).alias("_copy"))
    return copies.select(*others)


def version_counts(cells: DataFrame) -> DataFrame:
    """Per cell: distinct in-range timestamps, the latest and the first."""
    return (
        time_range_cells(cells)
        .groupBy(*CELL_KEY)
        .agg(
            F.count_distinct("ts").alias("versions"),
            F.max("ts").alias("latest_ts"),
            F.min("ts").alias("first_ts"),
        )
    )


def tied_versions(cells: DataFrame, label: str | None = "table_name") -> DataFrame:
    """Cells whose greatest in-range ts carries two or more distinct values.

    The least and the greatest value at a cell's greatest ts tell whether it is tied. They
    are combined map-side, so the first shuffle carries two values a cell, however many
    versions it has. All values are then collected for the tied cells alone, of which there are few.
    """
    keys = [label, *CELL_KEY] if label else list(CELL_KEY)
    visible = time_range_cells(cells)
    ends = visible.groupBy(*hashed(*keys)).agg(
        F.max(F.struct("ts", "value")).alias("_greatest"), F.min(F.struct((-F.col("ts")).alias("ts"), "value")).alias("_least")
    )
    tied = ends.where(F.col("_greatest.value") != F.col("_least.value")).select(*keys, F.col("_greatest.ts").alias("ts"))
    return (
        visible.join(tied, [*keys, "ts"], "left_semi")
        .groupBy(*keys, "ts")
        .agg(F.sort_array(F.collect_set("value")).alias("values"))
        .select(*keys, "ts", F.size("values").cast("bigint").alias("n_values"), "values")
    )


def duplicate_cells(cells: DataFrame, label: str | None = "table_name") -> DataFrame:
    """Cell rows stored more than once, identical in every field, with their count."""
    keys = [label, *CELL_COLUMNS] if label else list(CELL_COLUMNS)
    return cells.groupBy(*keys).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2)


def out_of_range_cells(cells: DataFrame) -> DataFrame:
    """Rows every default scan ignores: ``ts < 0`` or ``ts = 2**63 - 1`` (repeats kept)."""
    return cells.where(~in_time_range("ts"))


def malformed_text_cells(cells: DataFrame, label: str | None = "table_name") -> DataFrame:
    """Coordinates ``(row_key, family, qualifier, ts)`` holding bytes that are not UTF-8.

    Each flag tells which part is ill-formed in some cell at that coordinate;
    such cells would be altered by decoding on export.
    """
    keys = [label, "row_key", "family", "qualifier", "ts"] if label else ["row_key", "family", "qualifier", "ts"]
    flagged = cells.select(
        *keys,
        (~is_valid_text("row_key")).alias("bk"),
        (~is_valid_text("qualifier")).alias("bq"),
        (~is_valid_text("value")).alias("bv"),
    ).where(F.col("bk") | F.col("bq") | F.col("bv"))
    return flagged.groupBy(*keys).agg(
        F.bool_or("bk").alias("bad_key"),
        F.bool_or("bq").alias("bad_qualifier"),
        F.bool_or("bv").alias("bad_value"),
    )
