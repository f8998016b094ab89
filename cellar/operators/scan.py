"""Scan restrictions: family, key range, key prefix, time range, qualifiers.

Each is a ``where`` on a cell DataFrame. Applied to a stored table they reach
the Parquet reader as pushed filters (and as partition filters when the table
is partitioned by family), so a job reads only the slice it needs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellar.functions.keys import as_bytes, key_prefix, key_range
from cellar.functions.versions import MAX_TS, MIN_TS, in_time_range


def select_family(cells: DataFrame, family: str) -> DataFrame:
    """Cells of exactly this family (case-sensitive); rows without it disappear."""
    return cells.where(F.col("family") == F.lit(family))


def key_range_cells(cells: DataFrame, start: bytes | str | None, stop: bytes | str | None) -> DataFrame:
    """Cells with ``start <= row_key < stop`` as unsigned bytes; empty bounds are open."""
    return cells.where(key_range(F.col("row_key"), start, stop))


def prefix_cells(cells: DataFrame, prefix: bytes | str) -> DataFrame:
    """Cells whose row key starts with ``prefix``, as a prunable byte range."""
    return cells.where(key_prefix(F.col("row_key"), prefix))


def time_range_cells(cells: DataFrame, lo: int = MIN_TS, hi: int = MAX_TS) -> DataFrame:
    """Versions with ``lo <= ts < hi``, before any version resolution."""
    return cells.where(in_time_range("ts", lo, hi))


def keep_qualifiers(cells: DataFrame, qualifiers: Iterable[bytes | str]) -> DataFrame:
    """Cells whose qualifier is exactly one of ``qualifiers`` (a pushed ``IN``)."""
    wanted = sorted({as_bytes(q) for q in qualifiers})
    return cells.where(F.col("qualifier").isin(*wanted))


def default_scan(
    cells: DataFrame,
    family: str,
    start: bytes | str | None = None,
    stop: bytes | str | None = None,
    lo: int = MIN_TS,
    hi: int = MAX_TS,
) -> DataFrame:
    """The scan every job starts from: one family, a key range and a time range."""
    out = time_range_cells(select_family(cells, family), lo, hi)
    if as_bytes(start) or as_bytes(stop):
        out = key_range_cells(out, start, stop)
    return out


# Most row keys turned into a pushed ``IN`` filter by ``cells_of_rows``.
PUSHED_KEYS_LIMIT = 10_000


def rows_filter(keys: DataFrame, limit: int = PUSHED_KEYS_LIMIT) -> Callable[[DataFrame], DataFrame]:
    """A function keeping the cells of the rows whose ``row_key`` appears in ``keys``.

    When ``keys`` holds at most ``limit`` distinct keys (counted first), they
    become an ``IN`` filter that reaches the Parquet reader, so row groups
    whose key statistics exclude every key are skipped and a stored table
    sorted by key is read only where those rows live. Beyond the limit the
    rows come from a semi-join, which shuffles instead of collecting. The
    keys are computed once here, so one filter can serve several tables.
    """
    distinct = keys.select("row_key").distinct()
    if distinct.limit(limit + 1).count() <= limit:
        wanted = [bytes(r["row_key"]) for r in distinct.collect()]
        return lambda cells: cells.where(F.col("row_key").isin(wanted))
    return lambda cells: cells.join(distinct, "row_key", "left_semi")


def cells_of_rows(cells: DataFrame, keys: DataFrame, limit: int = PUSHED_KEYS_LIMIT) -> DataFrame:
    """Cells of the rows whose ``row_key`` appears in ``keys`` (see ``rows_filter``)."""
    return rows_filter(keys, limit)(cells)


def locate_projection(cells: DataFrame, family: str, search: bytes | str, name: bytes | str = b"name") -> DataFrame:
    """The cells a locate looks at: the ``name`` column and the search column of a family.

    All versions and repeats in the default time range are kept.
    """
    return keep_qualifiers(time_range_cells(select_family(cells, family)), [name, search])
