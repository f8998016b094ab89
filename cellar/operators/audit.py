"""Audit operators: counting rows, locating rows that lack a column, coverage.

None of these assembles whole rows. Each is one aggregate keyed by
``row_key`` (or by family or qualifier) whose partial step runs map-side, so
a very wide or hot row collapses to one small buffer per input partition
before anything is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellar.functions.keys import as_bytes, hashed
from cellar.functions.text import decode
from cellar.functions.versions import MAX_TS, MIN_TS, in_time_range, newest
from cellar.operators.scan import default_scan, keep_qualifiers, prefix_cells, select_family, time_range_cells

NAME = b"name"


def count_rows(
    cells: DataFrame,
    family: str,
    start: bytes | str | None = None,
    stop: bytes | str | None = None,
) -> DataFrame:
    """One row, ``row_count``: rows in ``[start, stop)`` with a visible cell of ``family``.

    Versions and repeated cells never add to the count; empty input gives 0.
    Only ``row_key`` (plus the pushed filter columns) is read.
    """
    scanned = default_scan(cells, family, start, stop)
    return scanned.agg(F.count_distinct("row_key").alias("row_count"))


def _has(qualifier: bytes | str) -> F.Column:
    return F.bool_or(F.col("qualifier") == F.lit(as_bytes(qualifier)))


def _latest_of(qualifier: bytes | str) -> F.Column:
    """Newest ``struct(ts, value)`` of one exact qualifier within a row, or null."""
    wanted = F.col("qualifier") == F.lit(as_bytes(qualifier))
    return F.max(F.when(wanted, F.struct("ts", "value")))


def locate_missing(cells: DataFrame, family: str, search: bytes | str, constant: bytes | str = NAME) -> DataFrame:
    """Rows that have a ``name`` cell and no ``search`` cell, over the whole table.

    This keeps the classic locate semantics: only the ``name`` and ``search``
    columns are looked at, so a row with neither is never reported, and
    searching for ``name`` itself finds nothing. ``constant_value`` is the
    latest ``name`` value when ``constant`` is ``name`` and null otherwise,
    because no other column reaches the test. Keys match whole qualifiers:
    ``email:work`` is not ``email``.
    """
    seen = keep_qualifiers(time_range_cells(select_family(cells, family)), [NAME, search])
    per_row = seen.groupBy(*hashed("row_key")).agg(
        _has(NAME).alias("_has_name"),
        _has(search).alias("_has_search"),
        _latest_of(NAME).alias("_name"),
    )
    found = per_row.where(F.col("_has_name") & ~F.col("_has_search"))
    value = decode(F.col("_name.value")) if as_bytes(constant) == NAME else F.lit(None).cast("string")
    return found.select(decode("row_key").alias("row_key"), value.alias("constant_value"))


def find_missing(
    cells: DataFrame,
    family: str,
    search: bytes | str,
    constant: bytes | str,
    prefix: bytes | str = b"",
) -> DataFrame:
    """Every row under ``prefix`` with a visible cell of ``family`` and no ``search`` cell.

    Rows need no ``name``; ``constant_value`` is the latest value of the
    ``constant`` column, or null when the row lacks it.
    """
    scanned = time_range_cells(prefix_cells(select_family(cells, family), prefix))
    per_row = scanned.groupBy(*hashed("row_key")).agg(_has(search).alias("_has_search"), _latest_of(constant).alias("_c"))
    found = per_row.where(~F.col("_has_search"))
    return found.select(decode("row_key").alias("row_key"), decode(F.col("_c.value")).alias("constant_value"))


def rows_missing_column(cells: DataFrame, family: str, qualifier: bytes | str) -> DataFrame:
    """Rows of ``family`` with no cell of exactly ``qualifier``, with their distinct qualifiers."""
    per_row = time_range_cells(select_family(cells, family)).groupBy("row_key").agg(
        _has(qualifier).alias("_has"), F.count_distinct("qualifier").alias("n_cells")
    )
    return per_row.where(~F.col("_has")).select("row_key", "n_cells")


def latest_column_value(cells: DataFrame, family: str, qualifier: bytes | str) -> DataFrame:
    """Per row of ``family``: the latest value and ts of one column, null where absent."""
    per_row = time_range_cells(select_family(cells, family)).groupBy(*hashed("row_key")).agg(_latest_of(qualifier).alias("_c"))
    return per_row.select("row_key", decode(F.col("_c.value")).alias("value"), F.col("_c.ts").alias("ts"))


def rows_missing_required(cells: DataFrame, family: str, required: Sequence[str]) -> DataFrame:
    """Rows of ``family`` lacking some required column, listing the absent ones in order."""
    flags = [_has(q).alias(f"_has_{i}") for i, q in enumerate(required)]
    per_row = time_range_cells(select_family(cells, family)).groupBy("row_key").agg(*flags)
    absent = F.filter(
        F.array(*(F.when(~F.col(f"_has_{i}"), F.lit(q)) for i, q in enumerate(required))),
        lambda x: x.isNotNull(),
    )
    return per_row.select("row_key", absent.alias("missing")).where(F.size("missing") > 0)


def column_coverage(cells: DataFrame, family: str, qualifiers: Sequence[str]) -> DataFrame:
    """For each listed column: rows of ``family`` that have it and rows that lack it.

    One pass: per row, a flag per column (combined map-side), then one global
    sum per flag. Every listed column gets a row, even at zero.
    """
    per_row = time_range_cells(select_family(cells, family)).groupBy("row_key").agg(
        *(_has(q).cast("int").alias(f"_h{i}") for i, q in enumerate(qualifiers))
    )
    totals = per_row.agg(
        F.count(F.lit(1)).alias("_rows"),
        *(F.coalesce(F.sum(f"_h{i}"), F.lit(0)).cast("bigint").alias(f"_s{i}") for i in range(len(qualifiers))),
    )
    stacked = F.explode(
        F.array(
            *(
                F.struct(F.lit(q).alias("qualifier"), F.col(f"_s{i}").alias("rows_with"))
                for i, q in enumerate(qualifiers)
            )
        )
    )
    return totals.select(F.col("_rows"), stacked.alias("_q")).select(
        F.col("_q.qualifier").alias("qualifier"),
        F.col("_q.rows_with").alias("rows_with"),
        (F.col("_rows") - F.col("_q.rows_with")).alias("rows_without"),
    )


def rows_per_family(cells: DataFrame) -> DataFrame:
    """Per family: distinct rows with a visible cell in it, and its visible cells."""
    return (
        time_range_cells(cells)
        .groupBy("family")
        .agg(F.count_distinct("row_key").alias("row_count"), F.count(F.lit(1)).alias("cell_count"))
    )


def discover_qualifiers(cells: DataFrame) -> DataFrame:
    """The dynamic schema: every (family, qualifier) in use, how widely and how often."""
    return (
        time_range_cells(cells)
        .groupBy("family", "qualifier")
        .agg(
            F.count_distinct("row_key").alias("row_count"),
            F.count(F.lit(1)).alias("cell_count"),
            F.min("ts").alias("min_ts"),
            F.max("ts").alias("max_ts"),
        )
    )


def row_widths(cells: DataFrame, family: str) -> DataFrame:
    """Per row of ``family``: distinct qualifiers, cells (versions and repeats) and value bytes."""
    return (
        time_range_cells(select_family(cells, family))
        .groupBy("row_key")
        .agg(
            F.count_distinct("qualifier").alias("n_qualifiers"),
            F.count(F.lit(1)).alias("n_cells"),
            F.sum(F.octet_length("value")).cast("bigint").alias("value_bytes"),
        )
    )


def widest_rows(cells: DataFrame, family: str, top: int = 20) -> DataFrame:
    """The ``top`` widest rows of ``family`` by distinct qualifiers, ties by smaller key.

    The ranking is a top-k report: Spark plans ``orderBy(...).limit(k)`` as a
    per-partition top-k followed by a merge of at most ``k`` rows per
    partition, so no task holds more than ``k`` candidates.
    """
    ranked = row_widths(cells, family).orderBy(F.col("n_qualifiers").desc(), F.col("row_key").asc()).limit(top)
    from pyspark.sql import Window

    w = Window.orderBy(F.col("n_qualifiers").desc(), F.col("row_key").asc())
    return ranked.select(
        F.row_number().over(w).cast("int").alias("rank"), "row_key", "n_qualifiers", "n_cells", "value_bytes"
    )


def rows_changed_in_window(cells: DataFrame, family: str, lo: int, hi: int) -> DataFrame:
    """Rows of ``family`` with a version written in ``[lo, hi)``: changed columns and last ts."""
    return (
        select_family(cells, family)
        .where(in_time_range("ts", lo, hi))
        .groupBy("row_key")
        .agg(F.count_distinct("qualifier").alias("n_changed"), F.max("ts").alias("last_ts"))
    )


def wide_view(cells: DataFrame, family: str, columns: Sequence[str]) -> DataFrame:
    """The current wide form of a family: one text column per chosen qualifier.

    ``n_other`` counts the row's other distinct qualifiers. One aggregate per
    row; no pivot, so the column set is fixed by the caller, not by the data.
    """
    chosen = [as_bytes(c) for c in columns]
    per_row = time_range_cells(select_family(cells, family)).groupBy(*hashed("row_key")).agg(
        *(_latest_of(c).alias(f"_c{i}") for i, c in enumerate(columns)),
        F.count_distinct(F.when(~F.col("qualifier").isin(*chosen), F.col("qualifier"))).alias("n_other"),
    )
    return per_row.select(
        "row_key", *(decode(F.col(f"_c{i}.value")).alias(c) for i, c in enumerate(columns)), "n_other"
    )


def family_migration_diff(
    cells: DataFrame,
    old_family: str,
    new_family: str,
    columns: Sequence[str] = ("id", "name"),
) -> DataFrame:
    """Rows whose chosen columns disagree between two families, or that exist in only one.

    One aggregate per row over both families at once, so no join: per family
    a presence flag and the latest value of each chosen column. A null differs
    from any value.
    """
    both = time_range_cells(cells.where(F.col("family").isin(old_family, new_family)))
    tags = {"v1": old_family, "v2": new_family}
    aggs = []
    for tag, fam in tags.items():
        in_fam = F.col("family") == F.lit(fam)
        aggs.append(F.bool_or(in_fam).alias(f"in_{tag}"))
        for c in columns:
            wanted = in_fam & (F.col("qualifier") == F.lit(as_bytes(c)))
            aggs.append(F.max(F.when(wanted, F.struct("ts", "value"))).alias(f"_{c}_{tag}"))
    per_row = both.groupBy(*hashed("row_key")).agg(*aggs)
    decoded = per_row.select(
        "row_key",
        "in_v1",
        "in_v2",
        *(decode(F.col(f"_{c}_{tag}.value")).alias(f"{c}_{tag}") for c in columns for tag in tags),
    )
    differs = ~F.col("in_v1").eqNullSafe(F.col("in_v2"))
    for c in columns:
        differs = differs | ~F.col(f"{c}_v1").eqNullSafe(F.col(f"{c}_v2"))
    ordered = ["row_key", "in_v1", "in_v2"] + [f"{c}_{tag}" for c in columns for tag in tags]
    return decoded.where(differs).select(*ordered)


__all__ = [
    "MAX_TS",
    "MIN_TS",
    "column_coverage",
    "count_rows",
    "discover_qualifiers",
    "family_migration_diff",
    "find_missing",
    "latest_column_value",
    "locate_missing",
    "row_widths",
    "rows_changed_in_window",
    "rows_missing_column",
    "rows_missing_required",
    "rows_per_family",
    "wide_view",
    "widest_rows",
    "newest",
]
