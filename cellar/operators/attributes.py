"""Attributes: qualifiers folded into multi-valued fields.

A qualifier ``tag:2`` belongs to attribute ``tag`` (the decoded text before
its first colon). Within a row, an attribute's values come in raw qualifier
byte order, repeats kept, so ``tag:10`` comes before ``tag:2``.

Row-level folding runs in one aggregate per row over that row's *latest*
cells: after version resolution a row holds one entry per distinct
qualifier, and the entries are sorted and grouped inside the JVM with array
functions (no Python, no second shuffle).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellar.functions.text import attribute_of, decode, escape_quotes
from cellar.operators.scan import default_scan
from cellar.operators.versions import in_frequent_cell, latest_versions

ID = "id"


def decode_cells(cells: DataFrame) -> DataFrame:
    """Add ``key_text``, ``qualifier_text`` and ``value_text`` to every cell."""
    return cells.select(
        "*",
        decode("row_key").alias("key_text"),
        decode("qualifier").alias("qualifier_text"),
        decode("value").alias("value_text"),
    )


def escape_cells(cells: DataFrame) -> DataFrame:
    """Decoded qualifier and value of every cell with ``"`` escaped as ``\\"``."""
    return cells.select(
        "row_key",
        "ts",
        escape_quotes(decode("qualifier")).alias("qualifier_text"),
        escape_quotes(decode("value")).alias("value_text"),
    )


def cell_attributes(cells: DataFrame) -> DataFrame:
    """Every cell with its attribute name."""
    return cells.select("row_key", "family", "qualifier", attribute_of(decode("qualifier")).alias("attribute"))


def latest_family_cells(
    cells: DataFrame,
    family: str,
    start: bytes | str | None = None,
    stop: bytes | str | None = None,
    lo: int | None = None,
    hi: int | None = None,
    by_attribute: bool = False,
) -> DataFrame:
    """Latest ``(row_key, qualifier, ts, value)`` of one family in a key and time range.

    ``by_attribute`` adds ``attribute`` and leaves the cells dealt out by row and attribute, so that gathering
    an attribute's values takes no second shuffle. Older versions are then shuffled too, except those of
    cells with very many, which are resolved first.
    """
    kwargs = {}
    if lo is not None:
        kwargs["lo"] = lo
    if hi is not None:
        kwargs["hi"] = hi
    versions, keys = default_scan(cells, family, start, stop, **kwargs), ("row_key", "qualifier")
    if not by_attribute:
        return latest_versions(versions, keys)
    versions = versions.select(*keys, "ts", "value")
    is_frequent = in_frequent_cell(versions, keys)
    dealt = versions.where(~is_frequent).unionByName(latest_versions(versions.where(is_frequent), keys))
    attribute = attribute_of(decode("qualifier"))
    dealt = dealt.repartition("row_key", attribute).withColumn("attribute", attribute)
    return latest_versions(dealt, ("row_key", "attribute", "qualifier"))


def with_attribute(latest: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add ``attribute``, unless it is there, and decoded ``value_text`` to latest cells."""
    attribute = F.col("attribute") if "attribute" in latest.columns else attribute_of(decode("qualifier"))
    return latest.select(
        *by,
        "row_key",
        "qualifier",
        attribute.alias("attribute"),
        decode("value").alias("value_text"),
    )


def attribute_values(latest: DataFrame) -> DataFrame:
    """One row per (row_key, attribute): decoded values in raw qualifier order."""
    entries = with_attribute(latest)
    grouped = entries.groupBy("row_key", "attribute").agg(
        F.sort_array(F.collect_list(F.struct("qualifier", "value_text"))).alias("_e")
    )
    return grouped.select("row_key", "attribute", F.transform("_e", lambda e: e["value_text"]).alias("vals"))


def joined_attribute_values(latest: DataFrame) -> DataFrame:
    """Each attribute's escaped values joined with the csv (``#``) and json (``,``) separators."""
    vals = attribute_values(latest)
    escaped = F.transform("vals", lambda v: escape_quotes(v))
    return vals.select(
        "row_key",
        "attribute",
        F.array_join(escaped, "#").alias("csv_vals"),
        F.array_join(escaped, ",").alias("json_vals"),
    )


def attribute_inventory(latest: DataFrame) -> DataFrame:
    """Per attribute: rows using it, the most values in one row, and all its values."""
    per_row = with_attribute(latest).groupBy("row_key", "attribute").agg(F.count(F.lit(1)).alias("_n"))
    return per_row.groupBy("attribute").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.max("_n").alias("max_values"),
        F.sum("_n").cast("bigint").alias("total_values"),
    )


def rows_with_attribute(latest: DataFrame, attribute: str = ID) -> DataFrame:
    """Rows that pass the export gate, with that attribute's values in qualifier order."""
    entries = with_attribute(latest).where(F.col("attribute") == F.lit(attribute))
    grouped = entries.groupBy("row_key").agg(F.sort_array(F.collect_list(F.struct("qualifier", "value_text"))).alias("_e"))
    return grouped.select("row_key", F.transform("_e", lambda e: e["value_text"]).alias("id_values"))


def assemble_rows(latest: DataFrame) -> DataFrame:
    """Each row's latest cells as one list of (qualifier, value), in qualifier byte order."""
    grouped = latest.groupBy("row_key").agg(
        F.sort_array(F.collect_list(F.struct("qualifier", "value"))).alias("cells")
    )
    return grouped.select("row_key", "cells", F.size("cells").cast("bigint").alias("n_cells"))


def export_order_key(attribute: Column) -> Column:
    """Sort key giving ``id`` first, then attributes ascending by code point."""
    return F.struct((attribute != F.lit(ID)).alias("_not_id"), attribute.alias("_name"))


def row_entries(latest: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per row: ``entries``, its latest cells sorted into export order, and ``has_id``.

    Each entry is ``(order, qualifier, value_text)``, where ``order`` holds the
    attribute's name; sorting the structs puts ``id`` first, then attributes by name,
    and within an attribute the values in raw qualifier byte order.
    """
    entries = with_attribute(latest, by).select(
        *by,
        "row_key",
        F.struct(
            export_order_key(F.col("attribute")).alias("order"),
            F.col("qualifier"),
            F.col("value_text"),
        ).alias("_e"),
        "attribute",
    )
    grouped = entries.groupBy(*by, "row_key").agg(
        F.collect_list("_e").alias("_entries"),
        F.bool_or(F.col("attribute") == F.lit(ID)).alias("has_id"),
    )
    return grouped.select(*by, "row_key", F.sort_array("_entries").alias("entries"), "has_id")


def _attribute_at(entries: Column, i: Column) -> Column:
    return F.element_at(entries, i)["order"]["_name"]


def group_entries(entries: Column) -> Column:
    """Fold sorted entries into ``array<struct<name, vals>>``, one per attribute.

    Linear in the row's width: one ``filter`` over positions finds where each
    attribute's run starts, another where it ends, and ``zip_with`` cuts every
    run out with ``slice``. The lambda over runs reads only ``entries`` and
    its own arguments, so nothing row-sized is recomputed per attribute.
    ``entries`` must be a column holding at least one entry.
    """
    n = F.size(entries)
    positions = F.sequence(F.lit(1), F.greatest(n, F.lit(1)))
    starts = F.filter(
        positions,
        lambda i: (i == 1) | (_attribute_at(entries, i) != _attribute_at(entries, F.greatest(i - 1, F.lit(1)))),
    )
    ends = F.filter(
        positions,
        lambda i: (i == n) | (_attribute_at(entries, i) != _attribute_at(entries, F.least(i + 1, n))),
    )
    return F.zip_with(
        starts,
        ends,
        lambda s, e: F.struct(
            _attribute_at(entries, s).alias("name"),
            F.transform(F.slice(entries, s, e - s + 1), lambda x: x["value_text"]).alias("vals"),
        ),
    )


def ordered_attributes(latest: DataFrame) -> DataFrame:
    """Per row: its distinct attribute names in export order, and whether ``id`` is among them."""
    rows = row_entries(latest)
    names = F.transform(group_entries(F.col("entries")), lambda a: a["name"])
    return rows.select("row_key", names.alias("attributes"), "has_id")


def attribute_rows(
    cells: DataFrame,
    family: str,
    start: bytes | str | None = None,
    stop: bytes | str | None = None,
    lo: int | None = None,
    hi: int | None = None,
) -> DataFrame:
    """Rows in range with ``attrs`` (export-ordered ``name``/``vals`` pairs) and ``has_id``."""
    latest = latest_family_cells(cells, family, start, stop, lo, hi)
    return folded_rows(latest)


def folded_rows(latest: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Latest cells folded per row into ``attrs`` and ``has_id``.

    ``by`` names extra grouping columns in front of ``row_key``, so many
    independent exports (one per request, say) can run as one job.
    """
    rows = row_entries(latest, by)
    return rows.select(*by, "row_key", group_entries(F.col("entries")).alias("attrs"), "has_id")
