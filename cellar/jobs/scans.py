"""Jobs that read, restrict, resolve and rewrite cell tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellar.jobs.context import cells, output, table
from cellar.operators import scan, versions
from cellar.operators.merge import fill_from_old_family, merge_at_coordinates
from cellar.operators.attributes import decode_cells as decode_cell_text
from cellar.sources.cells import profiles_to_cells as wide_profiles_to_cells
from cellar.sources.cells import read_cells
from cellar.sources.sinks import write_cell_table

# Key and time ranges used by the jobs below (milliseconds since 1970 UTC).
MARCH_2025 = (1740787200000, 1743465600000)
APRIL_FIRST_2025 = 1743465600000


def read_cells_checked(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored entity cell, unchanged, after checking the cell schema."""
    return cells(spark, folder, "entity")


def select_family(spark: SparkSession, folder: str) -> DataFrame:
    """Cells of the old ``details_v1`` family, all versions kept."""
    return scan.select_family(cells(spark, folder), "details_v1")


def key_range_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Cells with ``demo:9 <= row_key < demo::`` (holds ``demo:9:`` and ``demo:90:``..``demo:99:``)."""
    return scan.key_range_cells(cells(spark, folder), "demo:9", "demo::")


def time_range_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Versions written in March 2025."""
    lo, hi = MARCH_2025
    return scan.time_range_cells(cells(spark, folder), lo, hi)


def prefix_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Cells whose key starts with ``demo:8:``."""
    return scan.prefix_cells(cells(spark, folder), "demo:8:")


def latest_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Latest version of every activity cell."""
    return versions.latest_cells(cells(spark, folder, "activity"))


def cells_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """The entity table as it stood on 2025-04-01 UTC."""
    return versions.cells_as_of(cells(spark, folder), APRIL_FIRST_2025)


def locate_projection(spark: SparkSession, folder: str) -> DataFrame:
    """The ``name`` and ``email`` cells of ``details_v2`` that a locate reads."""
    return scan.locate_projection(cells(spark, folder), "details_v2", "email")


def decode_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Document cells with text forms of key, qualifier and value."""
    return decode_cell_text(cells(spark, folder, "docs"))


def profiles_to_cells(spark: SparkSession, folder: str) -> DataFrame:
    """The wide profiles as entity cells, stored as a table partitioned by family."""
    out = wide_profiles_to_cells(table(spark, folder, "profiles"))
    path = output(spark, "tables", "profile_cells")
    write_cell_table(out, path)
    return read_cells(spark, path)


def compact_table(spark: SparkSession, folder: str) -> DataFrame:
    """The entity table compacted to its latest versions, stored by family in key order."""
    compacted = versions.compact(cells(spark, folder))
    path = output(spark, "tables", "entity_compacted")
    write_cell_table(compacted, path)
    return read_cells(spark, path)


def load_profiles_into_entity(spark: SparkSession, folder: str) -> DataFrame:
    """Entity cells with the profile cells loaded over them, written as a new table version."""
    incoming = wide_profiles_to_cells(table(spark, folder, "profiles"))
    merged = merge_at_coordinates(cells(spark, folder), incoming, arranged=True)
    path = output(spark, "tables", "entity_with_profiles")
    write_cell_table(merged, path, arranged=True)
    return read_cells(spark, path)


def backfill_family_migration(spark: SparkSession, folder: str) -> DataFrame:
    """The entity cells after ``details_v2`` got every column that only ``details_v1`` has, as a new table version."""
    filled = fill_from_old_family(cells(spark, folder), "details_v1", "details_v2", {"mail": "email"})
    path = output(spark, "tables", "entity_migrated")
    write_cell_table(filled, path)
    return read_cells(spark, path)
