"""Audit jobs: row counts, missing columns, coverage, versions and data quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellar.jobs.context import all_cells, cells, output, table
from cellar.operators import audit, sketches, versions
from cellar.sources.cells import profiles_to_cells
from cellar.sources.sinks import write_findings

ENTITY_FAMILY = "details_v2"
# The classic example range: digits sort before ':', so demo:90:... lies inside.
EXAMPLE_START, EXAMPLE_STOP = "demo:8:", "demo:9:"
JUNE_2025 = (1748736000000, 1751328000000)


def _findings(spark: SparkSession, found: DataFrame, name: str) -> DataFrame:
    path = output(spark, "findings", name)
    write_findings(found, path)
    return spark.read.parquet(path)


def count_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of ``details_v2`` in the example range."""
    return audit.count_rows(cells(spark, folder), ENTITY_FAMILY, EXAMPLE_START, EXAMPLE_STOP)


def count_activity_rows(spark: SparkSession, folder: str) -> DataFrame:
    """User rows (``user:`` up to ``user;``) of the activity table holding an activity cell."""
    return audit.count_rows(cells(spark, folder, "activity"), "activity", "user:", "user;")


def locate_missing(spark: SparkSession, folder: str) -> DataFrame:
    """Named entity rows without ``email``, over the whole table, written as findings.

    The prefix a locate is given never restricts the scan; it is not used.
    """
    found = audit.locate_missing(cells(spark, folder), ENTITY_FAMILY, "email", "name")
    return _findings(spark, found, "locate_missing")


def locate_documents_missing_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Named documents without a ``quality`` label, written as findings."""
    found = audit.locate_missing(cells(spark, folder, "docs"), "content", "quality", "name")
    return _findings(spark, found, "locate_documents_missing_quality")


def find_missing(spark: SparkSession, folder: str) -> DataFrame:
    """Rows under ``demo:8:`` without ``email``, with their ``id``, written as findings."""
    found = audit.find_missing(cells(spark, folder), ENTITY_FAMILY, "email", "id", "demo:8:")
    return _findings(spark, found, "find_missing")


def rows_missing_column(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of ``details_v2`` with no exact ``id`` cell."""
    return audit.rows_missing_column(cells(spark, folder), ENTITY_FAMILY, "id")


def latest_column_value(spark: SparkSession, folder: str) -> DataFrame:
    """Latest ``segment`` of every ``details_v2`` row."""
    return audit.latest_column_value(cells(spark, folder), ENTITY_FAMILY, "segment")


def rows_missing_required(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of ``details_v2`` lacking ``id``, ``name`` or ``email``."""
    return audit.rows_missing_required(cells(spark, folder), ENTITY_FAMILY, ["id", "name", "email"])


def column_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """How many ``details_v2`` rows have and lack each core column."""
    return audit.column_coverage(cells(spark, folder), ENTITY_FAMILY, ["id", "name", "email", "segment", "phone"])


def rows_per_family(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and cells per family of the entity table."""
    return audit.rows_per_family(cells(spark, folder))


def discover_qualifiers(spark: SparkSession, folder: str) -> DataFrame:
    """Every column in use per family of the entity table."""
    return audit.discover_qualifiers(cells(spark, folder))


def widest_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty widest ``details_v2`` rows."""
    return audit.widest_rows(cells(spark, folder), ENTITY_FAMILY, 20)


def rows_changed_in_window(spark: SparkSession, folder: str) -> DataFrame:
    """``details_v2`` rows with a version written in June 2025."""
    lo, hi = JUNE_2025
    return audit.rows_changed_in_window(cells(spark, folder), ENTITY_FAMILY, lo, hi)


def wide_view(spark: SparkSession, folder: str) -> DataFrame:
    """Current wide view of ``details_v2`` with its core columns."""
    return audit.wide_view(cells(spark, folder), ENTITY_FAMILY, ["id", "name", "email", "segment", "phone"])


def family_migration_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Rows whose ``id`` or ``name`` differ between ``details_v1`` and ``details_v2``."""
    return audit.family_migration_diff(cells(spark, folder), "details_v1", ENTITY_FAMILY)


def version_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Version depth of every entity cell."""
    return versions.version_counts(cells(spark, folder))


def superseded_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Entity cell versions hidden by a newer one."""
    return versions.superseded_versions(cells(spark, folder))


def tied_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Cells of all three tables whose newest ts holds several values."""
    return versions.tied_versions(all_cells(spark, folder))


def duplicate_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Cell rows stored more than once in any of the three tables."""
    return versions.duplicate_cells(all_cells(spark, folder))


def out_of_range_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Cells no default scan sees, in any of the three tables."""
    out = versions.out_of_range_cells(all_cells(spark, folder))
    return out.select("table_name", "row_key", "family", "qualifier", "ts", "value")


def malformed_text_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Cells whose bytes are not UTF-8, in any of the three tables."""
    return versions.malformed_text_cells(all_cells(spark, folder))


def approx_count_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated rows of ``details_v2`` in the example range (HyperLogLog++)."""
    return sketches.approx_count_rows(cells(spark, folder), ENTITY_FAMILY, EXAMPLE_START, EXAMPLE_STOP)


def approx_distinct_qualifiers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct columns per table and family (HyperLogLog++)."""
    return sketches.approx_distinct_qualifiers(all_cells(spark, folder), ("table_name", "family"))


def profile_find_missing_email(spark: SparkSession, folder: str) -> DataFrame:
    """Profiles under ``demo:1`` whose current cells have no ``email``, with their name."""
    profile_cells = profiles_to_cells(table(spark, folder, "profiles"))
    return audit.find_missing(profile_cells, ENTITY_FAMILY, "email", "name", "demo:1")
