"""Export jobs and the attribute views they are built from."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellar.jobs.context import cells, export_base, materialize, output, table
from cellar.operators import attributes, export, sketches
from cellar.operators.attributes import latest_family_cells
from cellar.sources import storage
from cellar.sources.cells import profiles_to_cells
from cellar.sources.sinks import write_key_value_file, write_key_value_files, write_table
from cellar.streaming.jobs import merge_puts

ENTITY_FAMILY = "details_v2"
EXAMPLE_START, EXAMPLE_STOP = "demo:8:", "demo:9:"
JUNE_2025 = (1748736000000, 1751328000000)
#: Table beside the range exports with the keys that they were cut at.
SPLIT_KEYS = "_split_keys"


def run_export(
    spark: SparkSession,
    source: DataFrame,
    table_name: str,
    family: str,
    start: str,
    stop: str,
    fmt: str,
) -> DataFrame:
    """Export one key range to ``exported/<table>/<start>`` and return its records.

    Format, table name and start row are all checked before anything is read
    or written. The records are computed once, written as a key-value file
    (replacing the folder only after success) and returned.
    """
    export.check_format(fmt)
    path = export.export_path(export_base(spark), table_name, start)
    records = materialize(export.export_records(source, family, start, stop, fmt))
    write_key_value_file(records, path)
    return records


def export_rows_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Entity rows of the example range as csv records, written to ``exported/entity/demo_8_``."""
    return run_export(spark, cells(spark, folder), "entity", ENTITY_FAMILY, EXAMPLE_START, EXAMPLE_STOP, "csv")


def export_rows_json(spark: SparkSession, folder: str) -> DataFrame:
    """The same range in the brace-and-quote record form."""
    return run_export(spark, cells(spark, folder), "entity", ENTITY_FAMILY, EXAMPLE_START, EXAMPLE_STOP, "json")


def export_full_table_csv(spark: SparkSession, folder: str) -> DataFrame:
    """The whole ``details_v2`` family (both bounds empty) to ``exported/entity/ALL``."""
    return run_export(spark, cells(spark, folder), "entity", ENTITY_FAMILY, "", "", "csv")


def export_documents_json(spark: SparkSession, folder: str) -> DataFrame:
    """French documents (``doc:fr:`` up to ``doc:fr;``) in the brace-and-quote form."""
    return run_export(spark, cells(spark, folder, "docs"), "docs", "content", "doc:fr:", "doc:fr;", "json")


def export_documents_csv(spark: SparkSession, folder: str) -> DataFrame:
    """English documents (``doc:en:`` up to ``doc:en;``) as csv records."""
    return run_export(spark, cells(spark, folder, "docs"), "docs", "content", "doc:en:", "doc:en;", "csv")


def export_rows_valid_json(spark: SparkSession, folder: str) -> DataFrame:
    """The example range as real JSON objects, written to ``exported/entity/demo_8_``."""
    records = materialize(export.valid_json_records(cells(spark, folder), ENTITY_FAMILY, EXAMPLE_START, EXAMPLE_STOP))
    write_key_value_file(records, export.export_path(export_base(spark), "entity", EXAMPLE_START))
    return records


def window_label(lo: int, hi: int) -> str:
    return f"window_{lo}_{hi}"


def export_time_window_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Rows as seen through versions written in June 2025, to ``exported/entity/<window>``."""
    lo, hi = JUNE_2025
    records = materialize(export.export_records(cells(spark, folder), ENTITY_FAMILY, "", "", "csv", lo, hi))
    path = storage.join(export_base(spark), "exported", "entity", window_label(lo, hi))
    write_key_value_file(records, path)
    return records


def export_changed_rows_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Rows changed in June 2025, exported whole as csv records to ``exported/entity/changed_<window>``."""
    lo, hi = JUNE_2025
    records = materialize(export.changed_row_records(cells(spark, folder), ENTITY_FAMILY, lo, hi, "csv"))
    path = storage.join(export_base(spark), "exported", "entity", f"changed_{lo}_{hi}")
    write_key_value_file(records, path)
    return records


def profile_export_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Profiles of the example range exported as csv records through their cells."""
    profile_cells = profiles_to_cells(table(spark, folder, "profiles"))
    return export.export_records(profile_cells, ENTITY_FAMILY, EXAMPLE_START, EXAMPLE_STOP, "csv")


def ranges_base(spark: SparkSession) -> str:
    """Folder of the range exports, apart from the table's other exports."""
    return storage.join(export_base(spark), "exported", "entity_ranges")


def export_split_points(spark: SparkSession, folder: str) -> DataFrame:
    """Fifteen row keys cutting the entity table into sixteen equal-count ranges."""
    return sketches.table_split_points(cells(spark, folder), 16)


def export_in_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """The whole ``details_v2`` family as sixteen range exports, one folder per range.

    The split keys (fifteen, a bounded list) are computed first; then all
    records are computed in one job and staged as a table partitioned by
    range, and each range's folder is written from its own partition (pruned,
    so no range re-reads the others), several ranges at a time. The split keys are
    stored beside the folders for ``export_range``, and folders of an older
    split are moved aside, so the folders together hold each row once.
    """
    source = cells(spark, folder)
    splits = [bytes(r["split_key"]) for r in export_split_points(spark, folder).orderBy("split_index").collect()]
    records = export.export_records(source, ENTITY_FAMILY, "", "", "csv")
    indexed = records.withColumn("range_index", sketches.range_index(F.col("row_key"), splits))
    staged_path = output(spark, "export-ranges", f"run-{uuid.uuid4().hex}")
    write_table(indexed, staged_path, partition_by=["range_index"])
    staged = spark.read.parquet(staged_path)
    base = ranges_base(spark)
    names = [export.export_folder_name(start) for start in sketches.range_starts(splits)]
    write_key_value_files(
        [
            (staged.where(F.col("range_index") == i).select("record"), storage.join(base, name))
            for i, name in enumerate(names, start=1)
        ]
    )
    keys = spark.createDataFrame(list(enumerate(splits, start=1)), "split_index int, split_key binary")
    write_table(keys.coalesce(1), storage.join(base, SPLIT_KEYS))
    for name in storage.list_names(spark, base):
        if not name.startswith("_") and name not in names:
            storage.archive(spark, storage.join(base, name))
    return staged.select("row_key", "record", "range_index")


def export_range(spark: SparkSession, source: DataFrame, index: int) -> DataFrame:
    """Export one range of ``export_in_ranges`` again from ``source``, replacing only its folder.

    The range keeps the split keys of the last full export, and only its keys are read.
    """
    base = ranges_base(spark)
    stored = spark.read.parquet(storage.join(base, SPLIT_KEYS)).orderBy("split_index").collect()
    bounds = [*sketches.range_starts([bytes(r["split_key"]) for r in stored]), b""]
    if not 1 <= index < len(bounds):
        raise ValueError(f"there is no range {index}, only 1 to {len(bounds) - 1}")
    start, stop = bounds[index - 1 : index + 1]
    records = materialize(export.export_records(source, ENTITY_FAMILY, start, stop, "csv"))
    write_key_value_file(records, storage.join(base, export.export_folder_name(start)))
    return records.select("row_key", "record", F.lit(index).alias("range_index"))


def export_in_ranges_rerun(spark: SparkSession, folder: str) -> DataFrame:
    """What the range folders hold after the logged puts changed the table and range 8 was exported again."""
    first = export_in_ranges(spark, folder)
    changed = merge_puts(cells(spark, folder), table(spark, folder, "put_log"))
    before = _range_folders(spark)
    again = export_range(spark, changed, 8)
    after = _range_folders(spark)
    touched = [name for name in before.keys() | after.keys() if before.get(name) != after.get(name)]
    if len(touched) != 1:
        raise RuntimeError(f"one range was exported again, but these folders changed: {sorted(touched)}")
    return first.where("range_index != 8").unionByName(again)


def _range_folders(spark: SparkSession) -> dict[str, list[str]]:
    """Files of every range folder, with their lengths and change times."""
    base = ranges_base(spark)
    names = [name for name in storage.list_names(spark, base) if not name.startswith("_")]
    return {name: storage.folder_files(spark, storage.join(base, name)) for name in names}


def count_rows_in_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Visible ``details_v2`` rows in each of the sixteen export ranges, counted in one job."""
    splits = [bytes(r["split_key"]) for r in export_split_points(spark, folder).orderBy("split_index").collect()]
    return sketches.row_counts_in_ranges(cells(spark, folder), ENTITY_FAMILY, splits)


def assemble_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Each ``details_v2`` row's latest cells as one sorted list."""
    return attributes.assemble_rows(latest_family_cells(cells(spark, folder), ENTITY_FAMILY))


def attribute_values(spark: SparkSession, folder: str) -> DataFrame:
    """Each ``details_v2`` row's attributes with their value lists."""
    return attributes.attribute_values(latest_family_cells(cells(spark, folder), ENTITY_FAMILY))


def joined_attribute_values(spark: SparkSession, folder: str) -> DataFrame:
    """Each attribute's values joined with the csv and json separators."""
    return attributes.joined_attribute_values(latest_family_cells(cells(spark, folder), ENTITY_FAMILY, by_attribute=True))


def attribute_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Usage profile of every ``details_v2`` attribute."""
    return attributes.attribute_inventory(latest_family_cells(cells(spark, folder), ENTITY_FAMILY))


def rows_with_attribute(spark: SparkSession, folder: str) -> DataFrame:
    """``details_v2`` rows that pass the export gate, with their ``id`` values."""
    return attributes.rows_with_attribute(latest_family_cells(cells(spark, folder), ENTITY_FAMILY), "id")


def ordered_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """Attribute names of each ``details_v2`` row in export order."""
    return attributes.ordered_attributes(latest_family_cells(cells(spark, folder), ENTITY_FAMILY))


def escape_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded ``details_v2`` qualifiers and values with quotes escaped, all versions."""
    from cellar.operators.scan import select_family

    return attributes.escape_cells(select_family(cells(spark, folder), ENTITY_FAMILY))


def cell_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """Attribute name of every entity cell."""
    return attributes.cell_attributes(cells(spark, folder))

