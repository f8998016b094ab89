"""Sinks: key-value exports read back, replace only on success, reject unsafe paths."""

from __future__ import annotations

import os
import tempfile

import pytest

from cellar.operators import export
from cellar.sources import storage, versioned
from cellar.sources.cells import CELL_SCHEMA, CellSchemaError, read_cells
from cellar.sources.sinks import read_key_value_file, write_cell_table, write_key_value_file, write_table


@pytest.fixture()
def base():
    return tempfile.mkdtemp(prefix="sink-", dir="/tmp")


def test_export_reads_back_with_empty_keys(spark, edge, base):
    records = export.export_records(edge, "details_v2", "demo:8:", "demo:9:", "csv")
    path = export.save_export(records, base, "entity", "demo:8:")
    assert path.endswith("exported/entity/demo_8_")
    back = read_key_value_file(spark, path).collect()
    assert {r["key"] for r in back} == {""}
    assert sorted(r["record"] for r in back) == sorted(r["record"] for r in records.collect())


def test_records_with_newlines_survive(spark, base):
    # Made-up multi-line text for the test.
    rows = [(b"r1", "f", b"id", 1, b"1"), (b"r1", "f", b"text", 1, "line one\nline two, \"quoted\"".encode())]
    records = export.export_records(spark.createDataFrame(rows, CELL_SCHEMA), "f", fmt="json")
    path = export.save_export(records, base, "docs", "")
    assert path.endswith("exported/docs/ALL")
    assert read_key_value_file(spark, path).collect()[0]["record"] == '{"id","1","text","line one\nline two, \\"quoted\\""}'


def test_empty_range_writes_zero_records(spark, edge, base):
    records = export.export_records(edge, "details_v2", "x", "y", "csv")
    path = export.save_export(records, base, "entity", "x")
    assert read_key_value_file(spark, path).count() == 0


def test_rerun_replaces_only_its_folder(spark, edge, base):
    first = export.export_records(edge, "details_v2", "demo:8:", "demo:9:", "csv")
    sibling = export.export_records(edge, "details_v2", "demo:9:", "", "csv")
    export.save_export(first, base, "entity", "demo:8:")
    sib_path = export.save_export(sibling, base, "entity", "demo:9:")
    before = sorted(os.listdir(sib_path))
    again = export.export_records(edge, "details_v2", "demo:8:", "demo:8:b", "csv")
    path = export.save_export(again, base, "entity", "demo:8:")
    assert read_key_value_file(spark, path).count() == 2
    assert sorted(os.listdir(sib_path)) == before
    assert read_key_value_file(spark, sib_path).count() == 1


@pytest.mark.parametrize("start", ["/x", "..", "a/b", "."])
def test_unsafe_start_rows_are_rejected(edge, base, start):
    records = export.export_records(edge, "details_v2", "demo:8:", "demo:9:", "csv")
    with pytest.raises(ValueError):
        export.save_export(records, base, "entity", start)
    assert not os.path.exists(os.path.join(base, "exported"))


def test_failed_write_leaves_old_output(spark, edge, base):
    target = os.path.join(base, "table")
    write_table(edge, target)
    broken = edge.selectExpr("row_key", "assert_true(false) AS family")
    with pytest.raises(Exception):
        write_table(broken, target)
    assert spark.read.parquet(target).count() == edge.count()
    assert [n for n in os.listdir(base) if n.startswith("_staging-")] == []


def test_schema_check_fails_before_reading(spark, base):
    path = os.path.join(base, "wide")
    spark.createDataFrame([(1, "a")], "id bigint, name string").write.parquet(path)
    with pytest.raises(CellSchemaError):
        read_cells(spark, path)


def test_publish_once_is_idempotent(spark, edge, base):
    from cellar.streaming.log import append_batch

    log = os.path.join(base, "log")
    assert append_batch(edge, log, 0) is True
    assert append_batch(edge, log, 0) is False
    assert spark.read.parquet(log).count() == edge.count()
    assert storage.list_names(spark, log) == ["batch=0"]


def test_cell_table_layout_round_trips_and_spreads_a_hot_row(spark, edge):
    from pyspark.sql import functions as F

    from cellar.sources.cells import CELL_SCHEMA, read_cells
    from cellar.sources.sinks import write_cell_table

    # Made-up hot row: many versions of a few qualifiers, in a family whose
    # name looks like a number.
    hot = spark.range(4000).select(
        F.lit(b"demo:8:1").alias("row_key"),
        F.lit("7").alias("family"),
        F.encode(F.concat(F.lit("q"), (F.col("id") % 5).cast("string")), "UTF-8").alias("qualifier"),
        F.col("id").alias("ts"),
        F.encode(F.col("id").cast("string"), "UTF-8").alias("value"),
    )
    cells = edge.unionByName(spark.createDataFrame(hot.collect(), CELL_SCHEMA))
    path = os.path.join(tempfile.mkdtemp(prefix="layout-", dir="/tmp"), "cells")
    # Tiny partitions would be merged by adaptive execution; at real sizes they are not.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        write_cell_table(cells.repartition(8), path)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    back = read_cells(spark, path)
    assert back.columns == list(CELL_SCHEMA.names)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, cells.collect()))
    hot_files = back.where(F.col("family") == "7").select(F.input_file_name()).distinct().count()
    assert hot_files > 1
    plan = back.where(F.col("family") == "details_v2")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(family" in plan


def test_concurrent_folder_writes_keep_siblings_when_one_fails(spark, base):
    from pyspark.sql import functions as F

    from cellar.sources.sinks import write_key_value_files

    good = spark.createDataFrame([("a",), ("b",)], "record string")
    paths = [os.path.join(base, "exported", "t", name) for name in ("one", "two", "three")]
    write_key_value_file(spark.createDataFrame([("old",)], "record string"), paths[1])
    failing = good.select(F.when(F.col("record") == "b", F.raise_error(F.lit("write failed on purpose"))).otherwise(F.col("record")).alias("record"))
    with pytest.raises(Exception):
        write_key_value_files([(good, paths[0]), (failing, paths[1]), (good, paths[2])])
    for p in (paths[0], paths[2]):
        assert sorted(r["record"] for r in read_key_value_file(spark, p).collect()) == ["a", "b"]
    assert [r["record"] for r in read_key_value_file(spark, paths[1]).collect()] == ["old"]
    assert not [n for n in os.listdir(os.path.dirname(paths[1])) if n.startswith("_staging-")]


def test_number_in_place_of_the_family_is_refused_before_reading(spark, edge, tmp_path):
    from pyspark.sql import functions as F

    from cellar.sources.cells import CellSchemaError, read_cells

    path = str(tmp_path / "cells")
    edge.withColumn("family", F.lit(1).cast("bigint")).write.parquet(path)
    with pytest.raises(CellSchemaError):
        read_cells(spark, path)


def test_wrong_types_in_a_table_stored_by_family_are_refused(spark, edge, tmp_path):
    path = str(tmp_path / "cells")
    edge.selectExpr("row_key", "family", "qualifier", "int(ts) ts", "string(value) value").write.partitionBy("family").parquet(path)
    with pytest.raises(CellSchemaError):
        read_cells(spark, path)


def test_results_of_an_old_table_version_stay_readable(spark, edge, tmp_path):
    path, few = str(tmp_path / "table"), edge.where("ts = 1")
    first = write_cell_table(edge, path)
    before = read_cells(spark, path)
    write_cell_table(few, path)
    assert before.count() == edge.count() and read_cells(spark, path).count() == few.count()
    assert versioned.superseded(spark, path, 0) == [first] and versioned.superseded(spark, path, 3_600_000) == []


def test_a_stop_while_publishing_leaves_the_current_version(spark, edge, tmp_path):
    path = str(tmp_path / "table")
    write_cell_table(edge, path)

    def stopped(folder: str) -> None:
        edge.limit(1).write.parquet(folder)
        raise RuntimeError("stopped")

    with pytest.raises(RuntimeError):
        versioned.publish(spark, path, stopped)
    storage.create_file(spark, os.path.join(path, versioned.POINTERS, f"{2:012d}"), "179")  # cut off while it was written
    assert read_cells(spark, path).count() == edge.count()
    write_cell_table(edge.limit(3), path)
    assert read_cells(spark, path).count() == 3
    with pytest.raises(Exception):
        storage.create_file(spark, os.path.join(path, versioned.POINTERS, f"{3:012d}"), "second writer")
