"""Text-producing jobs against plain-Python statements of the same definitions."""

from __future__ import annotations

import json
import os

import pytest

import brute
from cellar.jobs import audits, exports
from cellar.operators import attributes, export
from cellar.operators.attributes import latest_family_cells
from cellar.sources.cells import read_cells

SCALES = ["sf0.01"]


@pytest.fixture(scope="module", params=SCALES + ["odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


def _cells(folder, name="entity_cells"):
    return brute.load_cells(os.path.join(folder, f"{name}.parquet"))


def _records(df):
    return {bytes(r["row_key"]): r["record"] for r in df.collect()}


@pytest.mark.parametrize("fmt", ["csv", "json"])
def test_export_example_range(spark, folder, fmt):
    cells = read_cells(spark, os.path.join(folder, "entity_cells.parquet"))
    got = _records(export.export_records(cells, "details_v2", "demo:8:", "demo:9:", fmt))
    assert got == brute.export(_cells(folder), "details_v2", b"demo:8:", b"demo:9:", fmt)


def test_export_full_table_holds_the_hot_row(spark, folder):
    cells = read_cells(spark, os.path.join(folder, "entity_cells.parquet"))
    got = _records(export.export_records(cells, "details_v2", "", "", "csv"))
    want = brute.export(_cells(folder), "details_v2")
    assert got == want
    if b"demo:8:1" in want:
        assert got[b"demo:8:1"].count(",") >= 1


def test_export_documents(spark, folder):
    cells = read_cells(spark, os.path.join(folder, "document_cells.parquet"))
    for start, stop, fmt in [(b"doc:en:", b"doc:en;", "csv"), (b"doc:fr:", b"doc:fr;", "json")]:
        got = _records(export.export_records(cells, "content", start, stop, fmt))
        assert got == brute.export(_cells(folder, "document_cells"), "content", start, stop, fmt)


def test_export_time_window(spark, folder):
    lo, hi = exports.JUNE_2025
    cells = read_cells(spark, os.path.join(folder, "entity_cells.parquet"))
    got = _records(export.export_records(cells, "details_v2", "", "", "csv", lo, hi))
    assert got == brute.export(_cells(folder), "details_v2", lo=lo, hi=hi)


def test_valid_json_round_trips(spark, folder):
    cells = read_cells(spark, os.path.join(folder, "entity_cells.parquet"))
    got = {k: json.loads(v) for k, v in _records(export.valid_json_records(cells, "details_v2", "demo:8:", "demo:9:")).items()}
    assert got == brute.valid_json(_cells(folder), "details_v2", b"demo:8:", b"demo:9:")


def test_locate_missing(spark, folder):
    got = {r["row_key"]: r["constant_value"] for r in audits.locate_missing(spark, folder).collect()}
    assert got == brute.locate(_cells(folder), "details_v2", b"email", b"name")


def test_locate_documents(spark, folder):
    got = {r["row_key"]: r["constant_value"] for r in audits.locate_documents_missing_quality(spark, folder).collect()}
    assert got == brute.locate(_cells(folder, "document_cells"), "content", b"quality", b"name")


def test_find_missing(spark, folder):
    got = {r["row_key"]: r["constant_value"] for r in audits.find_missing(spark, folder).collect()}
    assert got == brute.find_missing(_cells(folder), "details_v2", b"email", b"id", b"demo:8:")


def test_attribute_values_and_order(spark, folder):
    cells = read_cells(spark, os.path.join(folder, "entity_cells.parquet"))
    latest = latest_family_cells(cells, "details_v2")
    rows = brute.latest(_cells(folder), "details_v2")
    want_vals = {(k, a): v for k, row in rows.items() for a, v in brute.attrs_of(row).items()}
    got_vals = {(bytes(r["row_key"]), r["attribute"]): list(r["vals"]) for r in attributes.attribute_values(latest).collect()}
    assert got_vals == want_vals
    got_order = {bytes(r["row_key"]): (list(r["attributes"]), r["has_id"]) for r in attributes.ordered_attributes(latest).collect()}
    for k, row in rows.items():
        names = brute.attrs_of(row)
        expected = (["id"] if "id" in names else []) + sorted(a for a in names if a != "id")
        assert got_order[k] == (expected, "id" in names)


def test_wide_view_and_latest_value(spark, folder):
    rows = brute.latest(_cells(folder), "details_v2")
    got = {bytes(r["row_key"]): r for r in audits.wide_view(spark, folder).collect()}
    assert set(got) == set(rows)
    for k, row in rows.items():
        for c in ["id", "name", "email", "segment", "phone"]:
            q = c.encode()
            assert got[k][c] == (brute.text(row[q][1]) if q in row else None)
        assert got[k]["n_other"] == len([q for q in row if q not in (b"id", b"name", b"email", b"segment", b"phone")])


def test_export_of_a_row_with_thousands_of_attributes(spark):
    from cellar.sources.cells import CELL_SCHEMA

    # Made-up wide row: thousands of distinct attributes, some with several
    # values, plus a narrow row beside it.
    rows = [(b"demo:8:w", "details_v2", b"id", 1, b"1"), (b"demo:8:n", "details_v2", b"id", 1, b"2")]
    for i in range(3000):
        rows.append((b"demo:8:w", "details_v2", f"a{i}".encode(), 1, f"v{i}".encode()))
        if i % 7 == 0:
            rows.append((b"demo:8:w", "details_v2", f"a{i}:x".encode(), 2, b'q"'))
    cells = spark.createDataFrame(rows, CELL_SCHEMA)
    for fmt in ("csv", "json"):
        got = _records(export.export_records(cells, "details_v2", "", "", fmt))
        assert got == brute.export(rows, "details_v2", fmt=fmt)
