"""Physical plans over stored cells: pushed filters, pruned columns and shuffle counts."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import os
import re

import pytest

from cellar.operators import audit, export, scan
from cellar.sources.cells import read_cells


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="module")
def stored(spark, folder):
    return read_cells(spark, os.path.join(folder, "entity_cells.parquet"))


def _scans(plan: str) -> list[str]:
    return re.findall(r"\(\d+\) Scan parquet.*?(?=\n\(\d+\) )", plan, flags=re.S)


def test_count_pushes_family_time_and_range_and_reads_only_keys(stored):
    plan = plan_text(audit.count_rows(stored, "details_v2", "demo:8:", "demo:9:"))
    (scan_text,) = _scans(plan)
    for pushed in ("EqualTo(family,details_v2)", "GreaterThanOrEqual(ts,0)", "GreaterThanOrEqual(row_key", "LessThan(row_key"):
        assert pushed in scan_text
    schema = re.search(r"ReadSchema: (struct<[^\n]*>)", scan_text).group(1)
    assert "value" not in schema and "qualifier" not in schema


def test_locate_pushes_the_two_qualifiers(stored):
    plan = plan_text(audit.locate_missing(stored, "details_v2", "email", "name"))
    (scan_text,) = _scans(plan)
    assert "In(qualifier" in scan_text and "EqualTo(family,details_v2)" in scan_text


def test_prefix_becomes_a_pushed_range(stored):
    plan = plan_text(scan.prefix_cells(stored, "demo:1:"))
    (scan_text,) = _scans(plan)
    assert "GreaterThanOrEqual(row_key" in scan_text and "LessThan(row_key" in scan_text


def test_export_shuffles_twice(stored):
    plan = plan_text(export.export_records(stored, "details_v2", "demo:8:", "demo:9:", "csv"))
    exchanges = re.findall(r"^\(\d+\) Exchange\s*$", plan, flags=re.M)
    assert len(exchanges) == 2
    assert "hashpartitioning(row_key#" in plan


def test_exports_are_written_without_python(spark, edge, tmp_path):
    from cellar.sources.sinks import read_key_value_file, save_key_value_file

    path = str(tmp_path / "file")
    save_key_value_file(edge.selectExpr("family AS record"), path)
    part = next(p for p in (tmp_path / "file").iterdir() if p.name.startswith("part-"))
    assert part.read_bytes().count(b"org.apache.hadoop.io.Text") == 2
    assert read_key_value_file(spark, path).count() == edge.count()
    assert "Python" not in read_key_value_file(spark, path)._jdf.queryExecution().toRdd().toDebugString()


def test_superseded_versions_move_once(stored):
    from cellar.operators.versions import _hidden_in_small_cells

    plan = _hidden_in_small_cells(stored)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 1 and "_key_hash" not in plan[plan.index("Exchange "):]


def test_superseded_versions_of_frequent_cells_with_nulls_and_repeats(spark):
    from cellar.operators import versions

    cell = lambda key, ts, value, qualifier=b"q": (key, "f", qualifier, ts, value)
    often = [cell(b"often", ts, b"v") for ts in range(3000)] + [cell(b"often", 2999, b"v")] * 2
    hidden = [cell(b"a", 1, b"1"), cell(b"a", 2, b"1"), cell(b"a", 2, b"2"), cell(b"b", 3, b"7"), cell(b"b", 2, None)]
    listed_for_a_null = [cell(None, 1, b"1"), cell(b"c", 1, b"1", None), cell(b"d", 1, None), cell(b"d", 1, None)]
    shown = [cell(b"a", 2, b"2"), cell(b"b", 3, b"7"), cell(b"e", 1, b"1")]
    invisible = [cell(b"e", -1, b"1"), cell(b"e", 2**63 - 1, b"1")]
    schema = "row_key binary, family string, qualifier binary, ts bigint, value binary"
    order = lambda rows: sorted((tuple(x if x is None or isinstance(x, (int, str)) else bytes(x) for x in r) for r in rows), key=repr)
    few = spark.createDataFrame(hidden + listed_for_a_null + shown + invisible, schema)
    want = hidden + listed_for_a_null
    for part in (versions.superseded_versions, versions._hidden_in_small_cells, versions._hidden_in_frequent_cells):
        assert order(part(few.where("ts >= 0 and ts < 9223372036854775807")).collect()) == order(want)
    assert order(versions.superseded_versions(few).collect()) == order(want)
    many = few.unionByName(spark.createDataFrame(often, schema))
    assert order(versions.superseded_versions(many).collect()) == order(want + often[:2999] + often[3000:])
    assert versions.superseded_versions(few.limit(0)).count() == 0


def test_values_of_an_attribute_are_gathered_where_versions_are_resolved(stored):
    from cellar.operators.attributes import joined_attribute_values, latest_family_cells

    latest = latest_family_cells(stored, "details_v2", by_attribute=True)
    last_stage = joined_attribute_values(latest)._jdf.queryExecution().executedPlan().toString().split("Exchange ")[0]
    assert "collect_list" in last_stage and "max(struct(ts" in last_stage


def test_cells_dealt_out_by_attribute_give_the_same_values(spark, edge):
    from cellar.operators.attributes import joined_attribute_values, latest_family_cells

    cell = lambda key, qualifier, ts, value: (key, "details_v2", qualifier, ts, value)
    odd = [cell(None, b"tag:1", 1, b"a"), cell(b"n", None, 1, b"b"), cell(b"n", b"tag", 2, None), cell(b"n", b"tag", 1, b"c")]
    mixed = [cell(b"m", b"\xff:2", 1, b"y"), cell(b"m", b"\xfe:1", 1, b'x"'), cell(b"m", b"tag:1", 1, b"z"), cell(b"m", b"tag:1", 1, b"z")]
    often = [cell(b"often", b"tag:3", ts, str(ts).encode()) for ts in range(3000)] + [cell(b"often", b"tag:2", 1, b"two")]
    cells = edge.unionByName(spark.createDataFrame(odd + mixed + often, edge.schema))
    values = lambda **how: sorted(map(repr, joined_attribute_values(latest_family_cells(cells, "details_v2", **how)).collect()))
    assert values(by_attribute=True) == values()
    assert any("two#2999" in row for row in values(by_attribute=True))
