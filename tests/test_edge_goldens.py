"""Hand-derived results on the ``edge`` cells, one case per quirk of the classic jobs."""

from __future__ import annotations

import pytest

from cellar.operators import audit, export, scan, versions
from cellar.operators.attributes import attribute_values, latest_family_cells


@pytest.mark.parametrize(
    "start,stop,expected",
    [("demo:8:", "demo:9:", 7), ("", "", 11), ("demo:9:", "", 2), ("", "demo:8:", 2), ("x", "y", 0),
     ("demo:8:a", "demo:8:a", 1), ("demo:9:", "demo:8:", 0)],
)
def test_count(edge, start, stop, expected):
    assert audit.count_rows(edge, "details_v2", start, stop).collect()[0]["row_count"] == expected


def test_count_of_adjacent_ranges_add_up(edge):
    def n(a, b):
        return audit.count_rows(edge, "details_v2", a, b).collect()[0][0]

    assert n("", "demo:8:b") + n("demo:8:b", "demo:9:") + n("demo:9:", "") == n("", "")


def test_count_of_empty_input_is_zero(spark, edge):
    assert audit.count_rows(edge.limit(0), "details_v2").collect()[0][0] == 0


def test_locate_keeps_classic_semantics(edge):
    found = sorted(tuple(r) for r in audit.locate_missing(edge, "details_v2", "email", "name").collect())
    assert found == [("demo:8:b", 'Bo "B"'), ("demo:8:d", "Di"), ("été:1", "Zed")]
    nulls = sorted(tuple(r) for r in audit.locate_missing(edge, "details_v2", "email", "id").collect())
    assert nulls == [("demo:8:b", None), ("demo:8:d", None), ("été:1", None)]
    assert audit.locate_missing(edge, "details_v2", "name", "id").count() == 0


def test_find_missing_corrects_locate(edge):
    found = sorted(tuple(r) for r in audit.find_missing(edge, "details_v2", "email", "id", "demo:8:").collect())
    assert found == [("demo:8:", "80"), ("demo:8:b", "2"), ("demo:8:d", None), ("demo:8:f", "6")]


CSV = {
    b"demo:8:": "id#80",
    b"demo:8:a": "id#1,email#a@x,name#Ann,tag#red#green#blue#red",
    b"demo:8:b": 'id#2,name#Bo \\"B\\",note#x,y#z\\w',
    b"demo:8:d": "id#4#44,email#d@x,name#Di",
    b"demo:8:f": 'id#6,#p#r,a\\"b#s,bin#�',
    b"demo:90:a": "id#900",
}

JSON = {
    b"demo:8:": '{"id","80"}',
    b"demo:8:a": '{"id","1","email","a@x","name","Ann","tag","red,green,blue,red"}',
    b"demo:8:b": '{"id","2","name","Bo \\"B\\"","note","x,y#z\\w"}',
    b"demo:8:d": '{"id","4,44","email","d@x","name","Di"}',
    b"demo:8:f": '{"id","6","","p,r","a\\"b","s","bin","�"}',
    b"demo:90:a": '{"id","900"}',
}


@pytest.mark.parametrize("fmt,expected", [("csv", CSV), ("json", JSON)])
def test_export_records(edge, fmt, expected):
    got = {bytes(r["row_key"]): r["record"] for r in export.export_records(edge, "details_v2", "demo:8:", "demo:9:", fmt).collect()}
    assert got == expected


def test_valid_json(edge):
    got = {bytes(r[0]): r[1] for r in export.valid_json_records(edge, "details_v2", "demo:8:", "demo:9:").collect()}
    assert got[b"demo:8:b"] == '{"id":["2"],"name":["Bo \\"B\\""],"note":["x,y#z\\\\w"]}'


@pytest.mark.parametrize("fmt", ["xml", "JSON", " csv", ""])
def test_unknown_format_is_rejected_before_running(edge, fmt):
    with pytest.raises(ValueError):
        export.export_records(edge, "details_v2", "demo:8:", "demo:9:", fmt)


def test_colon_only_qualifiers_join_the_empty_attribute(spark):
    from cellar.sources.cells import CELL_SCHEMA

    rows = [(b"r", "f", b"id", 1, b"1"), (b"r", "f", b":", 1, b"a"), (b"r", "f", b"::", 1, b"b")]
    cells = spark.createDataFrame(rows, CELL_SCHEMA)
    assert export.export_records(cells, "f").collect()[0]["record"] == "id#1,#a#b"


def test_prefix_is_a_byte_range(edge):
    keys = {bytes(r[0]) for r in scan.prefix_cells(edge, "demo:8:").select("row_key").collect()}
    assert b"demo:80:a" not in keys and b"demo:8:" in keys and b"demo:8:g" in keys


def test_prefix_of_high_bytes():
    from cellar.functions.keys import prefix_stop

    assert prefix_stop(b"a\xff\xff") == b"b"
    assert prefix_stop(b"\xff") is None
    assert prefix_stop("demo:8:") == b"demo:8;"


def test_latest_versions_ignore_order_and_repeats(spark, edge):
    doubled = edge.unionByName(edge).repartition(5)
    older = spark.createDataFrame([(b"demo:8:a", "details_v2", b"name", 0, b"Older")], edge.schema)
    a = sorted(map(tuple, versions.latest_cells(edge).collect()))
    b = sorted(map(tuple, versions.latest_cells(doubled.unionByName(older)).collect()))
    assert a == b


def test_tied_timestamps_resolve_to_greater_value(spark):
    from cellar.sources.cells import CELL_SCHEMA

    rows = [(b"r", "f", b"q", 5, b"a"), (b"r", "f", b"q", 5, b"\xff"), (b"r", "f", b"q", 4, b"z")]
    cells = spark.createDataFrame(rows, CELL_SCHEMA)
    assert bytes(versions.latest_cells(cells).collect()[0]["value"]) == b"\xff"
    tied = versions.tied_versions(cells, label=None).collect()
    assert [bytes(v) for v in tied[0]["values"]] == [b"a", b"\xff"]


def test_superseded_plus_latest_is_the_input(spark, edge):
    doubled = edge.unionByName(edge.where("row_key = 'demo:8:a'"))
    in_range = sorted(map(tuple, scan.time_range_cells(doubled).collect()))
    out = sorted(map(tuple, versions.superseded_versions(doubled).unionByName(versions.latest_cells(doubled)).collect()))
    assert out == in_range


def test_attribute_values_order_by_raw_qualifier(edge):
    vals = {
        (bytes(r[0]), r[1]): list(r[2])
        for r in attribute_values(latest_family_cells(edge, "details_v2")).collect()
    }
    assert vals[(b"demo:8:a", "tag")] == ["red", "green", "blue", "red"]
    assert vals[(b"demo:8:f", "")] == ["p", "r"]


def plan_text(df) -> str:
    import contextlib
    import io

    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_no_python_in_plans(edge):
    plan = plan_text(export.export_records(edge, "details_v2", "demo:8:", "demo:9:", "csv"))
    for udf_operator in ("BatchEvalPython", "ArrowEvalPython", "InPandas", "PythonUDF"):
        assert udf_operator not in plan


def test_cells_of_rows_same_by_key_filter_and_by_join(spark, edge):
    from conftest import B, EDGE_ROWS
    from cellar.operators.scan import cells_of_rows

    keys = spark.createDataFrame([(B("demo:8:a"),), (B("demo:8:a"),), (B("été:1"),), (B("nope"),)], "row_key binary")
    want = sorted(tuple(r) for r in EDGE_ROWS if r[0] in (B("demo:8:a"), B("été:1")))
    by_filter = sorted(tuple(r) for r in cells_of_rows(edge, keys).collect())
    by_join = sorted(tuple(r) for r in cells_of_rows(edge, keys, limit=1).collect())
    assert by_filter == by_join == [(bytes(k), f, bytes(q), t, bytes(v)) for k, f, q, t, v in want]
    assert cells_of_rows(edge, keys.limit(0)).count() == 0


def test_expand_copies_repeats_each_row_exactly(spark):
    from cellar.operators.versions import expand_copies

    rows = spark.createDataFrame([("a", 1), ("b", 5), ("c", 2500), ("d", 2048)], "k string, n bigint")
    got = {r["k"]: r["c"] for r in expand_copies(rows, "n", chunk=1024).groupBy("k").count().withColumnRenamed("count", "c").collect()}
    assert got == {"a": 1, "b": 5, "c": 2500, "d": 2048}
    assert expand_copies(rows, "n").columns == ["k"]
