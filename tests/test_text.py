"""Decoding bytes to text: Spark, the reference SQL and Python agree on malformed UTF-8."""

from __future__ import annotations

import duckdb
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cellar import jobs
from cellar.operators.attributes import decode_cells
from cellar.sources.cells import CELL_SCHEMA

# Made-up, deliberately malformed input: bytes around every boundary of the UTF-8
# encoding (ASCII, continuation bytes, overlong and surrogate leads, the last valid
# lead and bytes never valid), mixed into generated byte strings.
EDGE_BYTES = [0x00, 0x22, 0x3A, 0x41, 0x7F, 0x80, 0x8F, 0x90, 0x9F, 0xA0, 0xBF, 0xC0, 0xC1, 0xC2,
              0xC3, 0xA9, 0xDF, 0xE0, 0xE2, 0x82, 0xAC, 0xED, 0xEE, 0xEF, 0xF0, 0xF1, 0xF4, 0xF5, 0xFF]

byte_strings = st.one_of(
    st.lists(st.sampled_from(EDGE_BYTES), max_size=12).map(bytes),
    st.binary(max_size=10),
    st.text(max_size=6).map(lambda s: s.encode("utf-8")),
)


def _duck_texts(rows):
    con = duckdb.connect()
    con.execute("CREATE TABLE document_cells (row_key BLOB, family VARCHAR, qualifier BLOB, ts BIGINT, value BLOB)")
    con.executemany("INSERT INTO document_cells VALUES (?, ?, ?, ?, ?)", rows)
    sql = jobs.oracle_queries()["decode_cells"]
    return sorted((bytes(r[0]), r[7]) for r in con.execute(sql).fetchall())


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(byte_strings, min_size=1, max_size=60, unique=True))
def test_decoding_matches_python_replace(spark, values):
    rows = [(v, "content", v, 1, v) for v in values]
    want = sorted((v, v.decode("utf-8", "replace")) for v in values)
    got = decode_cells(spark.createDataFrame(rows, CELL_SCHEMA)).collect()
    assert sorted((bytes(r["value"]), r["value_text"]) for r in got) == want
    assert all(r["key_text"] == r["value_text"] == r["qualifier_text"] for r in got)
    assert _duck_texts(rows) == want
