"""Range exports: sixteen folders whose union is the whole-family export."""

from __future__ import annotations

import os

import pytest

from cellar.jobs import exports
from cellar.operators.export import export_records
from cellar.sources import storage
from cellar.sources.sinks import read_key_value_file
from cellar.sources.tables import cell_table, read_table


def _folders(spark):
    base = storage.join(storage.shared_root(spark), "exported", "entity_ranges")
    return base, [n for n in storage.list_names(spark, base) if not n.startswith("_")]


def _stamps(base, names):
    out = {}
    for n in names:
        folder = os.path.join(base, n)
        out[n] = sorted((f, os.stat(os.path.join(folder, f)).st_mtime_ns) for f in os.listdir(folder))
    return out


def test_ranges_partition_the_full_export(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    ranges = exports.export_in_ranges(spark, folder)
    assert ranges.columns == ["row_key", "record", "range_index"]
    got = [(bytes(r["row_key"]), r["record"], r["range_index"]) for r in ranges.collect()]
    assert len({k for k, _, _ in got}) == len(got)
    assert {i for _, _, i in got} <= set(range(1, 17))
    full = {(bytes(r["row_key"]), r["record"]) for r in exports.export_full_table_csv(spark, folder).collect()}
    assert {(k, rec) for k, rec, _ in got} == full

    base, names = _folders(spark)
    assert len(names) == 16 and "ALL" in names
    written = []
    for n in names:
        written.extend(r["record"] for r in read_key_value_file(spark, os.path.join(base, n)).collect())
    assert sorted(written) == sorted(rec for _, rec, _ in got)

    before = _stamps(base, names)
    source = cell_table(spark, folder, "entity")
    rerun = exports.export_range(spark, source, 3)
    assert sorted(tuple(r) for r in rerun.collect()) == sorted(x for x in got if x[2] == 3)
    after = _stamps(base, names)
    changed = {n for n in names if before[n] != after[n]}
    assert len(changed) == 1 and "ALL" not in changed
    with pytest.raises(ValueError):
        exports.export_range(spark, source, 17)


def test_folders_hold_each_row_once_after_the_table_changed(spark, data_dir):
    exports.export_in_ranges(spark, os.path.join(data_dir, "sf0.001"))
    got = exports.export_in_ranges(spark, os.path.join(data_dir, "sf0.01"))
    base, names = _folders(spark)
    assert len(names) == 16
    written = [r["record"] for n in names for r in read_key_value_file(spark, os.path.join(base, n)).collect()]
    assert sorted(written) == sorted(r["record"] for r in got.collect())


def test_range_counts_add_up_to_the_whole_count(spark, data_dir):
    from cellar.operators import audit

    folder = os.path.join(data_dir, "sf0.01")
    got = sorted(tuple(r) for r in exports.count_rows_in_ranges(spark, folder).collect())
    assert [r[0] for r in got] == list(range(1, 17))
    cells = cell_table(spark, folder, "entity")
    total = audit.count_rows(cells, "details_v2").collect()[0][0]
    assert sum(r[3] for r in got) == total
    for i, start, stop, n in got:
        assert (i == 1) == (bytes(start) == b"") and (i == 16) == (bytes(stop) == b"")
        assert n == audit.count_rows(cells, "details_v2", bytes(start), bytes(stop)).collect()[0][0]
