"""Plain-Python statements of what the text-producing jobs return.

They walk every cell in memory, so they only suit the small test tables;
each mirrors a job's definition directly, with no shared code.
"""

from __future__ import annotations

from collections import defaultdict

import pyarrow.parquet as pq

MAX_TS = 2**63 - 1


def load_cells(path: str) -> list[tuple]:
    t = pq.read_table(path).to_pydict()
    return list(zip(t["row_key"], t["family"], t["qualifier"], t["ts"], t["value"]))


def text(b: bytes) -> str:
    return bytes(b).decode("utf-8", "replace")


def in_range(key: bytes, start: bytes, stop: bytes) -> bool:
    if start and start == stop:
        return key == start
    return (not start or key >= start) and (not stop or key < stop)


def latest(cells, family, start=b"", stop=b"", lo=0, hi=MAX_TS):
    best: dict = {}
    for k, f, q, ts, v in cells:
        if f != family or not (lo <= ts < hi) or not in_range(k, start, stop):
            continue
        cur = best.get((k, q))
        if cur is None or (ts, v) > cur:
            best[(k, q)] = (ts, v)
    rows = defaultdict(dict)
    for (k, q), (ts, v) in best.items():
        rows[k][q] = (ts, v)
    return rows


def attribute(q: bytes) -> str:
    return text(q).split(":", 1)[0]


def attrs_of(cells_of_row: dict) -> dict[str, list[str]]:
    out: dict[str, list[str]] = {}
    for q in sorted(cells_of_row):
        out.setdefault(attribute(q), []).append(text(cells_of_row[q][1]))
    return out


def esc(s: str) -> str:
    return s.replace('"', '\\"')


def export(cells, family, start=b"", stop=b"", fmt="csv", lo=0, hi=MAX_TS) -> dict[bytes, str]:
    out = {}
    for k, row in latest(cells, family, start, stop, lo, hi).items():
        attrs = attrs_of(row)
        if "id" not in attrs:
            continue
        names = ["id"] + sorted(a for a in attrs if a != "id")
        if fmt == "csv":
            out[k] = ",".join(esc(a) + "#" + "#".join(esc(v) for v in attrs[a]) for a in names)
        else:
            out[k] = "{" + ",".join('"' + esc(a) + '","' + ",".join(esc(v) for v in attrs[a]) + '"' for a in names) + "}"
    return out


def valid_json(cells, family, start=b"", stop=b"") -> dict[bytes, dict]:
    out = {}
    for k, row in latest(cells, family, start, stop).items():
        attrs = attrs_of(row)
        if "id" in attrs:
            out[k] = attrs
    return out


def locate(cells, family, search: bytes, constant: bytes) -> dict[str, str | None]:
    rows = latest(cells, family)
    out = {}
    for k, row in rows.items():
        if b"name" in row and search not in row:
            out[text(k)] = text(row[b"name"][1]) if constant == b"name" else None
    return out


def find_missing(cells, family, search: bytes, constant: bytes, prefix: bytes) -> dict[str, str | None]:
    rows = latest(cells, family)
    out = {}
    for k, row in rows.items():
        if bytes(k).startswith(prefix) and search not in row:
            out[text(k)] = text(row[constant][1]) if constant in row else None
    return out
