"""Export: one text record per row that has an ``id`` attribute.

The plan has two shuffles, each doing work that cannot be done without it:

1. version resolution keyed by ``(row_key, qualifier)``, combined map-side,
   so a hot row's many versions collapse before they move and its distinct
   cells spread over tasks;
2. one aggregate per ``row_key`` gathering the row's latest cells, which are
   sorted into export order and rendered by array functions in the JVM.

Two record forms are supported, kept exactly as the classic tool wrote them:

* ``csv``: ``id#1,email#a@x,tag#red#blue`` -- attributes joined by ``,``,
  each name then its values, all joined by ``#``;
* ``json``: ``{"id","1","tag","red,blue"}`` -- quoted name, a comma, and all
  values joined by ``,`` inside one pair of quotes. It is *not* JSON.

In both, every ``"`` in names and values becomes ``\\"`` and nothing else is
escaped, so neither form can be parsed back reliably. ``valid_json_records``
gives real JSON objects instead. Attributes after ``id`` are sorted by name
(code-point order).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellar.functions.keys import as_bytes
from cellar.functions.text import escape_quotes
from cellar.functions.versions import in_time_range
from cellar.operators.attributes import ID, attribute_rows, latest_family_cells, with_attribute
from cellar.operators.scan import rows_filter, select_family

FORMATS = ("csv", "json")

# Separators of the two record forms: between attributes, and inside one
# attribute (between name and values, and between values).
ATTRIBUTE_SEPARATOR = ","
FIELD_SEPARATOR = {"csv": "#", "json": ","}


def check_format(fmt: str) -> str:
    """Accept exactly ``csv`` or ``json`` (case-sensitive, no trimming)."""
    if fmt not in FORMATS:
        raise ValueError(f"unknown export format {fmt!r}: expected one of {', '.join(FORMATS)}")
    return fmt


def _escaped_vals(a: Column) -> Column:
    return F.transform(a["vals"], lambda v: escape_quotes(v))


def render_csv(attrs: Column) -> Column:
    """``name#v1#v2`` per attribute, joined by ``,``."""
    sep = FIELD_SEPARATOR["csv"]
    parts = F.transform(
        attrs,
        lambda a: F.concat(escape_quotes(a["name"]), F.lit(sep), F.array_join(_escaped_vals(a), sep)),
    )
    return F.array_join(parts, ATTRIBUTE_SEPARATOR)


def render_json(attrs: Column) -> Column:
    """``{"name","v1,v2",...}``: the classic brace-and-quote form (not JSON)."""
    sep = FIELD_SEPARATOR["json"]
    parts = F.transform(
        attrs,
        lambda a: F.concat(
            F.lit('"'),
            escape_quotes(a["name"]),
            F.lit('"' + sep + '"'),
            F.array_join(_escaped_vals(a), sep),
            F.lit('"'),
        ),
    )
    return F.concat(F.lit("{"), F.array_join(parts, ATTRIBUTE_SEPARATOR), F.lit("}"))


def render_valid_json(attrs: Column) -> Column:
    """A JSON object mapping each attribute to its list of values (JSON escaping only)."""
    entries = F.transform(attrs, lambda a: F.struct(a["name"].alias("key"), a["vals"].alias("value")))
    return F.to_json(F.map_from_entries(entries))


RENDERERS = {"csv": render_csv, "json": render_json}


def export_records(
    cells: DataFrame,
    family: str,
    start: bytes | str | None = None,
    stop: bytes | str | None = None,
    fmt: str = "csv",
    lo: int | None = None,
    hi: int | None = None,
) -> DataFrame:
    """``(row_key, record)`` for each row in ``[start, stop)`` with an ``id`` attribute.

    ``id:0`` counts as ``id``. The format is checked before anything runs.
    """
    render = RENDERERS[check_format(fmt)]
    rows = attribute_rows(cells, family, start, stop, lo, hi).where(F.col("has_id"))
    return rows.select("row_key", render(F.col("attrs")).alias("record"))


def changed_row_records(
    cells: DataFrame,
    family: str,
    lo: int,
    hi: int,
    fmt: str = "csv",
) -> DataFrame:
    """Records of the rows with a version of ``family`` written in ``[lo, hi)``, from their full state.

    The incremental export: the window only picks the rows; each picked row is
    exported from all its visible versions, exactly as a full export would
    write it. The changed keys reach the scan as a pushed key filter when few,
    else as a semi-join on ``row_key`` (see ``operators.scan.rows_filter``).
    """
    check_format(fmt)
    changed = select_family(cells, family).where(in_time_range("ts", lo, hi)).select("row_key")
    return export_records(rows_filter(changed)(cells), family, "", "", fmt)


def valid_json_records(
    cells: DataFrame,
    family: str,
    start: bytes | str | None = None,
    stop: bytes | str | None = None,
) -> DataFrame:
    """``(row_key, record)`` with ``record`` a real JSON object of attribute -> values."""
    rows = attribute_rows(cells, family, start, stop).where(F.col("has_id"))
    return rows.select("row_key", render_valid_json(F.col("attrs")).alias("record"))


def export_folder_name(start: bytes | str | None) -> str:
    """Folder of one range export: the start row with ``:`` changed to ``_``, ``ALL`` if empty."""
    text = as_bytes(start).decode("utf-8", "replace")
    return text.replace(":", "_") if text else "ALL"


def check_path_segment(value: str, what: str) -> str:
    """A table name or start row must be one plain path segment."""
    if "/" in value or value in (".", ".."):
        raise ValueError(f"{what} {value!r} is not a plain path segment")
    return value


def export_path(base: str, table: str, start: bytes | str | None) -> str:
    """``<base>/exported/<table>/<start with : as _>`` after checking both are plain segments."""
    from cellar.sources.storage import join

    check_path_segment(table, "table")
    check_path_segment(as_bytes(start).decode("utf-8", "replace"), "start row")
    return join(base, "exported", table, export_folder_name(start))


def save_export(records: DataFrame, base: str, table: str, start: bytes | str | None) -> str:
    """Write records as a key-value file with empty keys, replacing the folder only on success."""
    from cellar.sources.sinks import write_key_value_file

    path = export_path(base, table, start)
    write_key_value_file(records, path)
    return path
