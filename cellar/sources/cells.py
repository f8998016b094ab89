"""Cell tables: the one data model every job reads.

A wide-column table is held in long form, one DataFrame row per stored cell
version::

    row_key BINARY, family STRING, qualifier BINARY, ts BIGINT, value BINARY

This holds any number of columns and versions under a fixed schema, and every
scan restriction (family, key range, time range, qualifier) becomes a plain
predicate that Catalyst pushes into the Parquet reader.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellar.functions.text import utf8
from cellar.sources import versioned
from cellar.sources.storage import list_names

CELL_COLUMNS = ("row_key", "family", "qualifier", "ts", "value")

CELL_SCHEMA = T.StructType(
    [
        T.StructField("row_key", T.BinaryType()),
        T.StructField("family", T.StringType()),
        T.StructField("qualifier", T.BinaryType()),
        T.StructField("ts", T.LongType()),
        T.StructField("value", T.BinaryType()),
    ]
)


class CellSchemaError(ValueError):
    """The source does not have exactly the cell schema."""


def check_cell_schema(schema: T.StructType) -> None:
    """Raise ``CellSchemaError`` unless ``schema`` is exactly the cell schema.

    Names, order and types must match; nullability is not checked, because
    Parquet files record every column as nullable.
    """
    found = [(f.name, f.dataType) for f in schema.fields]
    wanted = [(f.name, f.dataType) for f in CELL_SCHEMA.fields]
    if found != wanted:
        shown = ", ".join(f"{n} {t.simpleString()}" for n, t in found)
        raise CellSchemaError(f"not a cell table: got ({shown})")


def checked_cells(df: DataFrame) -> DataFrame:
    """Return ``df`` unchanged after checking it has the cell schema."""
    check_cell_schema(df.schema)
    return df


def read_cells(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read a stored cell table, failing on a schema mismatch before any row is read.

    Only the file footers are consulted for the check; rows are read when a
    later action runs, with whatever filters and projections it pushes down.
    A table stored in one folder per family (``family=<name>``) is read too:
    its partition column is put back in place and always read as text, so
    family folders are pruned by ``PartitionFilters``. Of a table with several versions
    the current one is read.
    """
    path = versioned.current(spark, path) or path
    df = spark.read.format(fmt).load(path)
    if sorted(df.columns) != sorted(CELL_COLUMNS):
        return checked_cells(df)
    df = df.select(*CELL_COLUMNS)
    if not any(name.startswith("family=") for name in list_names(spark, path)):
        return checked_cells(df)
    # The type of a folder name is guessed, those of the columns in the files are not.
    text = T.StructField("family", T.StringType())
    check_cell_schema(T.StructType([text if f.name == "family" else f for f in df.schema]))
    return spark.read.format(fmt).schema(CELL_SCHEMA).load(path).select(*CELL_COLUMNS)


def _field_text(c: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.StringType):
        return c
    if isinstance(dtype, T.BinaryType):
        return c
    # Numbers go through their decimal text; ANSI mode forbids BIGINT -> BINARY.
    return c.cast("string")


def to_cells(
    df: DataFrame,
    key: Column,
    family: str,
    columns: dict[str, str],
    ts: Column,
) -> DataFrame:
    """Turn a wide table into cells: one cell per non-null field.

    ``key`` is a text or binary column expression for the row key, ``columns``
    maps qualifier name to source column, and ``ts`` is a BIGINT expression for
    the version timestamp. A null field gives no cell; an empty string gives a
    cell with an empty value.
    """
    fields = {f.name: f.dataType for f in df.schema.fields}
    pairs = []
    for qualifier, source in columns.items():
        text = _field_text(F.col(source), fields[source])
        val = text if isinstance(fields[source], T.BinaryType) else utf8(text)
        pairs.append(F.struct(F.lit(qualifier.encode("utf-8")).alias("qualifier"), val.alias("value")))
    key_bytes = key if _is_binary(df, key) else utf8(key)
    exploded = df.select(
        key_bytes.alias("row_key"),
        ts.cast("bigint").alias("ts"),
        F.explode(F.array(*pairs)).alias("cell"),
    )
    return exploded.where(F.col("cell.value").isNotNull()).select(
        "row_key",
        F.lit(family).alias("family"),
        F.col("cell.qualifier").alias("qualifier"),
        "ts",
        F.col("cell.value").alias("value"),
    )


def _is_binary(df: DataFrame, c: Column) -> bool:
    return isinstance(df.select(c).schema.fields[0].dataType, T.BinaryType)


# Qualifier name -> profiles column: the entity table's layout of a profile.
PROFILE_QUALIFIERS = {
    "id": "profile_id",
    "name": "full_name",
    "email": "email",
    "email:work": "work_email",
    "segment": "segment",
    "phone": "phone",
    "note": "note",
}


def profiles_to_cells(profiles: DataFrame, family: str = "details_v2") -> DataFrame:
    """Cells of the wide profile table, keyed like the entity table.

    The row key is ``demo:<nation_code>:<profile_id>``; the version is
    ``updated_at`` in whole milliseconds since 1970-01-01 UTC, rounded down.
    ``balance`` has no column in the entity layout and is not converted.
    Exact repeated cells (from repeated profile rows) are kept once.
    """
    key = F.concat(F.lit("demo:"), F.col("nation_code").cast("string"), F.lit(":"), F.col("profile_id").cast("string"))
    micros = F.unix_micros(F.col("updated_at").cast("timestamp"))
    ts_ms = ((micros - F.pmod(micros, F.lit(1000))) / F.lit(1000)).cast("bigint")
    cells = to_cells(profiles, key, family, PROFILE_QUALIFIERS, ts_ms)
    return cells.dropDuplicates(list(CELL_COLUMNS))


def cell_columns(df: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Project to the five cell columns (plus ``extra``) in their canonical order."""
    return df.select(*CELL_COLUMNS, *extra)
