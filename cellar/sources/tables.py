"""Named tables of a data folder.

A data folder holds one Parquet table per name: the cell tables
``entity_cells``, ``activity_cells`` and ``document_cells``, the wide
``profiles`` table, the ``put_log`` of cell writes and the ``task_requests``
log of job invocations. The folder is always passed in by the caller.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellar.sources.cells import read_cells
from cellar.sources.storage import join

# Logical table name used on command lines -> stored cell table.
CELL_TABLES = {"entity": "entity_cells", "activity": "activity_cells", "docs": "document_cells"}


def table_path(folder: str, name: str) -> str:
    return join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def cell_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Cells of a logical table (``entity``, ``activity`` or ``docs``), schema-checked."""
    return read_cells(spark, table_path(folder, CELL_TABLES[table]))


def labelled_cell_tables(spark: SparkSession, folder: str) -> DataFrame:
    """All three cell tables in one DataFrame with a ``table_name`` label."""
    from pyspark.sql import functions as F

    parts = [cell_table(spark, folder, t).withColumn("table_name", F.lit(t)) for t in CELL_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
