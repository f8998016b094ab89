"""What every job needs: its input tables and its output locations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellar.sources import storage
from cellar.sources.tables import cell_table, labelled_cell_tables, read_table


def cells(spark: SparkSession, folder: str, table: str = "entity") -> DataFrame:
    """Schema-checked cells of ``entity``, ``activity`` or ``docs``."""
    return cell_table(spark, folder, table)


def all_cells(spark: SparkSession, folder: str) -> DataFrame:
    """The three cell tables with a ``table_name`` label."""
    return labelled_cell_tables(spark, folder)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


def output(spark: SparkSession, *parts: str) -> str:
    """A path under the shared output root."""
    return storage.join(storage.shared_root(spark), *parts)


def export_base(spark: SparkSession) -> str:
    """Base folder under which ``exported/<table>/<range>`` folders are written."""
    return storage.shared_root(spark)


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into reliable checkpoint storage and return the stored copy.

    Used where a job both writes a result and returns it, so the plan does
    not run twice.
    """
    storage.ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def input_tag(folder: str, *more: str) -> str:
    """Tag keeping per-input state (stream checkpoints, batch progress) apart."""
    return storage.fingerprint(folder.rstrip("/"), *more)
