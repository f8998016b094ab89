"""Sources and sinks: cell tables, wide-table adapters, storage and exports."""

from cellar.sources.cells import (
    CELL_COLUMNS,
    CELL_SCHEMA,
    CellSchemaError,
    check_cell_schema,
    checked_cells,
    profiles_to_cells,
    read_cells,
    to_cells,
)
from cellar.sources.sinks import read_key_value_file, write_findings, write_key_value_file, write_table
from cellar.sources.tables import CELL_TABLES, cell_table, labelled_cell_tables, read_table, table_path

__all__ = [
    "CELL_COLUMNS",
    "CELL_SCHEMA",
    "CELL_TABLES",
    "CellSchemaError",
    "cell_table",
    "check_cell_schema",
    "checked_cells",
    "labelled_cell_tables",
    "profiles_to_cells",
    "read_cells",
    "read_key_value_file",
    "read_table",
    "table_path",
    "to_cells",
    "write_findings",
    "write_key_value_file",
    "write_table",
]
