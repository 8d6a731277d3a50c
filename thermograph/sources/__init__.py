"""Reading the source tables, loading CSV files and writing tables, views and stage snapshots."""
from thermograph.sources.tables import RawTables, read_table
from thermograph.sources.warehouse import Warehouse, snapshot_stages, write_records_text

__all__ = [
    "RawTables",
    "Warehouse",
    "read_table",
    "snapshot_stages",
    "write_records_text",
]
