"""Write, merge and compact catalog tables and path-based tables."""

from loadbay.tables.connector_table import ConnectorTable
from loadbay.tables.folder_table import FolderTable
from loadbay.tables.parquet_table import KeyBuckets, ParquetTable
from loadbay.tables.table import Table
from loadbay.tables.warehouse import Warehouse

__all__ = [
    "ConnectorTable",
    "FolderTable",
    "KeyBuckets",
    "ParquetTable",
    "Table",
    "Warehouse",
]
