"""Jobs that parse irregular inbox file formats into typed DataFrames without loading a target table.

Unreadable files are logged and recorded by path in the `ops.read_errors` warehouse table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.folders import materialize
from loadbay.jobs import retail
from loadbay.plans.spec import LOAD_ID
from loadbay.sources import read_source
from loadbay.sources.registry import parse_files
from loadbay.sources.rejects import ERROR, RECORD, quarantine_read_errors
from loadbay.stamps import next_timestamp
from loadbay.tables import Warehouse

READ_ERRORS_TABLE = "ops.read_errors"
RESELLER_COLUMNS = ["order_id", "account_no", "amount", "currency", "note"]


def _record_read_errors(materialized_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    return quarantine_read_errors(
        materialized_df,
        warehouse.table(READ_ERRORS_TABLE, load_column=LOAD_ID),
        next_timestamp(),
    )


def _materialize_and_record_errors(df: DataFrame, warehouse: Warehouse) -> DataFrame:
    return _record_read_errors(materialize(df), warehouse)


def read_reseller_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Read reseller CSV files, which vary in column order and header spelling and can contain multiline notes."""
    schema = ", ".join(f"{name} string" for name in RESELLER_COLUMNS)
    return read_source(
        spark, retail.folder_source(folder, "csv_by_header", schema, multiLine=True)
    )


def read_refunds(warehouse: Warehouse, folder: str) -> DataFrame:
    """Read gzipped, headerless, European-format refunds. Malformed rows keep only their raw text, in `bad_line`."""
    source = retail.folder_source(
        folder,
        "delimited",
        "refund_id string, order_id string, refunded_on date, amount decimal(12,2), reason string",
        compression="gzip",
        encoding="ISO-8859-1",
        sep=";",
        nullValue="NULL",
        dateFormat="dd.MM.yyyy",
        decimal=",",
    )
    is_file_level = F.col(RECORD).isNull()
    df = read_source(warehouse.spark, source).withColumn(
        ERROR, F.when(is_file_level, F.col(ERROR))
    )
    return _materialize_and_record_errors(
        df.withColumnRenamed(RECORD, "bad_line"), warehouse
    )


def read_till_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read the detail records from fixed-width point-of-sale files."""
    source = retail.folder_source(
        folder,
        "fixed_width",
        "store_code string, order_id string, label string, cents bigint",
        record_prefix="D",
        positions={
            "store_code": [2, 4],
            "order_id": [5, 16],
            "label": [17, 36],
            "cents": [37, 45],
        },
    )
    return read_source(spark, source)


def read_price_lists(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Read Parquet price lists of all schema versions into one DataFrame. A file with any corruption yields no rows.

    Declaring the widest schema makes the reader fill missing columns and widen narrower types per file.
    Schema merging would read every footer first and then fail on the conflicting types.
    """
    schema = "sku string, price_cents bigint, list_name string, currency string, valid_from date"
    df = read_source(spark, retail.folder_source(folder, "checked_parquet", schema))
    return _record_read_errors(df, warehouse or Warehouse.sandbox(spark))


def scan_excel_sheet(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Read the adjustments sheet of each budget workbook in the inbox, skipping its title rows."""
    source = {
        "format": "excel",
        "options": {"sheet_name": "adjustments", "skiprows": 2, "usecols": "B:D"},
        "schema": "store_code string, reason string, adjustment double",
        "path_column": "path",
        "row_column": "sheet_row",
    }
    df = parse_files(retail.read_inbox_files(spark, data_dir, "budgets"), source)
    return _materialize_and_record_errors(df, warehouse or Warehouse.sandbox(spark))
