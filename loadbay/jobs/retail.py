"""Shared configuration and helpers for the retail jobs: input locations and order line transformations."""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from loadbay.errors import MergeConflictError, ValidationError
from loadbay.functions import casts
from loadbay.operators.history import latest_per_key
from loadbay.operators.steps import apply_steps
from loadbay.plans.load import Load
from loadbay.sources.settings import Source
from loadbay.tables import ParquetTable, Warehouse, writes

ORDERS_TABLE = "curated.orders"
ORDER_KEY = ["transaction_id"]
ARRIVAL_ORDER = ["ingestion_date", "line_id"]
ORDER_COLUMNS = [
    "transaction_id",
    "ingestion_date",
    "account_no",
    "store_code",
    "status",
    "amount",
    "quantity",
    "currency",
    "ordered_at",
    "note",
]

ORDER_TRANSFORMATIONS = [
    {"rename": {"order_id": "transaction_id"}},
    {"cast": {"amount": "double"}},
]
ORDER_RULES = [
    {"non_null": ORDER_KEY},
    {"unique": ORDER_KEY},
    {"custom": "amount >= 0"},
]

# Minimum bucket count for a merge target. A target seeded from existing data scales the count to its size.
KEY_BUCKETS = 8
ORDER_MERGE_CONFIG = {
    "table_name": ORDERS_TABLE,
    "mode": "merge",
    "merge_keys": ORDER_KEY,
    "key_buckets": KEY_BUCKETS,
}

ISO_DATE_CAST = {"type": "date", "pattern": casts.DATE_PATTERN}

# Target types for the string columns of an order line.
ORDER_LINE_TYPES = {
    "amount": "double",
    "quantity": "int",
    "ordered_at": {
        "type": "timestamp_ntz",
        "pattern": casts.allow_padding(casts.DATE_OR_TIMESTAMP_PATTERN),
    },
    "gift": "boolean",
}

logger = logging.getLogger(__name__)


def input_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def input_source(data_dir: str, name: str) -> Source:
    """Build the `source` config for an input table."""
    return {"type": "file", "format": "parquet", "path": input_path(data_dir, name)}


def folder_source(
    source_dir: str, file_format: str, schema: str, **options: Any
) -> Source:
    """Build a `source` config that reads `source_dir` recursively and adds each row's relative file `path`."""
    return {
        "type": "file",
        "format": file_format,
        "path": source_dir,
        "path_column": "path",
        "schema": schema,
        "options": {"recursiveFileLookup": True, **options},
    }


@contextmanager
def refusal_logged(load: Load) -> Iterator[None]:
    """Log and suppress validation errors and merge conflicts, for jobs whose consumers can use the existing table."""
    try:
        yield
    except (ValidationError, MergeConflictError) as exc:
        logger.error(
            "%s is unchanged, and the batch stays in %s: %s",
            load.processed.name,
            load.raw.name,
            exc,
        )


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(input_path(data_dir, name))


def read_inbox_files(spark: SparkSession, data_dir: str, feed_name: str) -> DataFrame:
    """Return the `path` and `content` of each file delivered by the given feed."""
    files_df = read_input(spark, data_dir, "drop_files")
    return files_df.filter(files_df["feed"] == feed_name).select("path", "content")


def read_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the order feed, renaming and casting columns to match the orders table."""
    return apply_steps(read_input(spark, data_dir, "order_feed"), ORDER_TRANSFORMATIONS)


def get_latest_order_lines(
    spark: SparkSession,
    data_dir: str,
    keys: Sequence[str] = ORDER_KEY,
    *,
    keep_null_keys: bool = False,
) -> DataFrame:
    """Return the latest order line for each key, by arrival order."""
    return latest_per_key(
        read_order_lines(spark, data_dir),
        keys,
        ARRIVAL_ORDER,
        keep_null_keys=keep_null_keys,
    )


def get_or_create_orders_table(warehouse: Warehouse, data_dir: str) -> ParquetTable:
    """Return the orders table, seeding it from the order book without copying data if it doesn't exist.

    An existing table keeps its layout, so merges rewrite only the affected partitions.
    """
    table = warehouse.table(ORDERS_TABLE)
    table.adopt(input_path(data_dir, "order_book"))
    return table


def get_or_create_daily_orders_table(
    warehouse: Warehouse, data_dir: str
) -> ParquetTable:
    """Like `get_or_create_orders_table`, but for the copy partitioned by each row's latest ingestion date."""
    table = warehouse.table("curated.orders_by_day", ["ingestion_date"])
    writes.create(
        table, read_input(warehouse.spark, data_dir, "order_book"), ignore_existing=True
    )
    return table
