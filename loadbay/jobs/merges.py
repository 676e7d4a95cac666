"""Jobs that upsert the order feed into the order book or preview the result."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.folders import materialize, staged
from loadbay.jobs import retail
from loadbay.operators.merge import Upsert
from loadbay.operators.merge_reports import (
    partition_moves,
    preview_merges,
    find_duplicate_keys,
)
from loadbay.plans.landing import restore_source_rows, sanitize_partition_values
from loadbay.plans.spec import Target
from loadbay.tables import FolderTable, Warehouse
from loadbay.tables.maintenance import compact
from loadbay.tables.merging import merge, upsert_latest


def _merge_orders(
    warehouse: Warehouse, data_dir: str, batch_df: DataFrame, **overrides: Any
) -> DataFrame:
    """Upsert without bucketing: merging all batches touches the whole table, so buckets would only add a shuffle."""
    orders_table = retail.get_or_create_orders_table(warehouse, data_dir)
    Target.from_section(
        warehouse, {**retail.ORDER_MERGE_CONFIG, "key_buckets": None, **overrides}
    ).write(batch_df)
    return orders_table.read()


def merge_upsert(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Apply all batches in a single upsert of each order's latest line. Each row records its merge `action`."""
    batch_df = retail.get_latest_order_lines(spark, data_dir, keep_null_keys=True)
    return _merge_orders(
        warehouse or Warehouse.sandbox(spark),
        data_dir,
        batch_df,
        action_column="action",
    )


def merge_composite_key(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Upsert on the composite key (store, order), for stores that assign their own order IDs. Returns the table."""
    merge_keys = ["store_code", *retail.ORDER_KEY]
    batch_df = retail.get_latest_order_lines(
        spark, data_dir, merge_keys, keep_null_keys=True
    )
    return _merge_orders(
        warehouse or Warehouse.sandbox(spark), data_dir, batch_df, merge_keys=merge_keys
    )


def merge_evolving_schema(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Upsert each order's latest line, evolving the schema to add the feed's extra columns. Returns the table."""
    batch_df = retail.get_latest_order_lines(spark, data_dir)
    return _merge_orders(
        warehouse or Warehouse.sandbox(spark), data_dir, batch_df, evolve_schema=True
    )


def merge_partitioned_target(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Upsert into the date-partitioned table and return row counts per partition, including rows moved by updates."""
    table = retail.get_or_create_daily_orders_table(
        warehouse or Warehouse.sandbox(spark), data_dir
    )
    batch_df = materialize(
        retail.get_latest_order_lines(spark, data_dir).select(*retail.ORDER_COLUMNS)
    )
    moves_df = materialize(
        partition_moves(table.read(), batch_df, retail.ORDER_KEY, "ingestion_date")
    )
    merge(table, batch_df, Upsert(retail.ORDER_KEY))
    counts_after_df = (
        table.read().groupBy("ingestion_date").agg(F.count("*").alias("rows_after"))
    )
    counts_df = moves_df.unionByName(counts_after_df, allowMissingColumns=True).fillna(
        0
    )
    return (
        counts_df.groupBy("ingestion_date")
        .agg(*(F.sum(name).alias(name) for name in counts_df.columns[1:]))
        .filter((F.col("rows_before") > 0) | (F.col("rows_after") > 0))
    )


def maintain_order_folder(spark: SparkSession, data_dir: str, path: str) -> DataFrame:
    """Upsert each order's latest line into the folder table at `path`, partitioned by store, and compact it in place.

    Adds the `gift` column and converts empty store codes to null. Codes that are not valid directory names are kept in
    an extra column. Returns the rows read directly from the path, with those codes restored.
    """
    table = FolderTable(spark, path, ["store_code"])
    columns = [*retail.ORDER_COLUMNS, "gift"]
    lines_df = (
        retail.get_latest_order_lines(spark, data_dir)
        .select(*columns)
        .replace("", None, "store_code")
    )
    with staged(lines_df) as batch_df:
        merge(
            table,
            sanitize_partition_values(batch_df, table, evolve=True),
            Upsert(retail.ORDER_KEY),
            evolve=True,
        )
    if not table.exists():
        return lines_df.limit(0)
    compact(table)
    return restore_source_rows(table.read(), columns)


def concurrent_table_writers(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Upsert the daily batches from any number of writers into the orders table in one merge, and return the table.

    The feed is the union of their batches. One aggregation selects each order's latest line and one merge writes the
    result, so writers don't block each other and the table is rewritten once. The swap is atomic, so readers see
    all changes or none. Lines with a null order ID are dropped.
    """
    orders_table = retail.get_or_create_orders_table(
        warehouse or Warehouse.sandbox(spark), data_dir
    )
    upsert_latest(
        orders_table,
        retail.read_order_lines(spark, data_dir),
        retail.ORDER_KEY,
        retail.ARRIVAL_ORDER,
        evolve=True,
    )
    return orders_table.read().select(*retail.ORDER_COLUMNS)


def merge_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the merge of each daily batch into the current order book, counting inserts, updates and conflicts."""
    order_book_df = retail.read_input(spark, data_dir, "order_book")
    lines_df = retail.read_order_lines(spark, data_dir)
    return preview_merges(
        order_book_df,
        lines_df,
        retail.ORDER_KEY,
        "ingestion_date",
        compared=["status", "amount"],
    )


def list_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate order IDs within each batch, whether their lines differ, and whether they block the merge."""
    order_book_df = retail.read_input(spark, data_dir, "order_book").withColumnRenamed(
        "transaction_id", "order_id"
    )
    return find_duplicate_keys(
        order_book_df,
        retail.read_input(spark, data_dir, "order_feed"),
        ["order_id"],
        *retail.ARRIVAL_ORDER,
    )
