"""Point-in-time queries and rollback using the order feed, which retains every version of every order."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.jobs import retail
from loadbay.operators.history import History
from loadbay.tables import Warehouse, writes
from loadbay.tables.merging import roll_back_load

_TRACKED_COLUMNS = ["status", "amount"]


def _build_feed_history(spark: SparkSession, data_dir: str, *columns: str) -> History:
    feed_df = retail.read_input(spark, data_dir, "order_feed").select(
        "order_id", "line_id", "ingestion_date", *columns
    )
    return History(feed_df, ["order_id"], *retail.ARRIVAL_ORDER)


def read_as_of(
    spark: SparkSession, data_dir: str, load_date: date = date(2026, 3, 8)
) -> DataFrame:
    """Return the latest version of each order as of `load_date`, inclusive."""
    return _build_feed_history(
        spark, data_dir, "account_no", "status", "amount", "quantity", "currency"
    ).as_of(load_date)


def diff_between_loads(
    spark: SparkSession, data_dir: str, load_date: date = date(2026, 3, 5)
) -> DataFrame:
    """Return the orders that were added, or had a net change in status or amount, after the `load_date` load."""
    return _build_feed_history(spark, data_dir, *_TRACKED_COLUMNS).changes_since(
        load_date, _TRACKED_COLUMNS
    )


def key_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validity periods (SCD Type 2) of each order's status and amount, for point-in-time lookups."""
    return _build_feed_history(spark, data_dir, *_TRACKED_COLUMNS).periods(
        _TRACKED_COLUMNS
    )


def rollback_bad_load(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    load_date: date = date(2026, 3, 6),
) -> DataFrame:
    """Roll back the `load_date` load in the current orders table, preserving later loads. Returns the table.

    The table is first built from the feed if it doesn't exist. `reverted` flags rows restored to an earlier version.
    """
    columns = [*retail.ORDER_KEY, "line_id", "ingestion_date", *_TRACKED_COLUMNS]
    history = History(
        retail.read_order_lines(spark, data_dir).select(*columns),
        retail.ORDER_KEY,
        *retail.ARRIVAL_ORDER,
    )
    table = (warehouse or Warehouse.sandbox(spark)).table(
        "curated.current_orders", ["ingestion_date"]
    )
    writes.create(
        table,
        history.current().withColumn("reverted", F.lit(False)),
        ignore_existing=True,
    )
    roll_back_load(table, history, load_date, flag_column="reverted")
    return table.read().select(*columns, "reverted")
