"""Data profiling jobs that help choose the schema, keys and validation rules for a new load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.functions import casts
from loadbay.jobs import retail
from loadbay.operators.json_text import json_fields
from loadbay.operators.profiles import (
    profile_cast_failures,
    infer_text_types,
    profile_columns,
    profile_layouts,
)
from loadbay.operators.quantiles import estimate_percentiles
from loadbay.sources.csv_files import csv_values


def cast_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values that would silently cast to null, per day and column, and report the most frequent one.

    Only space padding is allowed; a value padded with tabs or line breaks counts as a cast failure.
    """
    token_pattern = casts.allow_padding("[!-~]++", " ")
    cast_specs = {
        name: {"type": target_type, "pattern": token_pattern}
        for name, target_type in retail.ORDER_LINE_TYPES.items()
    }
    cast_specs["ordered_at"] = {
        "type": "timestamp_ntz",
        "pattern": casts.allow_padding(casts.DATE_OR_TIMESTAMP_PATTERN, " "),
    }
    return profile_cast_failures(
        retail.read_input(spark, data_dir, "order_feed"), cast_specs, ["ingestion_date"]
    )


def profile_columns_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily null and approximate distinct counts for the feed's string columns. Totals have a null date."""
    feed_df = retail.read_input(spark, data_dir, "order_feed")
    return profile_columns(
        feed_df,
        [name for name, type_name in feed_df.dtypes if type_name == "string"],
        "ingestion_date",
    )


def profile_partition_layouts(
    spark: SparkSession, data_dir: str, small_partition_rows: int = 1000
) -> DataFrame:
    """Report the partition count and skew for each candidate `partition_by` layout of the feed."""
    layouts = [
        ["ingestion_date"],
        ["store_code"],
        ["currency"],
        ["ingestion_date", "store_code"],
        ["account_no"],
    ]
    return profile_layouts(
        retail.read_input(spark, data_dir, "order_feed"), layouts, small_partition_rows
    )


def profile_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate percentiles of the feed's amounts per currency."""
    amounts_df = retail.read_order_lines(spark, data_dir).filter(
        casts.is_finite(F.col("amount"))
    )
    return estimate_percentiles(amounts_df, "currency", "amount", [1, 25, 50, 75, 99])


def infer_csv_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each order file from all of its values."""
    values_df = csv_values(retail.read_inbox_files(spark, data_dir, "orders"))
    return infer_text_types(values_df, "value", ["path", "column_name"])


def infer_json_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields and JSON types in the stock messages, and when each was first and last seen."""
    messages_df = retail.read_input(spark, data_dir, "stock_messages").select(
        "message_id", "sent_at", "payload"
    )
    return (
        json_fields(messages_df.distinct(), "payload")
        .groupBy("field_name", "json_type")
        .agg(
            F.count("*").alias("messages"),
            F.min("sent_at").alias("first_sent_at"),
            F.max("sent_at").alias("last_sent_at"),
        )
    )
