"""Jobs that load the order feed, which arrives in daily batches."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadbay.functions.columns import null_safe_isin
from loadbay.jobs import retail
from loadbay.operators.joins import lookup
from loadbay.operators.merge_reports import successive_merge_counts
from loadbay.operators.rules import find_rejected_batches
from loadbay.plans.backlog import Backlog, WriteListener
from loadbay.plans.ledger import COMPLETED, Entry, Ledger
from loadbay.plans.load import Load
from loadbay.plans.spec import LoadSpec
from loadbay.tables import Warehouse

_LINE_COLUMNS = ["line_id", "ingestion_date", "transaction_id", "amount"]
_REPAIR_STEP = {
    "expr": {
        "repaired": "transaction_id IS NULL OR (amount < 0) IS TRUE",
        "transaction_id": "coalesce(transaction_id, concat('LINE-', line_id))",
        "amount": "CASE WHEN amount >= 0 THEN amount END",
    }
}


def _daily_append_config(table_name: str) -> dict[str, Any]:
    return {
        "table_name": table_name,
        "mode": "append",
        "partition_by": ["ingestion_date"],
    }


def _build_feed_load(
    warehouse: Warehouse, data_dir: str, processed: Mapping[str, Any], **processing: Any
) -> Load:
    source = retail.input_source(data_dir, "order_feed")
    raw = _daily_append_config("landing.order_feed")
    return Load(
        warehouse,
        LoadSpec(
            source,
            raw,
            processed,
            **{"transformations": retail.ORDER_TRANSFORMATIONS, **processing},
        ),
    )


def _merge_daily(warehouse: Warehouse, data_dir: str, **processing: Any) -> DataFrame:
    orders_table = retail.get_or_create_orders_table(warehouse, data_dir)
    Backlog(
        _build_feed_load(warehouse, data_dir, retail.ORDER_MERGE_CONFIG, **processing),
        Ledger(warehouse),
    ).catch_up()
    return orders_table.read().select(*retail.ORDER_COLUMNS)


def ingest_daily_merges(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Merge each daily batch into the orders table, without data quality rules, and return the table.

    A batch is rejected only if multiple lines match the same target row.
    """
    return _merge_daily(warehouse or Warehouse.sandbox(spark), data_dir)


def ingest_gated_merge(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Merge the batches that have no null keys, duplicate keys or negative amounts, and return the orders table."""
    return _merge_daily(
        warehouse or Warehouse.sandbox(spark),
        data_dir,
        expected_schema={"order_id": "string", "amount": "string"},
        validations=retail.ORDER_RULES,
    )


def ingest_gated_append(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Append the batches that have no null keys or negative amounts to the order version history, and return it."""
    warehouse = warehouse or Warehouse.sandbox(spark)
    load = _build_feed_load(
        warehouse,
        data_dir,
        _daily_append_config("curated.order_versions"),
        expected_schema={
            "order_id": "string",
            "amount": "string",
            "quantity": "string",
        },
        transformations=[*retail.ORDER_TRANSFORMATIONS, {"cast": {"quantity": "int"}}],
        validations=[{"non_null": retail.ORDER_KEY}, {"custom": "amount >= 0"}],
    )
    Backlog(load, Ledger(warehouse)).catch_up()
    return load.published().select(
        "line_id",
        "ingestion_date",
        "transaction_id",
        "account_no",
        "status",
        "amount",
        "quantity",
        "currency",
    )


def append_order_lines(
    warehouse: Warehouse,
    data_dir: str,
    batches_per_step: int | None = None,
    on_write: WriteListener | None = None,
) -> DataFrame:
    """Append every batch that isn't completed yet, resuming any interrupted run.

    Returns the processed lines with `raw_copies`, each line's row count in the raw table, to verify that
    restarts created no duplicates.
    """
    load = _build_feed_load(
        warehouse, data_dir, _daily_append_config("curated.order_lines")
    )
    Backlog(load, Ledger(warehouse), on_write).catch_up(batches_per_step)
    return _with_raw_row_counts(load.published().select(*_LINE_COLUMNS), load)


def load_feed_incrementally(warehouse: Warehouse, data_dir: str) -> DataFrame:
    """Append new daily batches and reload completed ones that have late-arriving lines.

    Returns the lines as `append_order_lines` does, with the `run_no` of the call that last loaded their batch.
    """
    load = _build_feed_load(
        warehouse, data_dir, _daily_append_config("curated.order_lines")
    )
    ledger = Ledger(warehouse)
    Backlog(load, ledger).catch_up()
    ledger.record([Entry(load.processed.name, load.spec.digest(), COMPLETED)])
    schema = "line_id bigint, ingestion_date date, transaction_id string, amount double, load_id bigint"
    lines_df = lookup(
        load.processed.table.read_as(schema),
        ledger.runs_of_loads(load.processed.name),
        ["load_id"],
    )
    return _with_raw_row_counts(lines_df.drop("load_id"), load)


def _with_raw_row_counts(lines_df: DataFrame, load: Load) -> DataFrame:
    raw_counts_df = (
        load.raw.table.read_as("line_id bigint")
        .groupBy("line_id")
        .agg(F.count("*").alias("raw_copies"))
    )
    return lines_df.join(raw_counts_df, "line_id", "left").fillna({"raw_copies": 0})


def reprocess_rejected_batches(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Repair and reprocess the batches that violate the order rules, and return those that now pass.

    Null keys are generated from the line ID and negative amounts are set to null; `repaired` flags those lines.
    The feed serves as the raw table and is not modified. Batches that still fail are recorded in the ledger.
    """
    warehouse = warehouse or Warehouse.sandbox(spark)
    rejected_batches = find_rejected_batches(
        retail.read_order_lines(spark, data_dir), retail.ORDER_RULES, "ingestion_date"
    )
    repair_load = _build_feed_load(
        warehouse,
        data_dir,
        _daily_append_config("curated.recovered_lines"),
        transformations=[*retail.ORDER_TRANSFORMATIONS, _REPAIR_STEP],
        validations=retail.ORDER_RULES,
    )
    Backlog(repair_load, Ledger(warehouse)).publish(
        repair_load.read(), sorted(rejected_batches)
    )
    return repair_load.published().select(*_LINE_COLUMNS, "repaired")


def quarantine_bad_rows(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Apply the order rules at row level, publishing valid lines and quarantining invalid ones. Returns both."""
    load = _build_feed_load(
        warehouse or Warehouse.sandbox(spark),
        data_dir,
        {"table_name": "curated.checked_lines", "mode": "append"},
        validations=[
            {"non_null": retail.ORDER_KEY},
            {"unique": ["ingestion_date", *retail.ORDER_KEY]},
            {"custom": "amount >= 0"},
        ],
        on_violation="quarantine",
    )
    # Every run validates the whole feed, so use a fixed load ID to replace the previous run's rows.
    load.publish(load.read(), load_id=1)
    published_df = load.published().select(
        *_LINE_COLUMNS,
        F.lit("published").alias("route"),
        F.array().cast("array<string>").alias("reasons"),
    )
    quarantined_df = load.quarantine.read().select(
        *_LINE_COLUMNS, F.lit("quarantined").alias("route"), "reasons"
    )
    return published_df.unionByName(quarantined_df)


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report landed, inserted and updated row counts per `ingest_gated_merge` batch, with the resulting table size."""
    lines_df = retail.read_order_lines(spark, data_dir)
    order_book_df = retail.read_input(spark, data_dir, "order_book")
    is_published = ~null_safe_isin(
        "ingestion_date",
        find_rejected_batches(lines_df, retail.ORDER_RULES, "ingestion_date"),
    )
    merge_counts_df = successive_merge_counts(
        order_book_df, lines_df.filter(is_published), retail.ORDER_KEY, "ingestion_date"
    )
    # An unpartitioned window is safe here because there is only one row per batch.
    cumulative_inserts = F.sum("inserted_rows").over(Window.orderBy("ingestion_date"))
    return (
        lines_df.groupBy("ingestion_date")
        .agg(F.count("*").alias("landed_rows"), is_published.alias("published"))
        .join(merge_counts_df, "ingestion_date", "left")
        .fillna({"inserted_rows": 0, "updated_rows": 0})
        .withColumn(
            "table_rows",
            order_book_df.select(F.count("*")).scalar() + cumulative_inserts,
        )
    )
