"""Table storage jobs: write modes, partitioning, schema evolution and compaction."""

from __future__ import annotations

import logging
from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.errors import SchemaDriftError, TableExistsError
from loadbay.folders import materialize, path_exists
from loadbay.frames import create_small_dataframe
from loadbay.functions.columns import null_safe_isin
from loadbay.jobs import retail
from loadbay.operators.distribution import distribute_by
from loadbay.operators.schemas import union_evolving
from loadbay.plans.landing import restore_source_rows, land, sanitize_partition_values
from loadbay.plans.spec import Target
from loadbay.tables import ParquetTable, Warehouse, writes
from loadbay.tables.maintenance import (
    compact,
    get_partition_file_stats,
    consolidate_loads,
)

NUM_ACCOUNT_PARTITIONS = 16

logger = logging.getLogger(__name__)


def land_shipments(
    warehouse: Warehouse, shipments_df: DataFrame, load_id: int, ingestion_date: date
) -> DataFrame:
    """Append one load of shipments to the raw table and return its contents. A retry overwrites only its own load."""
    target_config = {
        "table_name": "landing.shipment_loads",
        "mode": "append",
        "partition_by": ["ingestion_date"],
    }
    raw_target = Target.from_section(warehouse, target_config)
    land(shipments_df, raw_target, load_id, ingestion_date)
    return raw_target.table.read().select(
        *shipments_df.columns, "load_id", "ingestion_date"
    )


def write_overwrite(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Overwrite the whole partitioned orders table, including old dates, with the feed and return its contents."""
    table = retail.get_or_create_daily_orders_table(
        warehouse or Warehouse.sandbox(spark), data_dir
    )
    writes.overwrite(
        table, retail.read_order_lines(spark, data_dir).select(*retail.ORDER_COLUMNS)
    )
    return table.read().select(*retail.ORDER_COLUMNS)


def write_partitioned(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write the feed partitioned by date and store, then read it back. Empty store codes become null."""
    table = (warehouse or Warehouse.sandbox(spark)).table(
        "landing.feed_by_store", ["ingestion_date", "store_code"]
    )
    feed_df = retail.read_input(spark, data_dir, "order_feed").withColumn(
        "store_code", F.expr("nullif(store_code, '')")
    )
    writes.overwrite(table, sanitize_partition_values(feed_df, table))
    return restore_source_rows(
        table.read(),
        ["line_id", "ingestion_date", "store_code", "order_id", "amount", "note"],
    )


def write_if_absent(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Try to write each daily batch in each create-only mode, and report the outcomes."""
    warehouse = warehouse or Warehouse.sandbox(spark)
    feed_df = retail.read_input(spark, data_dir, "order_feed")
    batch_sizes = sorted(feed_df.groupBy("ingestion_date").count().collect())
    report_rows = []
    for mode in ("ignore", "errorifexists"):
        target = Target.from_section(
            warehouse, {"table_name": f"landing.first_batch_{mode}", "mode": mode}
        )
        for day, batch_size in batch_sizes:
            try:
                outcome = (
                    "created"
                    if target.write(
                        feed_df.filter(null_safe_isin("ingestion_date", [day]))
                    )
                    else "skipped"
                )
            except TableExistsError:
                outcome = "refused"
            report_rows.append(
                (mode, day, outcome, batch_size, target.table.read().count())
            )
    schema = "write_mode string, ingestion_date date, outcome string, batch_rows bigint, table_rows bigint"
    return create_small_dataframe(spark, report_rows, schema)


def try_write_order_batches(
    warehouse: Warehouse, write_requests: Iterable[tuple[str, DataFrame]]
) -> DataFrame:
    """Try each (mode, batch) write on the orders table in order, and report whether it passed schema enforcement.

    Each rejection is logged with the offending column. `null_notes` reveals batches written without notes.
    """
    report_rows = []
    for attempt, (mode, batch_df) in enumerate(write_requests, start=1):
        target = Target.from_section(
            warehouse, {"table_name": retail.ORDERS_TABLE, "mode": mode}
        )
        try:
            accepted = target.write(batch_df, load_id=attempt)
        except SchemaDriftError as exc:
            logger.warning(
                "write %d to %s is refused: %s", attempt, target.table.name, exc
            )
            accepted = False
        counts = (
            target.table.read()
            .select(F.count("*"), F.count_if(F.col("note").isNull()))
            .first()
        )
        report_rows.append((attempt, accepted, *counts))
    return create_small_dataframe(
        warehouse.spark,
        report_rows,
        "attempt int, accepted boolean, table_rows bigint, null_notes bigint",
    )


def compact_order_lines(table: ParquetTable) -> DataFrame:
    """Compact a date-partitioned order lines table, and report file counts and reconciliation totals per date."""
    before_df = materialize(
        get_partition_file_stats(table).select(
            "ingestion_date", F.col("files").alias("files_before")
        )
    )
    compact(table)
    after_df = get_partition_file_stats(table).select(
        "ingestion_date", F.col("files").alias("files_after")
    )
    totals_df = (
        table.read()
        .groupBy("ingestion_date")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("line_id").alias("distinct_lines"),
            F.coalesce(F.sum(F.length("note")), F.lit(0)).alias("note_chars"),
        )
    )
    return totals_df.join(before_df, "ingestion_date").join(after_df, "ingestion_date")


def compact_message_loads(table: ParquetTable) -> DataFrame:
    """Compact the small streaming loads in a message table, and report folder and row counts per day.

    The latest load is excluded because the stream may still replay it.
    """

    def get_daily_counts(folder_count_alias: str) -> DataFrame:
        count_exprs = F.count("*").alias("row_count"), F.count_distinct(
            table.load_column
        ).alias(folder_count_alias)
        return table.read().groupBy("ingestion_date").agg(*count_exprs)

    before_df = materialize(get_daily_counts("folders_before").drop("row_count"))
    consolidate_loads(table, writes.list_load_ids(table)[:-1])
    return before_df.join(get_daily_counts("folders_after"), "ingestion_date")


def repartition_by(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the feed by account into a fixed number of logical partitions, and count rows per account and partition."""
    feed_df = retail.read_input(spark, data_dir, "order_feed")
    # Use enough tasks that even a partition holding half of all rows doesn't become a straggler.
    tasks_per_partition = max(1, spark.sparkContext.defaultParallelism // 2)
    # Salt only accounts larger than an average partition. There are fewer of them than partitions, so collect is safe.
    hot_accounts = (
        feed_df.groupBy("account_no")
        .count()
        .filter(F.col("count") * NUM_ACCOUNT_PARTITIONS > feed_df.count())
        .collect()
    )
    salted_df = feed_df.withColumn(
        "lot",
        F.when(
            null_safe_isin("account_no", (row.account_no for row in hot_accounts)),
            F.col("line_id"),
        ),
    )
    partitioned_df = distribute_by(
        salted_df,
        ["account_no"],
        NUM_ACCOUNT_PARTITIONS,
        tasks_per_share=tasks_per_partition,
        spread_by=["lot"],
    )
    return partitioned_df.groupBy("account_no", "share_no").agg(
        F.count("*").alias("row_count")
    )


def evolve_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the order book, if it exists, with the feed's lines (excluding `note`), merging their schemas."""
    has_order_book = path_exists(spark, retail.input_path(data_dir, "order_book"))
    order_book_df = (
        retail.read_input(spark, data_dir, "order_book") if has_order_book else None
    )
    return union_evolving(
        order_book_df, retail.read_order_lines(spark, data_dir).drop("note")
    )
