"""Streaming jobs for order lines and for stock counts from a topic with at-least-once, out-of-order delivery.

Each call resumes from the job's checkpoint, processes the data that has arrived since the previous call, and
returns the current contents of the job's table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, TimestampNTZType

from loadbay.frames import cached
from loadbay.functions import casts
from loadbay.functions.columns import any_of, with_pushdown_barrier, all_not_null
from loadbay.jobs import retail
from loadbay.operators.distribution import repartition_if_small
from loadbay.operators.json_text import exact_scalar, with_json_object
from loadbay.operators.steps import apply_steps
from loadbay.plans.spec import LOAD_ID
from loadbay.streaming.batches import (
    get_default_checkpoint,
    consolidate_earlier_batches,
    process_batches,
)
from loadbay.streaming.sinks import increment_counters, append_new_rows, get_new_rows
from loadbay.tables import KeyBuckets, ParquetTable, Warehouse, writes
from loadbay.tables.merging import upsert_latest

_STOCK_COUNT_FIELDS = ["store_code", "sku", "on_hand", "counted_at"]


def _parse_count_timestamp(text: Column) -> Column:
    return casts.parse_text(text, TimestampNTZType(), casts.TIMESTAMP_PATTERN)


def parse_stock_counts(messages: DataFrame) -> DataFrame:
    """Parse each message's payload into columns and add a rejection `reason`, which is null for valid messages."""
    fields = F.col("_fields")
    parsed_df = with_json_object(
        messages,
        "_fields",
        F.col("payload"),
        ", ".join(f"{name} variant" for name in _STOCK_COUNT_FIELDS),
    )
    json_types = dict.fromkeys(_STOCK_COUNT_FIELDS, StringType()) | {
        "on_hand": LongType()
    }
    rejection_reason = (
        F.when(F.coalesce("payload", F.lit("")) == "", "no_payload")
        .when(fields.isNull(), "not_object")
        .when(
            any_of(
                fields[name].isNull() | F.is_variant_null(fields[name])
                for name in json_types
            ),
            "missing_field",
        )
        .when(~all_not_null(_STOCK_COUNT_FIELDS), "bad_type")
        .when(F.col("on_hand") < 0, "negative")
    )
    return (
        parsed_df.withColumns(
            {
                name: exact_scalar(fields[name], json_type)
                for name, json_type in json_types.items()
            }
        )
        .withColumn("counted_at", _parse_count_timestamp(F.col("counted_at")))
        .withColumn("reason", with_pushdown_barrier(rejection_reason))
        .drop("_fields")
    )


def _with_ingestion_date(messages: DataFrame) -> DataFrame:
    return messages.withColumn("ingestion_date", F.col("sent_at").cast("date"))


def _message_table(warehouse: Warehouse, name: str) -> ParquetTable:
    return warehouse.table(name, ["ingestion_date"], LOAD_ID)


def _append_new_messages(
    table: ParquetTable, messages: DataFrame, load_id: int
) -> None:
    append_new_rows(
        table, _with_ingestion_date(messages), load_id, "message_id", "ingestion_date"
    )


def land_messages(warehouse: Warehouse, messages: DataFrame) -> DataFrame:
    """Write each raw message to the landing table exactly once, partitioned by the date it was sent."""
    raw_table = _message_table(warehouse, "landing.stock_messages")
    process_batches(
        messages,
        lambda batch_df, load_id: _append_new_messages(raw_table, batch_df, load_id),
        get_default_checkpoint(raw_table),
    )
    return raw_table.read_as(
        "message_id bigint, shard int, sent_at timestamp_ntz, payload string, ingestion_date date"
    )


def upsert_stock(
    warehouse: Warehouse, messages: DataFrame, buckets: int = retail.KEY_BUCKETS
) -> DataFrame:
    """Upsert the latest stock count per store and SKU. A late-arriving count never overwrites a newer one.

    The table is created with `buckets` hash buckets on the store code, and each batch rewrites only those it affects.
    """
    stock_table = warehouse.table(
        "curated.stock", buckets=KeyBuckets(["store_code"], buckets)
    )

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        counts_df = (
            parse_stock_counts(repartition_if_small(batch_df))
            .filter("reason IS NULL")
            .select(*_STOCK_COUNT_FIELDS, "message_id")
        )
        upsert_latest(
            stock_table, counts_df, ["store_code", "sku"], ["counted_at", "message_id"]
        )

    process_batches(messages, upsert_batch, get_default_checkpoint(stock_table))
    return stock_table.read_as(
        "store_code string, sku string, on_hand bigint, counted_at timestamp_ntz, message_id bigint"
    )


def divert_bad_messages(warehouse: Warehouse, messages: DataFrame) -> DataFrame:
    """Store parsed valid messages and dead-letter invalid ones with a reason, exactly once. Return the dead letters."""
    counts_table = _message_table(warehouse, "curated.stock_counts")
    dead_letter_table = _message_table(warehouse, "ops.dead_letters")

    def route_batch(batch_df: DataFrame, load_id: int) -> None:
        parsed_df = parse_stock_counts(repartition_if_small(batch_df))
        with cached(
            parsed_df.withColumn("payload", F.expr("if(reason IS NULL, NULL, payload)"))
        ) as parsed_df:
            valid_df = parsed_df.filter("reason IS NULL")
            invalid_df = parsed_df.filter("reason IS NOT NULL")
            _append_new_messages(
                counts_table,
                valid_df.select("message_id", "sent_at", *_STOCK_COUNT_FIELDS),
                load_id,
            )
            _append_new_messages(
                dead_letter_table,
                invalid_df.select("message_id", "sent_at", "payload", "reason"),
                load_id,
            )

    process_batches(messages, route_batch, get_default_checkpoint(counts_table))
    return dead_letter_table.read_as(
        "message_id bigint, sent_at timestamp_ntz, payload string, reason string"
    )


def monitor_messages(warehouse: Warehouse, messages: DataFrame) -> DataFrame:
    """Track hourly counts of deliveries, distinct messages, and messages with no event time or over an hour late."""
    seen_table = _message_table(warehouse, "ops.seen_messages")
    metrics_table = warehouse.table("ops.message_metrics")
    counted_at = _parse_count_timestamp(F.col("payload.counted_at")).alias("counted_at")
    # Avoid date_trunc, which would convert through the session time zone.
    hour_start_expr = "timestampadd(HOUR, hour(sent_at), CAST(CAST(sent_at AS date) AS timestamp_ntz)) AS hour_start"

    def update_metrics(batch_df: DataFrame, load_id: int) -> None:
        new_messages_df = get_new_rows(
            seen_table,
            _with_ingestion_date(batch_df),
            load_id,
            "message_id",
            "ingestion_date",
        )
        parsed_df = with_json_object(
            new_messages_df, "payload", F.col("payload"), "counted_at string"
        )
        writes.append(
            seen_table,
            parsed_df.select("message_id", "sent_at", counted_at, "ingestion_date"),
            load_id,
        )
        deliveries_df = batch_df.selectExpr(hour_start_expr, "1 AS deliveries")
        first_deliveries_df = writes.read_loads(seen_table, [load_id]).selectExpr(
            hour_start_expr,
            "1 AS messages",
            "if(counted_at IS NULL, 1, 0) AS untimed",
            "if(counted_at < sent_at - INTERVAL 1 HOUR, 1, 0) AS late",
        )
        increments_df = deliveries_df.unionByName(
            first_deliveries_df, allowMissingColumns=True
        ).fillna(0)
        increment_counters(metrics_table, increments_df, load_id, ["hour_start"])
        consolidate_earlier_batches(load_id, seen_table)

    process_batches(messages, update_metrics, get_default_checkpoint(metrics_table))
    return metrics_table.read_as(
        "hour_start timestamp_ntz, deliveries bigint, messages bigint, untimed bigint, late bigint"
    )


def follow_order_lines(warehouse: Warehouse, feed: DataFrame) -> DataFrame:
    """Upsert a stream of raw order lines into the orders table. Lines with a null order id go to a quarantine table.

    `line_id` is added to the orders table to detect whether a late-arriving line is stale.
    """
    orders_table = warehouse.table(
        retail.ORDERS_TABLE, buckets=KeyBuckets(retail.ORDER_KEY, retail.KEY_BUCKETS)
    )
    quarantine_table = warehouse.table("ops.keyless_order_lines", load_column=LOAD_ID)

    def upsert_batch(batch_df: DataFrame, load_id: int) -> None:
        writes.append(
            quarantine_table, batch_df.filter(~all_not_null(["order_id"])), load_id
        )
        lines_df = apply_steps(batch_df, retail.ORDER_TRANSFORMATIONS)
        upsert_latest(
            orders_table, lines_df, retail.ORDER_KEY, retail.ARRIVAL_ORDER, evolve=True
        )
        consolidate_earlier_batches(load_id, quarantine_table)

    process_batches(feed, upsert_batch, get_default_checkpoint(orders_table))
    return orders_table.read().select(*retail.ORDER_COLUMNS)
