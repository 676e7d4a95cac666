"""Test streaming jobs against plain Python references, using shuffled batches and a restart after each batch."""

import json
from collections import defaultdict
from contextlib import suppress
from datetime import timedelta

from loadbay.jobs import merges_sql, retail, streams
from tests.brute_force import to_timestamp
from tests.helpers import assert_rows

NUM_DELIVERIES = 2


def run_all_deliveries(job, warehouse, data, table, folder):
    schema = retail.read_input(warehouse.spark, data.folder, table).schema
    for batch_id in range(NUM_DELIVERIES):
        batch = data.database.sql(
            f"FROM {table} QUALIFY hash(row_number() OVER ()) % {NUM_DELIVERIES} = {batch_id}"
        )
        batch.write_parquet(str(folder / f"{batch_id}.parquet"))
        result = job(
            warehouse, warehouse.spark.readStream.schema(schema).parquet(str(folder))
        )
    return result


def get_distinct_messages(data):
    return data.rows("SELECT DISTINCT message_id, sent_at, payload FROM stock_messages")


def parse_json_object(payload):
    with suppress(ValueError):
        if isinstance(document := json.loads(payload or ""), dict):
            return document
    return None


def parse_count_timestamp(payload):
    text = (parse_json_object(payload) or {}).get("counted_at")
    return to_timestamp(text, "%Y-%m-%d %H:%M:%S") if isinstance(text, str) else None


def reason(payload):
    if (record := parse_json_object(payload)) is None:
        return "not_object" if payload else "no_payload"
    store_code, sku, on_hand, counted_at = map(
        record.get, ["store_code", "sku", "on_hand", "counted_at"]
    )
    if None in (store_code, sku, on_hand, counted_at):
        return "missing_field"
    has_valid_types = (type(store_code), type(sku), type(on_hand)) == (str, str, int)
    if (
        not has_valid_types
        or on_hand not in range(-(2**63), 2**63)
        or not parse_count_timestamp(payload)
    ):
        return "bad_type"
    return "negative" if on_hand < 0 else None


def test_messages_are_ingested_exactly_once(warehouse, data, tmp_path):
    landed_df = run_all_deliveries(
        streams.land_messages, warehouse, data, "stock_messages", tmp_path
    )
    distinct_messages = set(
        data.rows("SELECT message_id, shard, sent_at, payload FROM stock_messages")
    )
    assert_rows(
        landed_df, [(*message, message[2].date()) for message in distinct_messages]
    )


def test_stock_upsert_keeps_latest_count(warehouse, data, tmp_path):
    counts = defaultdict(list)
    for message_id, _, payload in get_distinct_messages(data):
        if reason(payload) is None:
            record = json.loads(payload)
            counts[record["store_code"], record["sku"]].append(
                (parse_count_timestamp(payload), message_id, record["on_hand"])
            )
    stock_df = run_all_deliveries(
        streams.upsert_stock, warehouse, data, "stock_messages", tmp_path
    )
    assert_rows(
        stock_df.select("store_code", "sku", "counted_at", "message_id", "on_hand"),
        [(*key, *max(versions)) for key, versions in counts.items()],
    )


def test_messages_are_routed_to_curated_or_dead_letter_table(warehouse, data, tmp_path):
    validated = [
        (*message, reason(message[2])) for message in get_distinct_messages(data)
    ]
    dead_letters_df = run_all_deliveries(
        streams.divert_bad_messages, warehouse, data, "stock_messages", tmp_path
    )
    assert_rows(dead_letters_df, [message for message in validated if message[3]])
    valid_df = warehouse.table("curated.stock_counts").read_as("message_id bigint")
    assert_rows(valid_df, [message[:1] for message in validated if not message[3]])


def test_hourly_metrics_count_redeliveries_only_as_deliveries(
    warehouse, data, tmp_path
):
    deliveries_by_hour = defaultdict(list)
    for message_id, sent_at, payload in data.rows(
        "SELECT message_id, sent_at, payload FROM stock_messages"
    ):
        deliveries_by_hour[sent_at.replace(minute=0, second=0, microsecond=0)].append(
            (message_id, sent_at, parse_count_timestamp(payload))
        )
    expected = []
    for hour, deliveries in deliveries_by_hour.items():
        delays = [
            counted_at and sent_at - counted_at
            for _, sent_at, counted_at in set(deliveries)
        ]
        late = [delay for delay in delays if delay and delay > timedelta(hours=1)]
        expected.append(
            (hour, len(deliveries), len(delays), delays.count(None), len(late))
        )
    assert_rows(
        run_all_deliveries(
            streams.monitor_messages, warehouse, data, "stock_messages", tmp_path
        ),
        expected,
    )


def test_order_lines_are_merged_regardless_of_arrival_order(warehouse, data, tmp_path):
    retail.get_or_create_orders_table(warehouse, data.folder)
    orders_df = run_all_deliveries(
        streams.follow_order_lines, warehouse, data, "order_feed", tmp_path
    )
    data.assert_matches(orders_df, merges_sql.ORDERS_WITH_LATEST_LINES)
    null_key_df = warehouse.table("ops.keyless_order_lines").read_as("line_id bigint")
    data.assert_matches(
        null_key_df, "SELECT line_id FROM order_feed WHERE order_id IS NULL"
    )
