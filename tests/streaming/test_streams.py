from datetime import date
from pathlib import Path

import pytest

from loadbay import Ledger, Load, LoadSpec
from loadbay.errors import ValidationError
from loadbay.plans.ledger import Entry, current_states
from loadbay.streaming.sinks import increment_counters, append_new_rows
from loadbay.tables import maintenance, writes
from loadbay.tables.merging import upsert_latest
from tests.helpers import assert_rows, write_files


def make_stream_load(warehouse, input_dir, checkpoint):
    paths = {"path": str(input_dir), "checkpoint": str(checkpoint)}
    spec = LoadSpec(
        source={"type": "stream", "format": "csv", "schema": "id int", **paths},
        raw={"table_name": "raw.items", "mode": "append"},
        validations=[{"custom": "id > 0"}],
        processed={"table_name": "done.items", "mode": "append"},
    )
    return Load(warehouse, spec)


def delete_last_commit(checkpoint: Path, batch_id: int) -> None:
    """Delete a batch's commit files to simulate a crash between its writes and its checkpoint commit."""
    for commit_file in (checkpoint / "commits").glob(f"*{batch_id}*"):
        commit_file.unlink()


def test_stream_reads_only_new_files_and_replay_is_idempotent(warehouse, tmp_path):
    input_dir = tmp_path / "inbox"
    checkpoint = tmp_path / "checkpoint"
    for file_name, content in {"a.csv": "1\n1", "b.csv": "2"}.items():
        write_files(input_dir, {file_name: content})
        make_stream_load(warehouse, input_dir, checkpoint).run(
            ingestion_date=date(2026, 3, 1)
        )
    delete_last_commit(checkpoint, 1)
    load = make_stream_load(warehouse, input_dir, checkpoint)
    load.run(ingestion_date=date(2026, 3, 2))
    assert_rows(
        load.raw.table.read().selectExpr("id", "day(ingestion_date)"),
        [(1, 1), (1, 1), (2, 2)],
    )
    assert_rows(load.published().select("id"), zip([1, 1, 2]))


def test_new_stream_does_not_overwrite_earlier_batches(warehouse, tmp_path):
    for name in ("1", "2"):
        load = make_stream_load(
            warehouse,
            write_files(tmp_path / name, {"a.csv": name}),
            tmp_path / f"checkpoint{name}",
        )
        load.run()
    assert_rows(load.published().select("id"), zip([1, 2]))


def test_failed_batch_stops_stream_and_raises_original_error(warehouse, tmp_path):
    with pytest.raises(ValidationError, match="id > 0"):
        make_stream_load(
            warehouse,
            write_files(tmp_path / "inbox", {"a.csv": "-1"}),
            tmp_path / "checkpoint",
        ).run()
    assert not warehouse.spark.streams.active


def test_append_new_rows_deduplicates_redelivered_and_replayed_rows(warehouse, frame):
    table = warehouse.table("raw.messages", ["day"], "load_id")
    first_day = date.min
    second_day = date(1582, 10, 10)
    batches = {
        1: [(1, first_day), (1, first_day), (2, second_day)],
        2: [(1, first_day), (2, second_day), (3, first_day)],
        3: [],
    }
    for load_id in (1, 1, 2, 2, 3):
        append_new_rows(
            table, frame("id bigint, day date", *batches[load_id]), load_id, "id", "day"
        )
    assert_rows(
        table.read(), [(1, first_day, 1), (2, second_day, 1), (3, first_day, 2)]
    )


def test_late_rows_do_not_overwrite_newer_versions(warehouse, frame):
    table = warehouse.table("done.stock")
    for batch in (
        [("a", 2), ("a", 1), (None, 9)],
        [("a", 1), ("b", 1)],
        [("b", 3)],
        [("b", 3)],
    ):
        upsert_latest(
            table, frame("key string, version int", *batch), ["key"], ["version"]
        )
    assert_rows(table.read(), [("a", 2), ("b", 3)])


def test_replayed_batch_is_counted_once(warehouse, frame):
    table = warehouse.table("ops.counts")
    batches = {9: [("a", 1), ("b", 2)], 4: [("b", 10), ("c", 20)]}
    for load_id in (9, 9, 4, 4):
        increment_counters(
            table, frame("key string, n bigint", *batches[load_id]), load_id, ["key"]
        )
    assert_rows(table.read().select("key", "n"), [("a", 1), ("b", 12), ("c", 20)])


def test_checkpoint_is_stored_next_to_table_without_shared_directory(
    spark, warehouse, tmp_path, monkeypatch
):
    original_get = spark.conf.get
    monkeypatch.setattr(
        spark.conf,
        "get",
        lambda key, *args: (
            None if "checkpoint.dir" in key else original_get(key, *args)
        ),
    )
    for app_name in ("first", "second"):
        monkeypatch.setattr(
            spark.sparkContext, "getCheckpointDir", (tmp_path / app_name).as_posix
        )
        load = make_stream_load(
            warehouse, write_files(tmp_path / "inbox", {"a.csv": "1"}), checkpoint=""
        )
        load.run()
    assert_rows(load.published().select("id"), [(1,)])


def test_partition_count_stays_bounded_across_batches_and_ledger_entries(
    warehouse, frame, monkeypatch
):
    monkeypatch.setattr(maintenance, "LOADS_PER_FOLD", 2)
    table = warehouse.table("raw.messages", ["day"], "load_id")
    ledger = Ledger(warehouse)
    for load_id in [*range(9), 8, 1]:
        append_new_rows(
            table,
            frame("id bigint, day date", (load_id, date.min), (0, date.min)),
            load_id,
            "id",
            "day",
        )
    for load_id in range(7):
        ledger.record([Entry("input", str(load_id), "completed")])
    assert_rows(table.read().select("id"), zip(range(9)))
    assert len(table.partitions()) <= 4 and len(writes.list_load_ids(ledger.table)) <= 3
    assert (
        ledger.entries().count() == 7
        and current_states(ledger.entries()).first().hash == "6"
    )
