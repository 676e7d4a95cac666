import itertools

import pytest

from loadbay import folders
from loadbay.errors import MergeConflictError, WriteError
from loadbay.operators.merge import Upsert
from loadbay.tables import FolderTable, writes
from loadbay.tables.maintenance import (
    compact,
    get_partition_file_stats,
    list_unused_files,
)
from loadbay.tables.merging import merge
from tests.helpers import assert_rows

SCHEMA = "k int, store string"
BY_KEY = Upsert(["k"])
STORED_ROWS = [(1, "007"), (2, "7"), (3, "7"), (None, None)]


class SimulatedCrash(BaseException):
    pass


@pytest.fixture
def path(frame, tmp_path):
    writer = frame(SCHEMA, *STORED_ROWS).write.option("maxRecordsPerFile", 1)
    writer.partitionBy("store").parquet(str(tmp_path / "their items"))
    return tmp_path / "their items"


@pytest.fixture
def table(spark, path):
    return FolderTable(spark, str(path), ["store"])


def list_parquet_file_names(directory):
    return {file.name for file in directory.rglob("*.parquet")}


def test_merge_moves_row_between_partitions_and_retains_replaced_files(
    spark, frame, path, table
):
    untouched_files = list_parquet_file_names(path / "store=7")
    replaced_files = list_parquet_file_names(path / "store=007")
    merge(table, frame(SCHEMA, (1, "a/b"), (4, "")), BY_KEY)
    assert_rows(
        spark.read.schema(SCHEMA).parquet(str(path)),
        [(1, "a/b"), (4, None), *STORED_ROWS[1:]],
    )
    assert (
        list_parquet_file_names(path / "store=7") == untouched_files
        and not (path / "store=007").exists()
    )
    assert {
        row.path.rpartition("/")[2] for row in list_unused_files(table).collect()
    } >= replaced_files

    assert compact(table) == [("7",)]
    assert_rows(
        get_partition_file_stats(table).select("store", "files"),
        [("7", 1), ("a/b", 1), (None, 1)],
    )
    assert_rows(table.read(), [(1, "a/b"), (4, None), *STORED_ROWS[1:]])


@pytest.mark.parametrize("batch", [[(1, "007", "yes")], []])
def test_schema_evolution_adds_column_to_every_file(spark, frame, path, table, batch):
    merge(table, frame(f"{SCHEMA}, gift string", *batch), BY_KEY, evolve=True)
    assert all(
        spark.read.parquet(str(file)).columns == ["k", "gift"]
        for file in path.rglob("*.parquet")
    )
    assert_rows(
        table.read().select("k", "store", "gift"),
        batch + [(*row, None) for row in STORED_ROWS[len(batch) :]],
    )


def inject_crash_on_move(monkeypatch, crash_on_call):
    call_counter = itertools.count(1)
    original_move = folders.move

    def move_or_crash(*args):
        if next(call_counter) == crash_on_call:
            raise SimulatedCrash
        original_move(*args)

    monkeypatch.setattr(folders, "move", move_or_crash)


@pytest.mark.parametrize("number", range(1, 6))
def test_crash_at_any_step_does_not_lose_or_duplicate_rows(
    spark, frame, path, table, monkeypatch, number
):
    inject_crash_on_move(monkeypatch, number)
    with pytest.raises(SimulatedCrash):
        merge(table, frame(SCHEMA, (1, "7")), BY_KEY)
    with FolderTable(spark, str(path), ["store"]).writing():
        assert_rows(
            spark.read.schema(SCHEMA).parquet(str(path)),
            STORED_ROWS if number == 1 else [(1, "7"), *STORED_ROWS[1:]],
        )


def test_unpartitioned_table_is_created_and_recovers_from_crash(
    spark, frame, tmp_path, monkeypatch
):
    table = FolderTable(spark, str(tmp_path / "items"))
    merge(table, frame(SCHEMA, *STORED_ROWS), BY_KEY)
    inject_crash_on_move(monkeypatch, 3)
    with pytest.raises(SimulatedCrash):
        merge(table, frame(SCHEMA, (1, "x")), BY_KEY)
    merge(table, frame(SCHEMA, (2, "y")), BY_KEY)
    assert_rows(spark.read.parquet(table.path), [(1, "x"), (2, "y"), *STORED_ROWS[2:]])


def test_rejected_writes_leave_files_unchanged(spark, frame, path, table):
    files_before = sorted(path.rglob("*"))
    batch_df = frame(SCHEMA, (1, "x"))
    with pytest.raises(MergeConflictError):
        merge(table, batch_df.union(batch_df), BY_KEY)
    with pytest.raises(WriteError, match="receipt"):
        merge(table, batch_df, BY_KEY, receipt="1@spec")
    with pytest.raises(WriteError, match="loads"):
        writes.append(table, batch_df)
    for partition_columns in ([], ["k"], ["store", "k"]):
        with pytest.raises(WriteError, match="isn't partitioned"):
            merge(FolderTable(spark, str(path), partition_columns), batch_df, BY_KEY)
    assert sorted(path.rglob("*")) == files_before
