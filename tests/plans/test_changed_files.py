from contextlib import ExitStack
from dataclasses import replace
from datetime import datetime
from hashlib import sha256

import pytest

from loadbay import Ledger, Load, LoadSpec, load_changed_files
from loadbay.errors import ValidationError
from loadbay.plans import changed_files
from loadbay.sources.files import many_files_per_task
from tests.helpers import assert_rows, write_files

FILES_SCHEMA = "path string, content binary"
SPEC = LoadSpec(
    source={
        "type": "file",
        "format": "csv_by_header",
        "schema": "id int",
        "path_column": "path",
    },
    raw={"table_name": "raw.items", "mode": "append"},
    processed={"table_name": "done.items", "mode": "append"},
)


def test_loads_only_new_changed_and_unfinished_files(warehouse, frame):
    content = b"id\n1"
    digest = sha256(b"id\n1").hexdigest()
    future_time = datetime(2999, 1, 1)
    entries_df = frame(
        "entry_id bigint, path string, hash string, status string, recorded_at timestamp_ntz, error string",
        (1, "done", digest, "processing", future_time, None),
        (2, "done", digest, "completed", future_time, None),
        (3, "changed", "another hash", "completed", future_time, None),
        (4, "stopped", digest, "processing", future_time, None),
    )
    files_df = frame(
        FILES_SCHEMA,
        ("empty", b""),
        *((path, content) for path in ("done", "changed", "stopped", "new")),
    )
    load = Load(warehouse, SPEC)
    assert (
        load_changed_files(
            load, files_df, Ledger(warehouse, earlier_entries=entries_df)
        )
        == 4
    )
    assert (
        load_changed_files(
            load, files_df, Ledger(warehouse, earlier_entries=entries_df)
        )
        == 0
    )
    assert_rows(load.published().select("path"), zip(["changed", "stopped", "new"]))


@pytest.mark.parametrize("mode", ["append", "merge"])
def test_rows_written_before_interruption_are_not_duplicated(warehouse, frame, mode):
    spec = replace(
        SPEC, processed={"table_name": "done.items", "mode": mode, "merge_keys": ["id"]}
    )

    class InterruptedLoad(Load):
        def ingest(self, *args):
            super().ingest(*args)
            raise KeyboardInterrupt

    with pytest.raises(KeyboardInterrupt):
        load_changed_files(
            InterruptedLoad(warehouse, spec),
            frame(FILES_SCHEMA, ("a", b"id\n1\nnone")),
            Ledger(warehouse),
        )
    load = Load(warehouse, spec)
    assert (
        load_changed_files(
            load,
            frame(FILES_SCHEMA, ("a", b"id\n1\nnone"), ("b", b"id\n2")),
            Ledger(warehouse),
        )
        == 2
    )
    for table in (load.raw.table, load.processed.table):
        assert_rows(
            table.read().select("path", "id"), [("a", 1), ("a", None), ("b", 2)]
        )


@pytest.mark.parametrize("path_column", ["path", ""])
def test_reloading_corrected_file_preserves_rows_from_other_files(
    warehouse, frame, path_column
):
    spec = replace(
        SPEC,
        source={**SPEC.source, "path_column": path_column},
        validations=[{"custom": "id > 0"}],
    )
    load = Load(warehouse, spec)
    valid_file = ("a", b"id\n1")
    with pytest.raises(ValidationError):
        load_changed_files(
            load, frame(FILES_SCHEMA, valid_file, ("b", b"id\n-2")), Ledger(warehouse)
        )
    for files in ([valid_file], [valid_file, ("b", b"id\n2")]):
        assert (
            load_changed_files(load, frame(FILES_SCHEMA, *files), Ledger(warehouse))
            == 1
        )
    for table in (load.raw.table, load.processed.table):
        assert_rows(table.read().select("id"), [(1,), (2,)])


def make_folder_load(warehouse, folder, files):
    return Load(
        warehouse,
        replace(SPEC, source={**SPEC.source, "path": write_files(folder, files)}),
    )


def test_many_small_files_are_listed_and_read_in_few_tasks(spark, warehouse, tmp_path):
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()
    file_ids = range(100 * sc.defaultParallelism)
    load = make_folder_load(
        warehouse,
        tmp_path,
        {f"{file_id}.csv": f"id\n{file_id}" for file_id in file_ids},
    )
    sc.setLocalProperty("spark.jobGroup.id", tmp_path.name)
    try:
        changed_files.load_folder_changes(load, Ledger(warehouse))
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert_rows(load.published().select("id"), zip(file_ids))
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(tmp_path.name))
    stages = (
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    )
    assert max(stage.numTasks for stage in stages if stage) <= 2 * sc.defaultParallelism


def test_large_file_sets_are_planned_once_and_batched_by_path_range(
    warehouse, tmp_path, monkeypatch
):
    monkeypatch.setattr(changed_files, "FILES_PER_LOAD", 2)
    plan_calls = []

    class CountingLedger(Ledger):
        def plan(self, inputs):
            plan_calls.append(inputs)
            return super().plan(inputs)

    for file_names, content in (("abcd", "id\n1"), ("bcde", "id\n22")):
        load = make_folder_load(warehouse, tmp_path, dict.fromkeys(file_names, content))
        changed_files.load_folder_changes(load, CountingLedger(warehouse))
    assert len(plan_calls) == 2
    for table in (load.raw.table, load.processed.table):
        assert_rows(
            table.read().select("path", "id"),
            [("a", 1), *((name, 22) for name in "bcde")],
        )
        load_ids = dict(table.read().select("path", "load_id").collect())
        assert (
            load_ids["a"]
            < load_ids["b"]
            == load_ids["c"]
            < load_ids["d"]
            == load_ids["e"]
        )


def test_small_file_config_persists_until_last_load_ends_and_preserves_user_overrides(
    spark,
):
    open_cost_key = "spark.sql.files.openCostInBytes"
    listing_key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    spark.conf.set(listing_key, "77")
    try:
        original_cost = spark.conf.get(open_cost_key, None)
        with ExitStack() as outer_stack:
            with many_files_per_task(spark):
                outer_stack.enter_context(many_files_per_task(spark))
                tuned_cost = spark.conf.get(open_cost_key, None)
            assert (
                tuned_cost
                and spark.conf.get(open_cost_key, None) == tuned_cost
                and spark.conf.get(listing_key) == "77"
            )
        assert (
            spark.conf.get(open_cost_key, None) == original_cost
            and spark.conf.get(listing_key) == "77"
        )
    finally:
        spark.conf.unset(listing_key)
