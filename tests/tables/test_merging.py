import threading
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from urllib.parse import urlsplit

import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from loadbay import Warehouse
from loadbay.errors import MergeConflictError, SchemaDriftError
from loadbay.operators import distribution, joins
from loadbay.operators.history import History
from loadbay.operators.merge import (
    BATCHES_PER_PASS,
    Upsert,
    merge_by_partition,
    merge_if_newer,
)
from loadbay.tables import KeyBuckets, ParquetTable, writes
from loadbay.tables.maintenance import compact, list_unused_files
from loadbay.tables.merging import merge, merge_in_order, upsert_latest, roll_back_load
from tests import brute_force
from tests.helpers import assert_rows, get_executed_plan

SCHEMA = "k int, v string"
STORED_ROWS = [(1, "a"), (2, "b"), (2, "c"), (5, "e"), (None, "n")]
UPSERT_BY_K = Upsert(["k"])


@pytest.fixture(params=[(), ("v",)], ids=["flat", "partitioned"])
def table(request, warehouse, frame):
    table = warehouse.table("db.items", request.param)
    merge(table, frame(SCHEMA, *STORED_ROWS), UPSERT_BY_K)
    return table


@pytest.mark.parametrize(
    "large_scan_waves", [joins.LARGE_SCAN_WAVES, 0], ids=["small table", "large table"]
)
def test_merge_follows_sql_semantics(table, frame, monkeypatch, large_scan_waves):
    monkeypatch.setattr(joins, "LARGE_SCAN_WAVES", large_scan_waves)
    batch_df = frame(SCHEMA, (2, "B"), (3, "a"), (3, "D"), (5, None), (None, "N"))
    merge(
        table,
        batch_df.withColumn("ignored", F.lit(1)),
        Upsert(["k"], action_column="action"),
    )
    assert_rows(
        table.read().select("action", "k", "v"),
        [
            ("kept", 1, "a"),
            ("kept", None, "n"),
            ("updated", 2, "B"),
            ("updated", 2, "B"),
            ("updated", 5, None),
        ]
        + [("inserted", 3, "a"), ("inserted", 3, "D"), ("inserted", None, "N")],
    )
    assert "ignored" not in table.read().columns


@pytest.mark.parametrize(
    ("schema", "rows", "error"),
    [
        (SCHEMA, [(1, "x"), (1, "x"), (9, "new")], MergeConflictError),
        ("k int", [(1,)], SchemaDriftError),
        ("v string", [("x",)], SchemaDriftError),
        ("k string, v string", [("1", "x")], SchemaDriftError),
    ],
)
def test_rejected_merge_leaves_table_unchanged(table, frame, schema, rows, error):
    with pytest.raises(error):
        merge(table, frame(schema, *rows), UPSERT_BY_K)
    assert_rows(table.read(), STORED_ROWS)


def test_empty_batch_is_noop(table, frame):
    files_before = sorted(table.read().inputFiles())
    merge(table, frame(SCHEMA), UPSERT_BY_K)
    assert sorted(table.read().inputFiles()) == files_before


def test_schema_evolution_adds_new_columns(table, frame):
    merge(
        table,
        frame("extra int, K smallint, v string", (7, 1, "x")),
        UPSERT_BY_K,
        evolve=True,
    )
    assert_rows(
        table.read().select("k", "v", "extra"),
        [(1, "x", 7), *((*row, None) for row in STORED_ROWS[1:])],
    )


def test_only_affected_partitions_are_rewritten(warehouse, frame):
    table = warehouse.table("db.items", ["v"])
    writes.create(
        table, frame(SCHEMA, (1, "emptied"), (2, "gaining"), (3, "untouched"))
    )
    untouched_files = table.read().filter("v = 'untouched'").inputFiles()
    merge(table, frame(SCHEMA, (1, "gaining")), UPSERT_BY_K)
    assert_rows(table.read(), [(1, "gaining"), (2, "gaining"), (3, "untouched")])
    assert table.partitions() == [("gaining",), ("untouched",)]
    assert table.read().filter("v = 'untouched'").inputFiles() == untouched_files


def test_merge_prunes_partitions_when_partitioned_by_merge_key(warehouse, frame):
    table = warehouse.table("db.items", ["k"])
    writes.create(table, frame(SCHEMA, (1, "a"), (2, "b")))
    (pruned_file,) = table.read_partitions([("2",)]).inputFiles()
    # Corrupt the file so the merge fails if it scans this partition.
    Path(urlsplit(pruned_file).path).write_bytes(b"no Parquet")
    merge(table, frame(SCHEMA, (1, "A"), (3, "C")), UPSERT_BY_K)
    assert_rows(table.read().filter("k <> 2").select("k", "v"), [(1, "A"), (3, "C")])


def test_target_row_is_updated_only_by_newer_version(warehouse, frame):
    table = warehouse.table("db.items")
    schema = "k int, version int, v string"
    writes.create(
        table,
        frame(
            schema,
            (1, 1, "old"),
            (1, 9, "newer"),
            (2, 5, "same"),
            (3, None, "unversioned"),
        ),
    )
    merge(
        table,
        frame(schema, *((k, 5, "batch") for k in (1, 2, 3, 4))),
        Upsert(["k"], newer_by=["version"]),
    )
    assert_rows(
        table.read().select("k", "v"),
        [(1, "batch"), (1, "newer"), (2, "same"), (3, "batch"), (4, "batch")],
    )


@pytest.mark.parametrize("layout", [(), ("version",)])
def test_batch_is_deduplicated_to_latest_row_per_key(warehouse, frame, layout):
    table = warehouse.table("db.items", layout)
    schema = "k int, version int"
    writes.create(table, frame(schema, (1, 1), (2, 7), (None, 1)))
    batch_df = frame(
        schema, (1, 3), (1, 2), (2, 3), (3, 1), (3, 2), (None, 4), (None, 4)
    )
    merge(table, batch_df, Upsert(["k"], newer_by=["version"], action_column="action"))
    assert_rows(
        table.read().select("action", "k", "version"),
        [
            ("updated", 1, 3),
            ("kept", 2, 7),
            ("kept", None, 1),
            ("inserted", 3, 2),
            *[("inserted", None, 4)] * 2,
        ],
    )


def test_skewed_keys_on_both_sides_do_not_cause_join_explosion(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(distribution, "COPIES_PER_CHUNK", 1000)
    table = warehouse.table("db.items")
    writes.create(
        table,
        spark.range(90_000).selectExpr("if(id % 3 = 0, -1, id) AS k", "'old' AS v"),
    )
    with pytest.raises(MergeConflictError):
        merge(table, table.read(), UPSERT_BY_K)
    merge(
        table,
        spark.range(30_001).selectExpr("if(id = 0, -1, -2) AS k", "'new' AS v"),
        UPSERT_BY_K,
    )
    assert_rows(
        table.read().filter("k < 0").groupBy("k", "v").count(),
        [(-1, "new", 30_000), (-2, "new", 30_000)],
    )


keys = st.tuples(st.sampled_from([1, 2, 3, 4, None]), st.sampled_from(["", "a"]))


@given(
    st.lists(keys, max_size=4),
    st.lists(st.lists(keys, min_size=1, max_size=5), min_size=4, max_size=6),
)
@example(
    [],
    [
        [(1, "")] * 3,
        [(1, ""), (1, ""), (2, "")],
        [(2, ""), (2, ""), (1, "")],
        [(2, "")],
    ],
)
def test_merge_in_order_matches_sequential_merges(
    spark, frame, target_keys, batch_keys
):
    schema = "a int, b string, batch int, line int"
    expected = [(*key, -1, line) for line, key in enumerate(target_keys)]
    batches = [
        [(*key, batch_id, line) for line, key in enumerate(batch)]
        for batch_id, batch in enumerate(batch_keys)
    ]
    table = Warehouse.sandbox(spark).table("db.items")
    if expected:
        writes.create(table, frame(schema, *expected))

    df = frame(schema, *sum(batches, []))
    rejected_batch_ids = merge_in_order(
        table, df, "batch", range(len(batches)), Upsert(["a", "b"])
    )

    for batch_id, batch in enumerate(batches):
        merged = brute_force.merge(expected, batch, key_width=2)
        assert (merged is None) == (batch_id in rejected_batch_ids)
        expected = merged or expected
    assert_rows(table.read(), expected)


def test_batches_over_pass_limit_are_merged_in_multiple_passes(warehouse, frame):
    table = warehouse.table("db.items")
    batch_ids = range(BATCHES_PER_PASS + 3)
    df = frame(
        "k int, batch int",
        *((0, batch_id) for batch_id in batch_ids),
        (0, batch_ids[-1]),
        (1, 0),
        (1, 0),
    )
    assert merge_in_order(table, df, "batch", batch_ids, UPSERT_BY_K) == {batch_ids[-1]}
    assert_rows(table.read(), [(0, batch_ids[-2]), (1, 0), (1, 0)])


def test_rollback_preserves_later_loads(warehouse, frame):
    df = frame(
        "k int, line int, load int",
        (1, 1, 1),
        (1, 2, 2),
        (2, 3, 2),
        (3, 4, 2),
        (3, 5, 3),
        (4, 6, 1),
    )
    history = History(df, ["k"], "load", "line")
    table = warehouse.table("db.items", ["load"])
    writes.create(table, history.current())
    for _ in range(2):
        roll_back_load(table, history, 2)
        assert_rows(table.read(), [(1, 1, 1), (3, 5, 3), (4, 6, 1)])


def test_concurrent_merges_lose_no_updates_and_commit_atomically(spark, warehouse):
    def merge_batch(writer_id):
        shared_keys_df = spark.range(100).selectExpr("id AS k", f"{writer_id} AS v")
        writer_keys_df = spark.range(10).selectExpr(
            f"{1000 * (writer_id + 1)} + id AS k", f"{writer_id} AS v"
        )
        merge(
            warehouse.table("db.items"),
            shared_keys_df.union(writer_keys_df),
            UPSERT_BY_K,
        )

    def poll_table():
        snapshot_stats = []
        while not writers_done.is_set():
            rows = warehouse.table("db.items").read().collect()
            snapshot_stats.append(
                (len({row.v for row in rows if row.k < 100}), len(rows))
            )
        return snapshot_stats

    merge_batch(0)
    writers_done = threading.Event()
    with ThreadPoolExecutor(5) as pool:
        reader_future = pool.submit(poll_table)
        try:
            list(pool.map(merge_batch, range(1, 5)))
        finally:
            writers_done.set()
    assert reader_future.result() == sorted(reader_future.result())
    assert set(reader_future.result()) <= {
        (1, row_count) for row_count in range(110, 151, 10)
    }
    assert warehouse.table("db.items").read().count() == 150


def test_single_row_merge_rewrites_one_bucket_and_leaves_no_unused_files(
    spark, warehouse, frame, tmp_path
):
    spark.range(200).selectExpr("int(id) AS k", "'old' AS v").write.parquet(
        str(tmp_path / "start")
    )
    warehouse.table("db.items").adopt(str(tmp_path / "start"))
    merge(
        warehouse.table("db.items", buckets=KeyBuckets(["k"], 8)),
        frame(SCHEMA, (1, "new")),
        UPSERT_BY_K,
    )

    table = warehouse.table("db.items")
    files_before = set(table.read_partitions(table.partitions()).inputFiles())
    merge(table, frame("k tinyint, v string", (2, "new")), UPSERT_BY_K)
    assert (
        len(files_before) == 8
        and len(
            files_before & set(table.read_partitions(table.partitions()).inputFiles())
        )
        == 7
    )
    assert_rows(
        table.read(), [(k, "new" if k in (1, 2) else "old") for k in range(200)]
    )
    assert list_unused_files(table).count() == 0 and compact(table) == []


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the executed plan of each subsequent Parquet table write, including the shuffle added by the writer."""
    plans, original_writer = [], ParquetTable._writer

    def capture_plan(table, df, clustered_by):
        writer = original_writer(table, df, clustered_by)
        plans.append(get_executed_plan(writer._df))
        return writer

    monkeypatch.setattr(ParquetTable, "_writer", capture_plan)
    return plans


@pytest.mark.parametrize(("copies", "join_count"), [(1, 1), (2, 2), (250, 2)])
def test_single_batch_merge_adds_extra_join_only_for_duplicate_target_keys(
    warehouse, frame, configure, monkeypatch, written_plans, copies, join_count
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(distribution, "COPIES_PER_CHUNK", 100)
    table = warehouse.table("db.items", ["v"])
    unchanged_rows = [(3, "b"), (3, "b"), (None, "b")]
    writes.create(
        table, frame(SCHEMA, *[(1, "a")] * copies, (2, None), *unchanged_rows)
    )
    inserted_rows = [(4, "b"), (4, "b"), (None, "c"), (None, "c")]
    merge(table, frame(SCHEMA, (1, None), (2, "c"), *inserted_rows), UPSERT_BY_K)
    assert_rows(
        table.read(), [*[(1, None)] * copies, (2, "c"), *unchanged_rows, *inserted_rows]
    )
    assert (
        written_plans[-1].count("Join") == join_count
        and "LeftOuter" not in written_plans[-1]
    )


def test_bucketed_upsert_uses_single_shuffle(
    spark, warehouse, configure, written_plans, tmp_path
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    spark.range(200).selectExpr("id AS k", "0 AS version").write.parquet(
        str(tmp_path / "start")
    )
    table = warehouse.table("db.items", buckets=KeyBuckets(["k"], 4))
    table.adopt(str(tmp_path / "start"))
    for version in (1, 2):
        batch_df = spark.range(100 * version, 100 * version + 200).selectExpr(
            "id AS k", f"{version} AS version"
        )
        upsert_latest(table, batch_df, ["k"], ["version"])
    assert_rows(table.read(), [(k, min(k // 100, 2)) for k in range(400)])
    assert [plan.count("Exchange") for plan in written_plans] == [1, 1]
    assert len(table.read_partitions(table.partitions()).inputFiles()) == 4


@pytest.mark.parametrize(
    ("keys", "by_range"),
    [(["k"], False), (["k", "v"], True)],
    ids=["whole key", "part of it"],
)
def test_range_partitioning_is_used_only_when_buckets_may_be_skewed(
    warehouse, frame, written_plans, keys, by_range
):
    table = warehouse.table("db.items", buckets=KeyBuckets(["k"], 16))
    schema = "k int, v string, version int"
    unchanged_rows = [(1, "", 9), (3, "", 1), (None, "", 1), (None, "", 1)]
    writes.create(
        table, frame(schema, (1, "", 1), (1, "", 1), (2, "", None), *unchanged_rows)
    )
    batch_df = frame(
        schema, (1, "", 5), (1, "", 4), (2, "", 5), (4, "", None), (None, "", 5)
    )
    merge(table, batch_df, Upsert(keys, ["version"]))
    assert ("rangepartitioning" in written_plans[-1]) == by_range
    merge(table, frame(schema), Upsert(keys, ["version"]))
    assert_rows(
        table.read(),
        [
            (1, "", 5),
            (1, "", 5),
            (2, "", 5),
            (4, "", None),
            (None, "", 5),
            *unchanged_rows,
        ],
    )


def test_large_buckets_are_split_evenly_across_tasks(spark, warehouse, configure):
    table = warehouse.table("db.items", buckets=KeyBuckets(["k"], 2))
    writes.create(table, spark.range(20_000).selectExpr("id AS k", "0 AS version"))
    configure({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k"})
    upsert_latest(
        table,
        spark.range(19_900, 20_100).selectExpr("id AS k", "1 AS version"),
        ["k"],
        ["version"],
    )
    assert_rows(table.read(), [(k, int(k >= 19_900)) for k in range(20_100)])
    rows_per_file = [
        row_count
        for _, row_count in table.read().groupBy(F.input_file_name()).count().collect()
    ]
    assert len(rows_per_file) >= 6 and max(rows_per_file) < 1.5 * min(rows_per_file)


def test_bucketed_upsert_avoids_window_for_skewed_target_key(
    spark, warehouse, frame, written_plans, monkeypatch
):
    monkeypatch.setattr("loadbay.operators.merge.MOST_ROWS_PER_KEY", 10)
    table = warehouse.table("db.items", buckets=KeyBuckets(["k"], 4))
    writes.create(table, spark.range(11).selectExpr("1 AS k", "0 AS version"))
    upsert_latest(
        table, frame("k int, version int", (1, 1), (2, 1)), ["k"], ["version"]
    )
    assert_rows(table.read(), [*[(1, 1)] * 11, (2, 1)])
    assert "Window" not in written_plans[-1]


versions = st.tuples(keys, st.sampled_from([1, 2, 3, None]))


@given(
    st.lists(versions, max_size=12),
    st.lists(versions, max_size=8, unique_by=lambda row: row[0]),
)
@example(
    [
        ((1, "a"), 1),
        ((1, "a"), 2),
        ((1, "a"), 3),
        ((1, "a"), None),
        ((None, "a"), 1),
        ((2, ""), 1),
        ((4, ""), 1),
    ],
    [
        ((1, "a"), 2),
        ((None, "a"), 2),
        ((None, "a"), 2),
        ((2, ""), None),
        ((3, ""), None),
    ],
)
def test_merge_by_partition_matches_join_based_merge(frame, target_rows, latest_rows):
    schema = "a int, b string, version int, side string"
    upsert = Upsert(["a", "b"], ["version"])
    target_df = frame(
        schema, *((*key, version, "stored") for key, version in target_rows)
    )
    latest_df = frame(
        schema, *((*key, version, "batch") for key, version in latest_rows)
    )
    assert_rows(
        merge_by_partition(target_df, latest_df, upsert, [F.col("b")]),
        merge_if_newer(target_df, latest_df, upsert),
    )
