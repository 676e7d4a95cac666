import pytest

from loadbay.tables import writes
from loadbay.tables.maintenance import (
    compact,
    get_partition_file_stats,
    consolidate_loads,
    list_unused_files,
)
from tests.helpers import assert_rows


def test_only_fragmented_partitions_are_compacted(spark, warehouse):
    partition_expr = (
        "CASE WHEN id = 0 THEN 'whole' WHEN id % 2 = 0 THEN 'a' END AS part"
    )
    df = spark.range(0, 800, 1, 8).selectExpr("id", partition_expr)
    table = warehouse.table("db.items", ["part"])
    writes.create(table, df, clustered_by=["part"])
    assert_rows(
        get_partition_file_stats(table).select("part", "files"),
        [("whole", 1), ("a", 8), (None, 8)],
    )

    assert set(compact(table)) == {("a",), (None,)}
    assert_rows(
        get_partition_file_stats(table).select("part", "files"),
        [("whole", 1), ("a", 1), (None, 1)],
    )
    assert_rows(table.read(), df)
    assert list_unused_files(table).count() == 0
    assert compact(table) == []


def test_large_table_is_compacted_to_target_file_size(spark, warehouse):
    df = spark.range(0, 40_000, 1, 40).selectExpr("sha2(string(id), 256) AS value")
    table = warehouse.table("db.items")
    writes.create(table, df)
    compact(
        table, target_file_bytes=get_partition_file_stats(table).first().bytes // 5 + 1
    )
    assert get_partition_file_stats(table).first().files == 5
    assert_rows(table.read(), df)


@pytest.mark.parametrize("layout", [(), ("part",)])
def test_consolidate_loads_combines_only_selected_loads(warehouse, frame, layout):
    table = warehouse.table("db.log", layout, "load_id")
    for load_id in (1, 2, 10):
        writes.append(
            table, frame("id int, part string", (load_id, "a"), (0, None)), load_id
        )
    consolidate_loads(table, writes.list_load_ids(table)[:-1])
    writes.append(table, frame("id int, part string", (2, "a"), (0, None)), 2)
    consolidated_id, latest_id = writes.list_load_ids(table)
    assert consolidated_id < 0 and latest_id == 10
    consolidated_rows = [
        (1, "a", consolidated_id),
        (2, "a", consolidated_id),
        (0, None, consolidated_id),
        (0, None, consolidated_id),
    ]
    assert_rows(table.read(), [*consolidated_rows, (10, "a", 10), (0, None, 10)])


def test_compacting_adopted_partitions_leaves_source_files_unchanged(
    spark, warehouse, tmp_path
):
    df = spark.range(0, 80, 1, 8).selectExpr("id", "if(id = 0, '7', '007') AS store")
    df.write.partitionBy("store").parquet(str(tmp_path / "theirs"))
    files_before = sorted(tmp_path.rglob("*"))
    table = warehouse.table("db.items")
    table.adopt(str(tmp_path / "theirs"), ["store"])
    assert compact(table) == [("007",)]
    assert_rows(
        get_partition_file_stats(table).select("store", "files"), [("7", 1), ("007", 1)]
    )
    assert_rows(table.read(), df)
    assert sorted(tmp_path.rglob("*")) == files_before
