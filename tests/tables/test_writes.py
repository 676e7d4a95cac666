from datetime import date
from pathlib import Path

import pytest
from pyarrow.parquet import ParquetFile
from pyspark.sql import functions as F

from loadbay import Warehouse
from loadbay.errors import SchemaDriftError, TableExistsError, WriteError
from loadbay.tables import writes
from loadbay.tables.catalog import CatalogEntry
from loadbay.tables.maintenance import list_unused_files
from tests.helpers import assert_rows

SCHEMA = "id int, part string"


@pytest.fixture(params=[(), ("part",)], ids=["flat", "partitioned"])
def table(request, warehouse, frame):
    table = warehouse.table("db.items", request.param)
    writes.create(table, frame(SCHEMA, (1, "a"), (2, "b"), (3, None)))
    return table


def test_overwrite_replaces_all_existing_rows(table, frame):
    writes.overwrite(table, frame("PART string, id int", ("a", 7), ("c", 8)))
    assert_rows(table.read(), [(7, "a"), (8, "c")])
    writes.overwrite(table, frame(SCHEMA))
    assert_rows(table.read(), [])


def test_overwrite_can_read_from_target_table(table):
    writes.overwrite(table, table.read().withColumn("id", F.col("id") * 10))
    assert_rows(table.read(), [(10, "a"), (20, "b"), (30, None)])


def test_failed_write_leaves_table_unchanged(spark, table):
    failing_df = spark.range(0, 8, 1, 8).selectExpr(
        "int(if(id = 7, raise_error('lost'), id)) AS id", "'a' AS part"
    )
    with pytest.raises(Exception, match="lost"):
        writes.overwrite(table, failing_df, clustered_by=["part"])
    assert_rows(table.read(), [(1, "a"), (2, "b"), (3, None)])


def test_interrupted_commit_is_completed_by_next_writer(warehouse, frame, monkeypatch):
    def raise_connection_error(*_):
        raise ConnectionError

    writes.create(
        warehouse.table("db.tokens", ["part"]), frame(SCHEMA, (1, "a"), (2, None))
    )
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(CatalogEntry, "drop_partitions", raise_connection_error)
        writes.overwrite(
            warehouse.table("db.tokens"), frame(SCHEMA, (2, "a"), (3, "b"))
        )
    table = warehouse.table("db.tokens")
    writes.append(table, frame(SCHEMA, (4, "c")))
    assert_rows(table.read(), [(2, "a"), (3, "b"), (4, "c")])


@pytest.mark.parametrize("in_new_runs", [False, True])
def test_overwritten_rows_do_not_reappear_via_catalog_path_or_msck_repair(
    spark, warehouse, frame, new_run, in_new_runs
):
    steps = [
        (writes.overwrite, (1, "a")),
        (writes.overwrite, (2, "b")),
        (writes.append, (3, "a")),
    ]
    for write, row in steps:
        if in_new_runs:
            new_run()
        write(table := warehouse.table("db.items", ["part"]), frame(SCHEMA, row))
    location = (
        spark.sql(f"DESCRIBE EXTENDED {table.name}")
        .filter("col_name = 'Location'")
        .first()
        .data_type
    )
    assert_rows(table.read(), [(2, "b"), (3, "a")])
    assert_rows(spark.read.parquet(location), [(2, "b"), (3, "a")])
    spark.sql(f"MSCK REPAIR TABLE {table.name}")
    assert_rows(table.read(), [(2, "b"), (3, "a")])
    assert list_unused_files(table).count() == in_new_runs


def test_replace_rejects_rows_outside_selected_partitions(warehouse, frame):
    table = warehouse.table("db.items", ["part"])
    writes.create(table, frame(SCHEMA, (1, "a"), (2, "b")))
    with pytest.raises(WriteError, match="to stay"):
        table.replace(
            frame(SCHEMA, (3, "a"), (4, "b")),
            where=lambda partition: partition == ("a",),
        )
    assert_rows(table.read(), [(1, "a"), (2, "b")])


def test_create_skips_or_raises_when_table_exists(table, frame):
    assert not writes.create(table, frame(SCHEMA, (9, "z")), ignore_existing=True)
    with pytest.raises(TableExistsError):
        writes.create(table, frame(SCHEMA, (9, "z")))
    assert table.read().count() == 3


@pytest.mark.parametrize("write", [writes.append, writes.overwrite])
@pytest.mark.parametrize(
    ("schema", "offender"),
    [(SCHEMA + ", gift int", "gift"), ("id string", "id"), ("id tinyint", "id")],
)
def test_schema_drift_error_names_mismatched_column(
    table, frame, write, schema, offender
):
    with pytest.raises(SchemaDriftError, match=f"column {offender}"):
        write(table, frame(schema))


def test_schema_evolution_adds_columns_and_widens_batch_types(table, frame):
    writes.append(table, frame("gift boolean, id tinyint", (True, 4)), evolve=True)
    expected = [(1, "a", None), (2, "b", None), (3, None, None), (4, None, True)]
    assert_rows(table.read().select("id", "part", "gift"), expected)


def test_retried_load_replaces_only_its_own_rows(warehouse, frame):
    table = warehouse.table("db.log", ["part"], "load_id")
    writes.append(table, frame(SCHEMA, (1, "a"), (1, "a")), 1)
    writes.append(table, frame(SCHEMA, (2, "a"), (3, "b")), 2)
    writes.append(table, frame(SCHEMA, (2, "a"), (4, "c")), 2)
    assert_rows(table.read(), [(1, "a", 1), (1, "a", 1), (2, "a", 2), (4, "c", 2)])
    with pytest.raises(WriteError, match="another load_column"):
        writes.append(table, table.read(), 3)


def test_appends_without_load_id_are_separate_loads(warehouse, frame):
    table = warehouse.table("db.log", load_column="load_id")
    for _ in range(2):
        writes.append(table, frame(SCHEMA, (1, "a")))
    assert_rows(table.read().drop("load_id"), [(1, "a")] * 2)


def test_partition_values_round_trip_and_support_pruning(warehouse, frame):
    values = [
        "007",
        "7",
        "a/b",
        " a ",
        "A",
        "é📦",
        "50%",
        "%41",
        "a+b",
        "it's",
        "a\\b",
        "x=y",
        "${x}",
        "null",
    ]
    values += ["*", ".."]
    rows = [(row_id, date(2026, 3, 1), value) for row_id, value in enumerate(values)]
    table = warehouse.table("db.laid_out", ["day", "code"])
    for _ in range(2):
        writes.overwrite(
            table,
            frame(
                "id int, day date, code string", *rows, (98, None, ""), (99, None, None)
            ),
        )
    assert_rows(table.read(), [*rows, (98, None, None), (99, None, None)])
    assert_rows(table.read_partitions(table.partitions()), table.read())

    (partition_file,) = (
        table.read().filter("day = '2026-03-01' AND code = '007'").inputFiles()
    )
    assert "/day=2026-03-01/code=007/" in partition_file
    assert table.read_partitions([("2026-03-01", "007")]).inputFiles() == [
        partition_file
    ]


def test_writes_leave_adopted_files_unchanged(warehouse, frame, tmp_path):
    frame(SCHEMA, (1, "a")).write.parquet(str(tmp_path / "theirs"))
    files_before = sorted((tmp_path / "theirs").iterdir())
    table = warehouse.table("db.adopted")
    table.adopt(str(tmp_path / "theirs"))
    writes.append(table, frame(SCHEMA, (2, "b")))
    assert_rows(table.read(), [(1, "a"), (2, "b")])
    writes.overwrite(table, frame(SCHEMA, (3, "c")))
    assert sorted((tmp_path / "theirs").iterdir()) == files_before


@pytest.mark.parametrize(("layout", "kept"), [((), [0, 3, 4]), (("part",), [0, 4])])
def test_cleanup_deletes_only_files_written_and_replaced_in_current_run(
    spark, frame, tmp_path, new_run, layout, kept
):
    warehouse = Warehouse(
        spark, str(tmp_path / "odd name [1] 50%"), prefix=f"retention{len(layout)}_"
    )
    writes.create(warehouse.table("db.items", layout), frame(SCHEMA, (0, "a")))
    new_run()
    for row_id in range(1, 5):
        writes.overwrite(warehouse.table("db.items"), frame(SCHEMA, (row_id, "a")))
    files = Path(warehouse.location).rglob("*.parquet")
    assert (
        sorted(
            row_id
            for file in files
            for row_id in ParquetFile(file).read()["id"].to_pylist()
        )
        == kept
    )
    assert_rows(warehouse.table("db.items").read(), [(4, "a")])


def test_externally_created_table_keeps_its_partitioning(warehouse, frame, table):
    existing_table = warehouse.table("db.theirs")
    frame(SCHEMA, (1, "a")).write.partitionBy("part").saveAsTable(existing_table.name)
    writes.overwrite(existing_table, frame(SCHEMA, (2, "b")))
    writes.append(existing_table, frame(SCHEMA, (3, "b"), (4, "c")))
    assert existing_table.partition_columns == ("part",)
    assert_rows(existing_table.read(), [(2, "b"), (3, "b"), (4, "c")])


def test_overwrite_rejects_existing_non_parquet_table(warehouse, frame, table):
    orc_table = warehouse.table("db.theirs")
    frame(SCHEMA, (1, "a")).write.format("orc").saveAsTable(orc_table.name)
    with pytest.raises(WriteError, match="Parquet"):
        writes.overwrite(orc_table, frame(SCHEMA))
