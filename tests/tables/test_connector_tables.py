"""Tests for non-Parquet tables. No built-in Spark format supports MERGE INTO, so the statement runs in DuckDB."""

from dataclasses import replace
from datetime import date

import duckdb
import pytest

from loadbay import Backlog, Ledger, Load, LoadSpec
from loadbay.errors import SchemaDriftError, WriteError
from loadbay.operators.merge import Upsert
from loadbay.tables import ConnectorTable, writes
from loadbay.tables.connector_table import build_merge_statement
from loadbay.tables.merging import merge
from tests.helpers import assert_rows

SCHEMA = "k int, v string"
FIRST, SECOND, THIRD = (date(2026, 3, day) for day in (1, 2, 3))


class SimulatedCrash(BaseException):
    pass


def make_orc_load(warehouse, **processed_config):
    spec = LoadSpec(
        source={"type": "api"},
        raw={
            "table_name": "raw.items",
            "mode": "append",
            "partition_by": ["ingestion_date"],
            "evolve_schema": True,
        },
        processed={"table_name": "done.items", **processed_config},
    )
    return Load(replace(warehouse, table_format="orc"), spec)


@pytest.mark.parametrize(
    ("mode", "keys"), [("overwrite", [2]), ("append", [1, 2]), ("ignore", [1])]
)
def test_load_uses_warehouse_table_format(warehouse, frame, mode, keys):
    load = make_orc_load(warehouse, mode=mode, partition_by=["v"])
    for load_id in (1, 2, 2):
        load.ingest(frame(SCHEMA, (load_id, str(load_id))), load_id)
    assert_rows(load.published(), [(key, str(key)) for key in keys])
    assert_rows(load.raw.table.read().select("k", "load_id"), [(1, 1), (2, 2)])
    assert all(
        file.endswith(".orc") for file in load.published().filter("v > ''").inputFiles()
    )


def test_new_columns_require_schema_evolution(warehouse, frame):
    make_orc_load(warehouse, mode="append").ingest(frame("k int", (1,)), 1)
    with pytest.raises(SchemaDriftError):
        make_orc_load(warehouse, mode="append").ingest(frame(SCHEMA, (2, "b")), 2)
    load = make_orc_load(warehouse, mode="append", evolve_schema=True)
    load.ingest(frame(SCHEMA, (2, "b")), 3)
    assert_rows(load.published(), [(1, None), (2, "b")])


def test_merge_into_unsupported_format_raises_write_error(warehouse, frame):
    load = make_orc_load(warehouse, mode="merge", merge_keys=["k"], newer_by=["v", "k"])
    load.ingest(frame(SCHEMA, (1, "a")), 1)
    with pytest.raises(WriteError, match="MERGE INTO"):
        load.ingest(frame(SCHEMA, (1, "b")), 2)
    assert_rows(load.published(), [(1, "a")])


@pytest.mark.parametrize("newer_by", [(), ("v",)])
def test_merge_statement_matches_parquet_merge(warehouse, frame, newer_by):
    target_df = frame(SCHEMA, (1, "a"), (2, "b"), (2, "x"), (3, None), (None, "n"))
    batch_df = frame(SCHEMA, (2, "m"), (3, "m"), (4, "m"), (None, "m"))
    table = warehouse.table("db.items")
    upsert = Upsert(["k"], newer_by)
    writes.create(table, target_df)
    merge(table, batch_df, upsert)

    connection = duckdb.connect()
    for name, df in {"items": target_df, "news": batch_df}.items():
        connection.execute(f"CREATE TABLE {name} ({SCHEMA})")
        connection.executemany(
            f"INSERT INTO {name} VALUES (?, ?)", list(map(list, df.collect()))
        )
    connection.execute(build_merge_statement("items", "news", upsert).replace("`", '"'))
    assert_rows(table.read(), connection.sql("FROM items").fetchall())


def merge_in_duckdb(table, batch, upsert, properties):
    connection = duckdb.connect()
    for name, df in {"items": table.read(), "news": batch}.items():
        connection.from_arrow(df.toArrow()).create(name)
    connection.execute(build_merge_statement("items", "news", upsert).replace("`", '"'))
    merged_df = table.spark.createDataFrame(
        connection.sql("FROM items").fetchall(), batch.schema
    )
    table.replace(merged_df, properties=properties)


@pytest.mark.parametrize(
    ("mode", "raw_format"), [("append", "orc"), ("append", "parquet"), ("merge", "orc")]
)
def test_backlog_resumes_after_crash_and_reports_conflicts_and_late_rows(
    warehouse, frame, tmp_path, monkeypatch, mode, raw_format
):
    def append_source_rows(*rows):
        frame("k int, ingestion_date date", *rows).write.mode("append").parquet(
            str(tmp_path)
        )

    def crash_on_processed(table, days):
        if table == "processed":
            raise SimulatedCrash

    monkeypatch.setattr(ConnectorTable, "merge", merge_in_duckdb)
    source_rows = [
        (1, FIRST),
        (None, FIRST),
        (1, SECOND),
        (2, SECOND),
        (2, SECOND),
        (1, THIRD),
        (1, THIRD),
    ]
    append_source_rows(*source_rows)
    spec = LoadSpec(
        source={"type": "file", "format": "parquet", "path": str(tmp_path)},
        raw={
            "table_name": "raw.items",
            "mode": "append",
            "partition_by": ["ingestion_date"],
            "format": raw_format,
        },
        processed={
            "table_name": "done.items",
            "mode": mode,
            "merge_keys": ["k"],
            "format": "orc",
        },
    )
    load = Load(warehouse, spec)
    conflict_dates = {THIRD} if spec.merges else set()
    with pytest.raises(SimulatedCrash):
        Backlog(load, Ledger(warehouse), crash_on_processed).catch_up(
            batches_per_step=2
        )
    assert Backlog(load, Ledger(warehouse)).catch_up().keys() == conflict_dates
    append_source_rows((9, FIRST))
    assert Backlog(load, Ledger(warehouse)).catch_up().keys() == {
        FIRST,
        *conflict_dates,
    }

    assert_rows(load.published(), source_rows[1:5] if spec.merges else source_rows)
    late_rows = [(9, FIRST)] if raw_format == "parquet" else []
    assert_rows(
        load.raw.table.read().select("k", "ingestion_date"), source_rows + late_rows
    )
