from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest

from loadbay import Load, LoadError, LoadSpec
from loadbay.errors import SourceError, SpecError
from loadbay.folders import get_checkpoint_dir
from loadbay.tables import receipts
from tests.helpers import assert_rows, write_files

DAY = date(2026, 3, 1)
SPEC = """
source: {type: file, format: csv, path: inbox, options: {header: true}}
raw: {target_table: raw.sales, mode: append, partition_by: [ingestion_date]}
processing:
  expected_schema: {id: StringType()}
  transformations:
    - rename: {id: sale_id}
    - cast: {amount: double}
  validations:
    - non_null: [sale_id]
processed: {table_name: done.sales, mode: merge, merge_keys: [sale_id]}
"""


@pytest.fixture
def spec(tmp_path):
    write_files(tmp_path, {"inbox/a.csv": "id,amount\n1,1.5\n2,x\n"})
    return LoadSpec.from_yaml(SPEC).reading_from(str(tmp_path))


def test_load_adds_audit_columns_to_raw_and_upserts_into_processed(
    warehouse, spec, tmp_path
):
    load = Load(warehouse, spec)
    load.run(1, DAY)
    write_files(tmp_path, {"inbox/a.csv": "id,amount\n2,2\n"})
    load.run(2, DAY)
    load.run(2, DAY)
    assert_rows(
        load.raw.table.read(),
        [("1", "1.5", DAY, 1), ("2", "x", DAY, 1), ("2", "2", DAY, 2)],
    )
    assert_rows(load.published(), [("1", 1.5), ("2", 2.0)])


@pytest.mark.parametrize(
    ("change", "stage"),
    [
        ({"expected_schema": {"id": "int"}}, "schema"),
        ({"expected_schema": ["id"]}, "schema"),
        ({"transformations": [{"drop": {"id": 1}}]}, "transform"),
        (
            {"transformations": [{"expr": {"sale_id": "raise_error('at run time')"}}]},
            "transform",
        ),
        ({"validations": [{"non_null": ["amount"]}]}, "validation"),
        (
            {
                "processed": {
                    "table_name": "done.sales",
                    "mode": "merge",
                    "merge_keys": ["absent"],
                }
            },
            "write",
        ),
        ({"processed": {"table_name": "done.sales", "mode": "upsert"}}, "write"),
        (
            {
                "processed": {
                    "table_name": "done.sales",
                    "mode": "append",
                    "partition_by": ["absent"],
                }
            },
            "write",
        ),
    ],
)
def test_failed_load_reports_stage_and_keeps_raw_rows(warehouse, spec, change, stage):
    with pytest.raises(LoadError) as exc_info:
        Load(warehouse, replace(spec, **change)).run()
    assert exc_info.value.stage == stage
    assert warehouse.table("raw.sales").read().count() == 2
    assert not warehouse.table("done.sales").exists()


@pytest.mark.parametrize(
    "text",
    [
        "",
        "- a list",
        "source: [unclosed",
        SPEC.replace("type: file", "type: mailbox"),
        SPEC.replace("processed:", "other:"),
        SPEC.replace("validations:", "validation:"),
        SPEC.replace("processing:", "procesing:"),
    ],
)
def test_invalid_spec_raises_spec_error(text):
    with pytest.raises(SpecError):
        LoadSpec.from_yaml(text)


@pytest.mark.parametrize("mode", ["ignore", "merge"])
def test_publishes_current_batch_regardless_of_existing_raw_rows(
    warehouse, frame, spec, mode
):
    raw_config = {"table_name": "raw.sales", "mode": mode, "merge_keys": ["id"]}
    load = Load(
        warehouse,
        replace(
            spec,
            raw=raw_config,
            processed={"table_name": "done.sales", "mode": "overwrite"},
        ),
    )
    load.run()
    load.ingest(frame("id string, amount string", ("3", "3")), 2)
    assert_rows(load.published(), [("3", 3.0)])


def test_load_cleans_up_checkpoints_after_publishing(spark, warehouse, spec):
    raw_config = {"table_name": "raw.sales", "mode": "ignore"}
    load = Load(
        warehouse,
        replace(
            spec,
            raw=raw_config,
            validations=[{"unique": ["sale_id"]}],
            on_violation="quarantine",
        ),
    )
    load.run()
    checkpoints_before = set(Path(get_checkpoint_dir(spark)).iterdir())
    load.run()
    assert set(Path(get_checkpoint_dir(spark)).iterdir()) == checkpoints_before


def test_partitioning_raw_table_preserves_values(warehouse, frame, spec):
    ids = [
        "",
        "007",
        "x" * 20_000,
        "é" * 100,
        "__HIVE_DEFAULT_PARTITION__",
        "a\0b",
        "line\nbreak",
    ]
    load = Load(
        warehouse,
        replace(
            spec,
            raw={"table_name": "raw.sales", "mode": "overwrite", "partition_by": "id"},
        ),
    )
    load.ingest(
        frame("id string, amount string", *((sale_id, None) for sale_id in ids)), 1
    )
    assert_rows(load.published().select("sale_id"), zip(ids))


def test_expressions_are_evaluated_once_for_validation_and_write(
    spark, warehouse, spec
):
    call_count = spark.sparkContext.accumulator(0)
    spark.udf.register("counted", lambda value: call_count.add(1) or value)
    Load(
        warehouse, replace(spec, transformations=[{"expr": {"sale_id": "counted(id)"}}])
    ).run()
    assert call_count.value == 2


def test_quarantined_rows_keep_their_original_values(warehouse, spec):
    load = Load(
        warehouse,
        replace(
            spec, validations=[{"non_null": ["amount"]}], on_violation="quarantine"
        ),
    )
    load.run(7)
    assert_rows(load.published(), [("1", 1.5)])
    assert_rows(load.quarantine.read(), [("2", None, ("2", "x"), ["non_null"], 7)])


def test_malformed_input_fails_load_unless_routed_to_rejects(
    warehouse, spec, tmp_path, caplog
):
    # The second line is intentionally truncated.
    folder = write_files(tmp_path / "json", {"a.jsonl": '{"id":"1"}\n{"id":'})
    source = {
        "type": "file",
        "format": "json_lines",
        "path": folder,
        "schema": "id string, amount string",
    }
    with pytest.raises(SourceError, match="a.jsonl"):
        Load(warehouse, replace(spec, source=source)).run(1)

    load = Load(
        warehouse, replace(spec, source=source | {"on_read_error": "set_aside"})
    )
    load.run(1)
    assert_rows(load.published(), [("1", None)])
    assert_rows(load.rejects.read().select("path", "record"), [("a.jsonl", '{"id":')])
    assert "a.jsonl" in caplog.text


def test_rebalance_compacts_small_source_files(warehouse, spec, tmp_path):
    write_files(
        tmp_path,
        {
            f"inbox/{file_id}.csv": f"id,amount\n{file_id},1\n"
            for file_id in range(3, 40)
        },
    )
    load = Load(warehouse, replace(spec, source={**spec.source, "rebalance": True}))
    load.run()
    assert len(load.raw.table.read().filter("load_id > 0").inputFiles()) == 1
    assert load.published().count() == 39


def test_merge_retry_is_idempotent_for_old_loads(warehouse, frame, spec, monkeypatch):
    monkeypatch.setattr(receipts, "RECEIPTS_IN_PROPERTY", 1)
    for load_id in (1, 2, 3, 1):
        load = Load(warehouse, replace(spec, validations=()))
        load.ingest(
            frame(
                "id string, amount string", ("a", str(load_id)), (None, str(load_id))
            ),
            load_id,
        )
    assert_rows(load.published(), [("a", 3.0), (None, 1.0), (None, 2.0), (None, 3.0)])


def test_preserves_source_columns_that_collide_with_reader_metadata(
    warehouse, tmp_path
):
    folder = write_files(tmp_path, {"a.json": '{"_file":"mine","_record":"too"}'})
    source = {"type": "file", "format": "json", "path": folder, "path_column": "path"}
    load = Load(
        warehouse,
        LoadSpec(
            source,
            *({"table_name": name, "mode": "overwrite"} for name in ("a.a", "b.b")),
        ),
    )
    load.run()
    assert_rows(load.published(), [("a.json", "mine", "too")])
