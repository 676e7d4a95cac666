import threading
from pathlib import Path

import pytest

from loadbay import (
    Ledger,
    SpecRunner,
    SpecsFailedError,
    read_spec_folder,
    register_source,
)
from loadbay.__main__ import main
from loadbay.plans import spec_folder
from loadbay.plans.ledger import state_report
from tests.helpers import assert_rows, write_files


def make_spec_yaml(
    name, source="{type: file, format: json, path: data.json}", rule="true"
):
    return f"""
source: {source}
raw: {{table_name: raw.{name}, mode: append}}
processing: {{validations: [custom: "{rule}"]}}
processed: {{table_name: done.{name}, mode: append}}
"""


def run_folder(warehouse, folder):
    runner = SpecRunner(warehouse, Ledger(warehouse), source_folder=str(folder))
    return runner.run(read_spec_folder(warehouse.spark, str(folder)))


def test_retries_and_records_failures_then_reruns_only_failed_specs(
    warehouse, tmp_path, monkeypatch
):
    backoff_delays = []
    monkeypatch.setattr(spec_folder, "sleep", backoff_delays.append)
    specs = {
        "good.yml": make_spec_yaml("good"),
        "bad.yaml": make_spec_yaml("bad", rule="id < 0"),
        "broken.yml": "a: [",
    }
    write_files(tmp_path, {"data.json": '{"id":1}', **specs})

    with pytest.raises(SpecsFailedError, match="2 of 3") as exc_info:
        run_folder(warehouse, tmp_path)
    attempts = [(run.config_path, run.attempts) for run in exc_info.value.runs]
    assert attempts == [("bad.yaml", 4), ("broken.yml", 1), ("good.yml", 1)]
    assert backoff_delays == [1, 2, 4]
    assert_rows(
        state_report(Ledger(warehouse).entries()).selectExpr(
            "path", "status", "open_attempts", "error IS NULL"
        ),
        [
            ("bad.yaml", "failed", 4, False),
            ("broken.yml", "failed", 1, False),
            ("good.yml", "completed", 0, True),
        ],
    )

    write_files(
        tmp_path, {"data.json": '{"id":-1}', "broken.yml": make_spec_yaml("mended")}
    )
    reasons = [(run.reason, run.attempts) for run in run_folder(warehouse, tmp_path)]
    assert reasons == [("failed", 1), ("changed", 1), ("unchanged", 0)]
    assert_rows(warehouse.table("raw.bad").read().select("id"), [(-1,)])
    assert_rows(warehouse.table("done.good").read().select("id"), [(1,)])


def test_runs_five_specs_concurrently(warehouse, tmp_path):
    barrier = threading.Barrier(5, timeout=60)
    thread_ids = set()

    def read_after_barrier(spark, source):
        thread_ids.add(threading.get_ident())
        barrier.wait()
        return spark.range(1)

    register_source("meeting", read_after_barrier)
    write_files(
        tmp_path,
        {
            f"{n}.yml": make_spec_yaml("shared", "{type: api, format: meeting}")
            for n in range(10)
        },
    )
    run_folder(warehouse, tmp_path)
    assert len(thread_ids) == 5
    assert warehouse.table("done.shared").read().count() == 10


def test_cli_returns_exit_code_one_on_spec_failure(warehouse, tmp_path, capsys):
    write_files(tmp_path, {"data.json": '{"id":1}', "good.yml": make_spec_yaml("good")})
    location_args = [
        "--sources",
        str(tmp_path),
        "--location",
        warehouse.location,
        "--prefix",
        warehouse.prefix,
    ]
    args = [str(tmp_path), *location_args]
    assert [main(args), main(args), main([*args, "--all"])] == [0, 0, 0]
    assert warehouse.table("done.good").read().count() == 2
    write_files(tmp_path, {"broken.yml": "a: ["})
    assert main(args) == 1
    assert "isn't valid YAML" in capsys.readouterr().out


def test_example_specs_run_successfully(warehouse, data_root):
    specs = read_spec_folder(
        warehouse.spark, str(Path(__file__).parents[2] / "examples" / "specs")
    )
    runs = SpecRunner(
        warehouse, Ledger(warehouse), source_folder=str(data_root / "sf0.001")
    ).run(specs)
    assert [run.status for run in runs] == ["completed", "completed"]
    orders_df = warehouse.table("curated.orders").read()
    assert (
        orders_df.count()
        == orders_df.select("order_no").dropna().distinct().count()
        > 0
    )


@pytest.mark.parametrize(
    "kind",
    ["type: stream", "type: file, changed_column: id", "type: file, incremental: true"],
)
def test_incremental_spec_loads_new_data_on_each_run(warehouse, tmp_path, kind):
    source = f"{{{kind}, format: json, path: inbox, schema: id int}}"
    write_files(
        tmp_path,
        {"items.yml": make_spec_yaml("items", source), "inbox/a.json": '{"id":1}'},
    )
    run_folder(warehouse, tmp_path)
    write_files(tmp_path, {"inbox/b.json": '{"id":2}'})
    assert [run.reason for run in run_folder(warehouse, tmp_path)] == ["continued"]
    assert_rows(warehouse.table("done.items").read().select("id"), [(1,), (2,)])


def test_changed_file_replaces_only_its_own_rows(warehouse, tmp_path):
    source = "{type: file, incremental: true, format: csv, options: {header: true}, path: inbox, path_column: file}"
    write_files(tmp_path, {"items.yml": make_spec_yaml("items", source)})
    for files in (
        {"a [1] 5%.csv": "id\n1", "b.csv": "id\n2"},
        {"a [1] 5%.csv": "id\n10\n11"},
        {"empty.csv": ""},
    ):
        write_files(tmp_path / "inbox", files)
        run_folder(warehouse, tmp_path)
    for table_name in ("raw.items", "done.items"):
        assert_rows(
            warehouse.table(table_name).read().select("id"), zip(["10", "11", "2"])
        )
    completed_df = (
        Ledger(warehouse).entries().filter("status = 'completed' AND path LIKE '%.csv'")
    )
    assert completed_df.count() == 4
