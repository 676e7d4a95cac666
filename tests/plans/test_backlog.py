from dataclasses import replace
from datetime import date

import pytest

from loadbay import Backlog, Ledger, Load, LoadSpec
from loadbay.plans.ledger import state_report
from loadbay.tables import writes
from loadbay.tables.maintenance import consolidate_loads
from tests.helpers import assert_rows

FIRST, SECOND, THIRD = (date(2026, 3, day) for day in (1, 2, 3))
ROWS = [
    (1, FIRST),
    (None, FIRST),
    (2, SECOND),
    (-2, SECOND),
    (3, THIRD),
    (3, THIRD),
    (None, THIRD),
]


class SimulatedCrash(BaseException):
    pass


@pytest.fixture(params=["append", "merge"])
def spec(request, frame, tmp_path):
    frame("id int, ingestion_date date", *ROWS).write.parquet(str(tmp_path / "feed"))
    return LoadSpec(
        source={"type": "file", "format": "parquet", "path": str(tmp_path / "feed")},
        raw={
            "table_name": "raw.items",
            "mode": "append",
            "partition_by": ["ingestion_date"],
        },
        validations=[{"custom": "id > 0"}],
        processed={
            "table_name": "done.items",
            "mode": request.param,
            "merge_keys": ["id"],
        },
    )


@pytest.mark.parametrize("stop_after", ["raw", "processed"])
def test_interrupted_run_resumes_without_data_loss_or_duplicates(
    warehouse, spec, stop_after
):
    def crash_after_write(table, days):
        if table == stop_after and THIRD in days:
            raise SimulatedCrash

    with pytest.raises(SimulatedCrash):
        Backlog(Load(warehouse, spec), Ledger(warehouse), crash_after_write).catch_up(
            batches_per_step=2
        )

    load = Load(warehouse, spec)
    ledger = Ledger(warehouse)
    written_days = []
    errors_by_day = Backlog(
        load, ledger, lambda table, days: written_days.extend(days)
    ).catch_up()

    assert FIRST not in written_days
    assert errors_by_day == {SECOND: "rule 1 (custom: id > 0) is broken by 1 rows"}
    assert_rows(load.raw.table.read().drop("load_id"), ROWS)
    assert_rows(
        load.published().drop("load_id"), [row for row in ROWS if row[1] != SECOND]
    )
    assert_rows(
        state_report(ledger.entries()).select("path", "status", "error"),
        [
            (
                f"done.items/{day}",
                "failed" if day in errors_by_day else "completed",
                errors_by_day.get(day),
            )
            for day in (FIRST, SECOND, THIRD)
        ],
    )


def test_window_function_is_scoped_to_each_batch(warehouse, spec):
    load = Load(
        warehouse,
        replace(spec, transformations=[{"expr": {"batch_rows": "count(*) OVER ()"}}]),
    )
    Backlog(load, Ledger(warehouse)).catch_up()
    assert_rows(
        load.published().select("ingestion_date", "batch_rows").distinct(),
        [(FIRST, 2), (THIRD, 3)],
    )


def test_late_arriving_rows_for_completed_day_are_loaded_or_reported(
    warehouse, frame, spec
):
    Backlog(Load(warehouse, spec), Ledger(warehouse)).catch_up()
    frame("id int, ingestion_date date", (9, FIRST)).write.mode("append").parquet(
        spec.source["path"]
    )
    load, written_days = Load(warehouse, spec), []
    errors_by_day = Backlog(
        load, Ledger(warehouse), lambda table, days: written_days.extend(days)
    ).catch_up()

    assert THIRD not in written_days and (FIRST in errors_by_day) == spec.merges
    assert_rows(load.raw.table.read().drop("load_id"), [*ROWS, (9, FIRST)])
    late_rows = [] if spec.merges else [(9, FIRST)]
    assert_rows(
        load.published().drop("load_id"),
        [row for row in ROWS if row[1] != SECOND] + late_rows,
    )


def test_late_arriving_rows_for_consolidated_day_are_reported_without_data_loss(
    warehouse, frame, spec
):
    load = Load(warehouse, replace(spec, validations=()))
    Backlog(load, Ledger(warehouse)).catch_up()
    consolidate_loads(load.raw.table, writes.list_load_ids(load.raw.table))
    frame("id int, ingestion_date date", (9, FIRST)).write.mode("append").parquet(
        spec.source["path"]
    )
    errors_by_day = Backlog(load, Ledger(warehouse)).catch_up()
    assert_rows(load.published().drop("load_id"), ROWS)
    assert list(errors_by_day) == [FIRST]
