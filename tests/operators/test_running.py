"""Compare running aggregates with Spark's native window functions, using a hot key that holds a third of the rows."""

import pytest

from loadbay import Backlog, Ledger, Load, LoadSpec
from loadbay.errors import TransformError
from loadbay.operators.running import RunningAggregate, with_running_aggregate
from loadbay.operators.steps import apply_steps
from tests.helpers import assert_rows

NUM_ROWS = 6000


def make_lines_df(spark, hot_key="'walk-in'"):
    """Build skewed test data with nulls, tied line numbers and timestamps around the session time zone's DST gap."""
    return spark.range(0, NUM_ROWS, 1, 4).selectExpr(
        f"if(id % 3 = 0, {hot_key}, string(id % 700)) AS key",
        "date_add(DATE '2026-03-01', int(nullif(id % 4, 3))) AS day",
        "if(id % 50 = 0, NULL, id div 30) AS line",
        "TIMESTAMP_NTZ '2026-03-08 00:00:00' + id * INTERVAL '2.500001' SECOND AS local_time",
        "timestamp_micros(id) AS instant",
        "if(id % 7 < 3, NULL, cast(hash(id) % 1000 / 8 AS decimal(9,3))) AS `net.amount`",
        "id AS slice",
    )


@pytest.mark.parametrize(
    ("hot_key", "running"),
    [
        ("'walk-in'", RunningAggregate("sum", "key", ["day", "line"], of="net.amount")),
        ("NULL", RunningAggregate("count", "key", "local_time")),
        ("'walk-in'", RunningAggregate("count", "key", "day", of="net.amount")),
        ("NULL", RunningAggregate("min", "key", "line", of="net.amount")),
        ("'walk-in'", RunningAggregate("max", "key", "instant", of="net.amount")),
    ],
)
def test_values_and_types_match_native_window(spark, hot_key, running):
    df = make_lines_df(spark, hot_key)
    actual_df = with_running_aggregate(df, "so.far", running)
    expected_df = df.selectExpr("*", f"{running.sql} AS `so.far`")
    assert actual_df.dtypes == expected_df.dtypes
    assert_rows(actual_df, expected_df)


def test_hot_key_is_spread_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    result_df = with_running_aggregate(
        make_lines_df(spark), "number", RunningAggregate("count", "key", "line")
    )
    rows = result_df.selectExpr(
        "key", "number", "spark_partition_id() AS task"
    ).collect()
    partition_ids = [row.task for row in rows if row.key == "walk-in"]
    assert max(map(partition_ids.count, set(partition_ids))) < len(partition_ids) / 3


def test_replaces_column_in_place_with_null_sort_keys_or_empty_input(frame):
    df = frame("units int, key string, line int", (1, "a", None), (2, "a", None))
    steps = [
        {
            "running": {
                "units": {
                    "function": "sum",
                    "of": "units",
                    "by": "key",
                    "order_by": "line",
                }
            }
        }
    ]
    assert_rows(apply_steps(df, steps), [(3, "a", None)] * 2)
    assert apply_steps(df.limit(0), steps).collect() == []


@pytest.mark.parametrize(
    "slip",
    [
        {"function": "median"},
        {"function": "sum"},
        {"order_by": "key"},
        {"order_by": []},
        {"over": "key"},
    ],
)
def test_invalid_settings_raise_transform_error(frame, slip):
    settings = {"function": "count", "by": "key", "order_by": "line"} | slip
    with pytest.raises(TransformError):
        apply_steps(
            frame("key string, line int", ("a", 1)), [{"running": {"number": settings}}]
        )


def test_running_aggregate_resets_for_each_backlog_batch(spark, warehouse, tmp_path):
    source_df = spark.range(4).selectExpr(
        "'a' AS key",
        "id",
        "date_add(DATE '2026-03-01', int(id div 2)) AS ingestion_date",
    )
    source_df.write.parquet(str(tmp_path / "feed"))
    spec = LoadSpec(
        source={"type": "file", "format": "parquet", "path": str(tmp_path / "feed")},
        raw={
            "table_name": "raw.lines",
            "mode": "append",
            "partition_by": ["ingestion_date"],
        },
        processed={"table_name": "done.lines", "mode": "append"},
        transformations=[
            {
                "running": {
                    "number": {"function": "count", "by": "key", "order_by": "id"}
                }
            }
        ],
    )
    load = Load(warehouse, spec)
    assert Backlog(load, Ledger(warehouse)).catch_up() == {}
    assert_rows(
        load.published().select("id", "number"), [(0, 1), (1, 2), (2, 1), (3, 2)]
    )
