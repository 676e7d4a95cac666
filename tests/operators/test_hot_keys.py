"""Data skew tests: one hot key holds a third of all rows and must be split across tasks."""

import pytest
from pyspark.sql import functions as F

from loadbay.folders import materialize
from loadbay.operators import distribution, joins, merge
from loadbay.operators.hot_keys import slice_hot_keys
from loadbay.operators.joins import lookup
from tests.helpers import assert_rows, get_executed_plan

NUM_ROWS = 30_000


def make_skewed_df(spark, hot_key):
    key = F.when(F.col("id") % 3 == 0, F.lit(hot_key)).otherwise(
        (F.col("id") % 7000).cast("string")
    )
    line = F.col("id") * 1_000_003 - 10**9
    return spark.range(0, NUM_ROWS, 1, 8).select(
        key.alias("key"), (F.col("id") % 2).alias("day"), line.alias("line")
    )


@pytest.mark.parametrize("hot_key", ["walk-in", None])
def test_sliced_windows_match_unsliced_windows(spark, hot_key):
    df = make_skewed_df(spark, hot_key)
    context = {
        "before": "sum(size) OVER (PARTITION BY slice.key ORDER BY slice) - size"
    }
    sliced_df = slice_hot_keys(
        df, "key", "day", "line", summary={"size": "count(*)"}, context=context
    )
    assert (
        sliced_df.groupBy("slice").count().agg(F.max("count")).first()[0]
        < NUM_ROWS / 1000
    )
    assert_rows(
        sliced_df.selectExpr(
            "line",
            "coalesce(before, 0) + row_number() OVER (PARTITION BY slice ORDER BY day, line)",
        ),
        df.selectExpr(
            "line", "row_number() OVER (PARTITION BY key ORDER BY day, line)"
        ),
    )


def test_slices_stay_small_when_line_numbers_have_wide_gaps(spark):
    df = make_skewed_df(spark, "walk-in").withColumn(
        "line", F.expr("line + day * 1000000000000000")
    )
    sliced_df = slice_hot_keys(
        df, "key", "day", "line", summary={"size": "count(*)"}, context={}
    )
    assert (
        sliced_df.groupBy("slice").count().agg(F.max("count")).first()[0]
        < NUM_ROWS / 1000
    )


@pytest.fixture
def no_broadcast(configure):
    """Disable auto-broadcast and lower the AQE skew thresholds so small inputs are planned like large ones."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "64",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
        }
    )


def test_merges_use_skew_join_for_hot_target_key(spark, frame, no_broadcast):
    target_df = make_skewed_df(spark, "walk-in")
    batch_df = frame("key string, day bigint, line bigint", ("walk-in", 2, 0))
    numbered_df = batch_df.withColumn(merge.BATCH_NO, F.lit(1))
    upsert = merge.Upsert(["key"], ["day"])
    shared_keys = materialize(
        merge.find_shared_keys(target_df, numbered_df, ["key"], 1)
    )
    upserted_df = merge.merge_batches(
        target_df,
        numbered_df,
        shared_keys,
        merge.check_batch_conflicts(shared_keys, 1),
        upsert,
    )
    for merged_df in (upserted_df, merge.merge_if_newer(target_df, batch_df, upsert)):
        assert "skew=true" in get_executed_plan(merged_df)
        assert merged_df.filter("day = 2").count() == NUM_ROWS / 3


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_too_large_to_broadcast_uses_skew_join(spark, no_broadcast, how):
    df = make_skewed_df(spark, "walk-in")
    joined_df = lookup(
        df, df.groupBy("key").agg(F.max("day").alias("last_day")), ["key"], how
    )
    assert "skew=true" in get_executed_plan(joined_df.agg(F.max(F.hash("*"))))


@pytest.mark.parametrize("hot_key", ["walk-in", None])
def test_hot_key_stays_in_one_bucket_but_spans_multiple_tasks(spark, hot_key):
    distributed_df = distribution.distribute_by(
        make_skewed_df(spark, hot_key),
        ["key"],
        4,
        tasks_per_share=8,
        spread_by=["line"],
    )
    assert (
        distributed_df.select("key", "share_no").distinct().count()
        == distributed_df.select("key").distinct().count()
    )
    assert_rows(distributed_df.select("share_no").distinct(), zip(range(4)))
    assert (
        distributed_df.groupBy(F.spark_partition_id())
        .count()
        .agg(F.max("count"))
        .first()[0]
        < NUM_ROWS / 12
    )


def test_large_scan_is_prefiltered_only_when_keys_can_be_broadcast(
    spark, frame, monkeypatch
):
    num_partitions = joins.LARGE_SCAN_WAVES * spark.sparkContext.defaultParallelism + 1
    scan_df = spark.range(0, 1000, 1, num_partitions)
    batch_df = frame("id bigint", (1,), (1,), (None,), (-1,))
    assert_rows(joins.prefilter_by_keys(scan_df, batch_df, ["id"]), [(1,)])
    assert "hashpartitioning" not in get_executed_plan(
        joins.prefilter_by_keys(scan_df, batch_df, ["id"])
    )
    monkeypatch.setattr(joins, "MOST_BROADCAST_BYTES", 100)
    assert joins.prefilter_by_keys(scan_df, batch_df, ["id"]) is scan_df


def test_row_replication_is_spread_across_tasks(frame, monkeypatch):
    monkeypatch.setattr(distribution, "COPIES_PER_CHUNK", 100)
    df = frame(
        "key string, n bigint", ("hot", 1650), ("exact", 100), ("once", 1), ("never", 0)
    )
    replicated_df = distribution.repeat_rows(df, F.col("n"), 1650).withColumn(
        "task", F.spark_partition_id()
    )
    assert_rows(
        replicated_df.groupBy("key").count(),
        [("hot", 1650), ("exact", 100), ("once", 1)],
    )
    assert replicated_df.groupBy("task").count().agg(F.max("count")).first()[0] <= 400
