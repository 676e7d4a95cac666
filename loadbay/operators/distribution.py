"""Repartitioning helpers that balance rows across tasks."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadbay.functions.columns import columns

COPIES_PER_CHUNK = 100_000
TASK_NO = "_task_no"

# Shuffle data is compressed row-wise, so it is several times larger than compressed columnar storage.
_SHUFFLED_BYTES_PER_STORED = 4
_MIN_TASK_BYTES = 1024 * 1024


def distribute_by(
    df: DataFrame,
    keys: Sequence[str],
    num_shards: int,
    *,
    tasks_per_share: int = 1,
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Hash-partition `df` into shards, co-locating equal keys (including nulls), and add the shard ID as `share_no`.

    A shard spans `tasks_per_share` consecutive partitions, with the `spread_by` columns acting as a salt within it.
    Using more than one partition splits a hot key across tasks while keeping it in a single shard.
    """
    shard_id = F.pmod(F.hash(*columns(keys)), F.lit(num_shards))
    salt = F.pmod(
        F.xxhash64(*columns([*keys, *spread_by])), F.lit(tasks_per_share)
    ).cast("int")
    repartitioned = df.repartitionById(
        num_shards * tasks_per_share, shard_id * tasks_per_share + salt
    )
    return repartitioned.withColumn(
        "share_no", F.expr(f"int(spark_partition_id() div {tasks_per_share})")
    )


def distribute_buckets(
    scan: DataFrame, bucket: Column, buckets: Sequence[int], keys: Sequence[str]
) -> DataFrame:
    """Repartition a file scan by bucket, co-locating equal keys, and add the partition ID as `TASK_NO`.

    `bucket` must distribute rows evenly over the IDs in `buckets`. Each task handles one bucket, and the number of
    tasks per bucket is derived from the file sizes, so unlike range partitioning this needs no sampling pass.
    """
    tasks_per_bucket = math.ceil(_shuffle_partition_count(scan) / len(buckets))
    offsets = {
        bucket_id: index * tasks_per_bucket for index, bucket_id in enumerate(buckets)
    }
    offsets_sql = ", ".join(
        str(offsets.get(bucket_id, 0)) for bucket_id in range(max(buckets) + 1)
    )
    task_no = F.get(F.expr(f"array({offsets_sql})"), bucket) + F.pmod(
        F.hash(*columns(keys)), F.lit(tasks_per_bucket)
    )
    return scan.withColumn(TASK_NO, task_no).repartitionById(
        len(buckets) * tasks_per_bucket, F.col(TASK_NO)
    )


def _shuffle_partition_count(scan: DataFrame) -> int:
    """Estimate a partition count that, like AQE, uses all cores and respects the advisory partition size."""
    spark = scan.sparkSession
    shuffle_bytes = (
        _SHUFFLED_BYTES_PER_STORED
        * scan._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    )
    advisory_size = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    task_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
        advisory_size
    )
    return max(
        shuffle_bytes // task_bytes + 1,
        min(shuffle_bytes // _MIN_TASK_BYTES, spark.sparkContext.defaultParallelism),
    )


def is_small_scan(scan: DataFrame) -> bool:
    """Return whether a batch scan has too few partitions to use half the cores."""
    return (
        not scan.isStreaming
        and 2 * scan.rdd.getNumPartitions()
        < scan.sparkSession.sparkContext.defaultParallelism
    )


def repartition_if_small(scan: DataFrame) -> DataFrame:
    """Repartition a small scan before expensive per-row work. Large scans are returned unchanged, with no shuffle."""
    return (
        scan.repartition(scan.sparkSession.sparkContext.defaultParallelism)
        if is_small_scan(scan)
        else scan
    )


def repeat_rows(df: DataFrame, copies: Column, max_copies: int) -> DataFrame:
    """Replicate each row `copies` times. `max_copies` must be an upper bound on `copies`.

    Large copy counts are first split into chunks and repartitioned across the cluster,
    so that no single task has to generate every copy of a row.
    """
    if max_copies <= 1:
        return df.filter(copies > 0)
    with_counts = df.withColumn("_copies", copies).filter("_copies > 0")
    if max_copies > COPIES_PER_CHUNK:
        num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        remaining_copies = F.expr(f"explode(sequence(_copies, 1, -{COPIES_PER_CHUNK}))")
        with_counts = with_counts.withColumn("_copies", remaining_copies).repartition(
            num_partitions
        )
    explode_expr = F.expr(
        f"explode(array_repeat(true, int(least(_copies, {COPIES_PER_CHUNK}))))"
    )
    return with_counts.withColumn("_copies", explode_expr).drop("_copies")
