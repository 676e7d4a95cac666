"""Table maintenance: file compaction, load consolidation and listing of unused files."""

from __future__ import annotations

import math
from collections.abc import Callable, Collection
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadbay.folders import escape_glob
from loadbay.frames import create_small_dataframe
from loadbay.functions.columns import columns, quote_name
from loadbay.tables import writes
from loadbay.tables.catalog import Partition
from loadbay.tables.parquet_table import (
    TARGET_FILE_BYTES,
    ParquetTable,
    partition_array,
)
from loadbay.tables.receipts import build_receipt_properties

LOADS_PER_FOLD = 32

# A consolidated load's ID is -(level * _IDS_PER_LEVEL + sequence number), where level counts consolidation rounds.
_IDS_PER_LEVEL = 1_000_000_000


def _get_first_row_per_file(table: ParquetTable) -> DataFrame:
    """Return the first row of each data file."""
    return table.read_with_buckets().filter("_metadata.row_index = 0")


def get_partition_file_stats(table: ParquetTable) -> DataFrame:
    """Return each partition's number of non-empty `files` and their total `bytes`, without reading data columns."""
    return (
        _get_first_row_per_file(table)
        .groupBy(*columns(table.partition_columns))
        .agg(
            F.count("*").alias("files"),
            F.expr("coalesce(sum(_metadata.file_size), 0) AS bytes"),
        )
    )


def compact(
    table: ParquetTable, target_file_bytes: int = TARGET_FILE_BYTES
) -> list[Partition]:
    """Compact the partitions that have more files than their size requires, and return them.

    Each is repartitioned into one task per output file, so a large partition is rewritten in parallel.
    The data is unchanged, and every partition keeps its old files until its new ones are complete.
    """
    with table.writing():
        partition_values = partition_array(map(quote_name, table.partition_columns))
        stats = (
            get_partition_file_stats(table)
            .select(partition_values, "files", "bytes")
            .collect()
        )
        file_counts = (
            (tuple(p), current, math.ceil(size / target_file_bytes))
            for p, current, size in stats
        )
        plan = {
            partition: target
            for partition, current, target in file_counts
            if target < current
        }
        if plan:
            df = table.read_partitions(plan)
            tasks = zip(plan, plan.values(), accumulate(plan.values(), initial=0))
            tasks = create_small_dataframe(
                table.spark,
                tasks,
                "_partition array<string>, _tasks int, _first_task int",
            )
            shuffled_df = (
                df.withColumn(
                    "_lot", F.hash("_metadata.file_name", "_metadata.row_index")
                )
                .join(tasks, table.partition_of_row() == F.col("_partition"))
                .repartitionById(
                    sum(plan.values()), F.col("_first_task") + F.pmod("_lot", "_tasks")
                )
            )
            shuffled_df = shuffled_df.select(*columns(df.columns))
            table.replace(
                shuffled_df,
                clustered_by=table.partition_columns,
                where=lambda partition: partition in plan,
            )
    return list(plan)


def _get_consolidation_level(load_id: int) -> int:
    return max(-load_id, 0) // _IDS_PER_LEVEL


def consolidate_loads(table: ParquetTable, load_ids: Collection[int]) -> None:
    """Consolidate finished loads under a new, negative load ID. Retrying one of them afterwards is a no-op.

    Every append creates new partitions, so a streaming sink's partition count would otherwise grow without bound.
    """
    if load_ids:
        with table.writing():
            level = 1 + max(map(_get_consolidation_level, load_ids))
            used_ids = (
                load_id
                for load_id in writes.list_load_ids(table)
                if _get_consolidation_level(load_id) == level
            )
            new_id = min(used_ids, default=-level * _IDS_PER_LEVEL) - 1
            df = writes.read_loads(table, load_ids).withColumn(
                table.load_column, F.lit(new_id).cast("bigint")
            )
            receipts = build_receipt_properties(
                table,
                (
                    writes.settled_receipt(load_id)
                    for load_id in load_ids
                    if load_id >= 0
                ),
            )
            writes.replace_loads(table, df, [*load_ids, new_id], properties=receipts)


def consolidate_loads_if_needed(
    table: ParquetTable, is_finished: Callable[[int], bool]
) -> None:
    """Consolidate each level that has at least `LOADS_PER_FOLD` finished or previously consolidated loads.

    After n appends, the table holds O(log n) loads and each row has been rewritten O(log n) times.
    """
    with table.writing():
        load_ids = [
            load_id
            for load_id in writes.list_load_ids(table)
            if load_id < 0 or is_finished(load_id)
        ]
        for level in sorted(set(map(_get_consolidation_level, load_ids))):
            if (
                len(
                    level_ids := [
                        load_id
                        for load_id in load_ids
                        if _get_consolidation_level(load_id) == level
                    ]
                )
                >= LOADS_PER_FOLD
            ):
                consolidate_loads(table, level_ids)


def list_unused_files(table: ParquetTable) -> DataFrame:
    """List replaced files from earlier runs for a retention job to clean up, as loads never delete them.

    Files from in-progress writes are listed too, so only delete files whose `modified_at` is safely in the past.
    """
    reader = table.spark.read.format("binaryFile").option("recursiveFileLookup", True)
    files_df = reader.load(escape_glob(table.data_folder())).select(
        F.col("_metadata.file_path").alias("_uri"),
        "path",
        F.col("length").alias("size_bytes"),
        F.col("modificationTime").alias("modified_at"),
    )
    parent_dir = F.regexp_replace("_uri", "/[^/]*$", "").alias("_folder")
    # Entering the write context completes any interrupted swap, whose files would otherwise look unused.
    with table.writing():
        active_dirs_df = (
            _get_first_row_per_file(table)
            .selectExpr("_metadata.file_path AS _uri")
            .select(parent_dir)
            .distinct()
        )
    return (
        files_df.select("*", parent_dir)
        .join(active_dirs_df, "_folder", "left_anti")
        .drop("_folder", "_uri")
    )
