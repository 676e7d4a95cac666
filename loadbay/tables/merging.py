"""Key-based upserts and rollbacks. Only the affected partitions are rewritten."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from contextlib import ExitStack, suppress
from itertools import batched
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from loadbay.errors import MergeConflictError, SchemaDriftError
from loadbay.folders import staged
from loadbay.frames import union_all
from loadbay.functions.columns import (
    column,
    columns,
    null_safe_isin,
    literal,
    all_not_null,
)
from loadbay.operators.history import History, latest_per_key
from loadbay.operators.joins import lookup, prefilter_by_keys
from loadbay.operators.merge import (
    BATCH_NO,
    BATCHES_PER_PASS,
    Upsert,
    has_hot_key,
    check_batch_conflicts,
    merge_by_partition,
    merge_if_newer,
    merge_batches,
    find_shared_keys,
)
from loadbay.operators.schemas import conform
from loadbay.tables.catalog import Partition
from loadbay.tables.connector_table import ConnectorTable
from loadbay.tables.parquet_table import ParquetTable
from loadbay.tables.receipts import build_receipt_properties
from loadbay.tables.table import Table


def merge(
    table: Table,
    df: DataFrame,
    upsert: Upsert,
    *,
    evolve: bool = False,
    receipt: str | None = None,
) -> None:
    """Upsert the batch `df` into the table, creating it if it doesn't exist. The batch may be read more than once.

    The batch must contain every column of the table. Extra columns are ignored, or added to the table if `evolve`
    is set. If multiple source rows match one target row, `MergeConflictError` is raised and the table is unchanged.

    Merging a batch twice duplicates its rows with null keys. A `receipt` is therefore committed with the data,
    so that an interrupted caller can use `find_existing_receipts` to check whether its merge was applied.
    """
    upsert.require_columns(df)
    if not upsert.newer_by:
        _merge(table, df, upsert, evolve, receipt)
        return
    with staged(
        latest_per_key(df, upsert.keys, upsert.newer_by, keep_null_keys=True),
        table.spark,
    ) as latest_df:
        _merge(table, latest_df, upsert, evolve, receipt)


def merge_in_order(
    table: Table,
    df: DataFrame,
    batch_column: str,
    batch_ids: Sequence[Any],
    upsert: Upsert,
    *,
    evolve: bool = False,
    receipts: Mapping[Any, str] | None = None,
) -> set[Any]:
    """Merge batches as if applied sequentially, and return the IDs of those rejected because of a conflict.

    `batch_ids` are values of `batch_column`. A Parquet table is rewritten once per `BATCHES_PER_PASS` batches, while a
    connector table merges each batch separately. `receipts` maps each batch ID to its receipt; see `merge`.
    """
    upsert.require_columns(df)
    rejected, receipts = set(batch_ids), receipts or {}
    if isinstance(table, ConnectorTable):
        for batch_id in batch_ids:
            with suppress(MergeConflictError):
                _merge(
                    table,
                    df.filter(null_safe_isin(batch_column, [batch_id])),
                    upsert,
                    evolve,
                    receipts.get(batch_id),
                )
                rejected.remove(batch_id)
        return rejected
    with table.writing():
        for group in batched(batch_ids, BATCHES_PER_PASS):
            group_df = df.filter(null_safe_isin(batch_column, group))
            batch_no = F.array_position(
                F.array(*map(literal, group)), column(batch_column)
            )
            group_receipts = [receipts.get(batch_id) for batch_id in group]
            rejected -= {
                group[n - 1]
                for n in _merge_numbered_batches(
                    table, group_df, batch_no, group_receipts, upsert, evolve
                )
            }
    return rejected


def upsert_latest(
    table: Table,
    df: DataFrame,
    keys: Sequence[str],
    newer_by: Sequence[str],
    *,
    evolve: bool = False,
) -> None:
    """Upsert the latest row for each key, unless the table has a newer one. Rows with a null key are dropped.

    These merges are idempotent and can be applied in any order. With `evolve`, any missing `newer_by` columns
    are added to the table, and rows that predate those columns are always treated as older.
    """
    if table.exists():
        if not evolve and (
            missing_columns := df.select(*columns(newer_by))
            .drop(*table.read().columns)
            .columns
        ):
            raise SchemaDriftError(
                f"the table has no column {', '.join(missing_columns)} to tell newer rows by"
            )
        df = df.select(*columns(dict.fromkeys([*table.read().columns, *newer_by])))
    # Deduplicate before taking the write lock, so that concurrent writers only serialize on the merge itself.
    with staged(latest_per_key(df, keys, newer_by), table.spark) as latest_df:
        _merge(table, latest_df, Upsert(keys, newer_by), evolve=True, receipt=None)


def roll_back_load(
    table: ParquetTable, history: History, load_id: Any, flag_column: str | None = None
) -> None:
    """Roll back one load in a table that holds the latest version of each key in `history`.

    Each row from `load_id` is restored to its key's previous version, or deleted if there is none. Rows from
    later loads are unaffected. `flag_column`, an existing table column, is set to true on the restored rows.
    """
    with table.writing():
        target_df = table.read()
        in_load = column(history.load_column).eqNullSafe(literal(load_id))
        restored_df = history.before(load_id, wanted=target_df.filter(in_load))
        if flag_column:
            restored_df = restored_df.withColumn(flag_column, F.lit(True))
        with staged(
            conform(
                restored_df, target_df.schema, new_columns="drop", fill_missing=False
            )
        ) as restored_df:
            affected = _collect_partitions(
                table, target_df.filter(in_load), restored_df
            )
            _rewrite_partitions(
                table,
                affected,
                table.read_partitions(affected)
                .filter(~in_load)
                .unionByName(restored_df),
            )


def _merge(
    table: Table, batch_df: DataFrame, upsert: Upsert, evolve: bool, receipt: str | None
) -> None:
    with table.writing():
        if not table.exists():
            table.replace(
                upsert.with_action(batch_df, "inserted"),
                properties=build_receipt_properties(table, [receipt]),
            )
        elif isinstance(table, ConnectorTable):
            _merge_by_connector(
                table,
                _conform_batch(table.read(), batch_df, upsert, evolve),
                upsert,
                receipt,
            )
        elif upsert.newer_by:
            _merge_if_newer(table, batch_df, upsert, evolve, receipt)
        elif not _merge_numbered_batches(
            table, batch_df, F.lit(1), [receipt], upsert, evolve
        ):
            raise _build_conflict_error(table)


def _build_conflict_error(table: Table) -> MergeConflictError:
    return MergeConflictError(f"a row of {table.name} is matched by several batch rows")


def _merge_by_connector(
    table: ConnectorTable, df: DataFrame, upsert: Upsert, receipt: str | None
) -> None:
    """Check for merge conflicts, then delegate the merge to the connector.

    The check is done here because each format reports conflicts differently. It only reads the table if the batch
    has duplicate keys.
    """
    keys = columns(upsert.keys)
    duplicates_df = (
        df.filter(all_not_null(upsert.keys))
        .groupBy(*keys)
        .agg(F.count("*").alias("_rows"))
        .filter("_rows > 1")
    )
    if (
        not duplicates_df.isEmpty()
        and not lookup(
            table.read().select(*keys), duplicates_df, upsert.keys, "left_semi"
        ).isEmpty()
    ):
        raise _build_conflict_error(table)
    table.merge(df, upsert, build_receipt_properties(table, [receipt]))


def _merge_numbered_batches(
    table: ParquetTable,
    df: DataFrame,
    batch_no: Column,
    receipts: Sequence[str | None],
    upsert: Upsert,
    evolve: bool,
) -> list[int]:
    """Merge one batch per entry in `receipts`, numbered from 1 by `batch_no`, and return the accepted batch numbers."""
    target_df = table.read() if table.exists() else df.limit(0)
    numbered_df = df.withColumn(BATCH_NO, batch_no.cast("bigint"))
    batches_df = _conform_batch(
        target_df, numbered_df, upsert, evolve, StructField(BATCH_NO, LongType())
    )
    target_df, batch_partitions = _read_merge_candidates(
        table, batches_df.drop(BATCH_NO), upsert
    )
    prefiltered_df = prefilter_by_keys(target_df, batches_df, upsert.keys)
    with ExitStack() as stack:

        def stage(keys_df: DataFrame) -> DataFrame:
            return stack.enter_context(staged(keys_df))

        shared_keys_df = stage(
            find_shared_keys(prefiltered_df, batches_df, upsert.keys, len(receipts))
        )
        result = check_batch_conflicts(shared_keys_df, len(receipts))
        if result.accepted:
            accepted_df = batches_df.filter(F.col(BATCH_NO).isin(result.accepted))
            affected = batch_partitions or _find_affected_partitions(
                table,
                target_df,
                shared_keys_df,
                accepted_df,
                upsert,
                has_rows=result.most_copies > 0,
            )
            target_df = _read_aligned_partitions(target_df, table, affected)
            # A partitioned write shuffles the batch anyway, so avoid an extra shuffle by key beforehand.
            merged_df = merge_batches(
                target_df,
                batches_df,
                shared_keys_df,
                result,
                upsert,
                stage if table.partition_columns else None,
            )
            _rewrite_partitions(
                table, affected, merged_df, [receipts[n - 1] for n in result.accepted]
            )
    return result.accepted


def _merge_if_newer(
    table: ParquetTable,
    latest_df: DataFrame,
    upsert: Upsert,
    evolve: bool,
    receipt: str | None,
) -> None:
    latest_df = _conform_batch(table.read(), latest_df, upsert, evolve)
    target_df, batch_partitions = _read_merge_candidates(table, latest_df, upsert)
    affected = batch_partitions or _find_affected_partitions(
        table, target_df, latest_df, latest_df, upsert
    )
    target_df = _read_aligned_partitions(target_df, table, affected)
    layout = table.layout_from(upsert.keys)
    if layout and not upsert.action_column and not has_hot_key(target_df, upsert.keys):
        merged_df = merge_by_partition(
            target_df,
            latest_df,
            upsert,
            layout.values(),
            table.even_buckets(upsert.keys, batch_partitions),
        )
        _rewrite_partitions(table, affected, merged_df, [receipt], layout)
    else:
        _rewrite_partitions(
            table, affected, merge_if_newer(target_df, latest_df, upsert), [receipt]
        )


def _read_merge_candidates(
    table: ParquetTable, batch_df: DataFrame, upsert: Upsert
) -> tuple[DataFrame, set[Partition] | None]:
    """Return the target rows that `batch_df` may match, and the partitions read (`None` for a full scan).

    The read is pruned to the batch's partitions if the merge keys determine them and there is no action column.
    """
    partition_keys, keys = (
        {name.lower() for name in names}
        for names in (table.deciding_columns, upsert.keys)
    )
    partitions = (
        _collect_partitions(table, batch_df)
        if partition_keys and partition_keys <= keys and not upsert.action_column
        else None
    )
    return _read_aligned_partitions(batch_df, table, partitions), partitions


def _read_aligned_partitions(
    batch_df: DataFrame, table: ParquetTable, partitions: set[Partition] | None
) -> DataFrame:
    """Read `partitions`, or the whole table if `None`, aligned to the schema of `batch_df`, including new columns."""
    if not table.exists():
        return batch_df.limit(0)
    target_df = (
        table.read() if partitions is None else table.read_partitions(partitions)
    )
    return conform(target_df, batch_df.schema, new_columns="drop")


def _conform_batch(
    target_df: DataFrame,
    batch_df: DataFrame,
    upsert: Upsert,
    evolve: bool,
    *extra_fields: StructField,
) -> DataFrame:
    schema = StructType(
        [
            *(
                field
                for field in target_df.schema
                if field.name != upsert.action_column
            ),
            *extra_fields,
        ]
    )
    return conform(
        batch_df,
        schema,
        new_columns="keep" if evolve else "drop",
        fill_missing=False,
        widen=True,
    )


def _find_affected_partitions(
    table: ParquetTable,
    target_df: DataFrame,
    keys_df: DataFrame,
    source_df: DataFrame,
    upsert: Upsert,
    has_rows: bool = False,
) -> set[Partition]:
    """Return the partitions that contain a key in `keys_df` or receive a row from `source_df`.

    Set `has_rows` if `source_df` is already known to be non-empty.
    """
    if not table.partition_columns:
        return (
            {()}
            if has_rows or upsert.action_column
            else _collect_partitions(table, source_df)
        )
    affected_df = (
        target_df
        if upsert.action_column
        else target_df.join(keys_df, list(upsert.keys), "left_semi")
    )
    return _collect_partitions(table, affected_df, source_df)


def _collect_partitions(table: ParquetTable, *dfs: DataFrame) -> set[Partition]:
    partitions_df = union_all(
        df.select(table.partition_of_row().alias("partition")) for df in dfs
    )
    if not table.partition_columns:
        return set() if partitions_df.isEmpty() else {()}
    return {tuple(partition) for (partition,) in partitions_df.distinct().collect()}


def _rewrite_partitions(
    table: ParquetTable,
    partitions: Collection[Partition],
    df: DataFrame,
    receipts: Sequence[str | None] = (),
    clustered_by: Collection[str] = (),
) -> None:
    if not table.exists():
        table.replace(df, properties=build_receipt_properties(table, receipts))
    elif partitions:
        write_options = {
            "clustered_by": clustered_by,
            "properties": build_receipt_properties(table, receipts),
        }
        table.replace(
            df,
            where=lambda partition: partition in partitions,
            among=partitions,
            **write_options,
        )
    else:
        table.add_missing_columns(df.schema)
