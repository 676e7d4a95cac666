"""Create, overwrite and append to tables.

Every write creates the table if it doesn't exist. After that, its schema is enforced: columns are matched by
name, missing columns are filled with null, and new columns or changed types are rejected before any row is
written. With `evolve`, new columns are added to the table and narrower input types are widened to match it.
"""

from __future__ import annotations

import logging
from collections.abc import Collection, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadbay.errors import TableExistsError, WriteError
from loadbay.functions.columns import column
from loadbay.operators.schemas import conform
from loadbay.stamps import next_timestamp
from loadbay.tables.parquet_table import ParquetTable
from loadbay.tables.receipts import find_existing_receipts, build_receipt_properties
from loadbay.tables.table import Table

logger = logging.getLogger(__name__)


def _conform_to_table(table: Table, rows: DataFrame, evolve: bool) -> DataFrame:
    if not table.exists():
        return rows
    return conform(
        rows,
        table.read().schema,
        new_columns="keep" if evolve else "refuse",
        widen=evolve,
    )


def create(
    table: Table,
    rows: DataFrame,
    *,
    ignore_existing: bool = False,
    clustered_by: Collection[str] = (),
) -> bool:
    """Create the table from `rows` and return True.

    If it already exists, raise `TableExistsError`, or return False when `ignore_existing` is set.
    """
    with table.writing():
        if not table.exists():
            table.replace(rows, clustered_by=clustered_by)
            return True
    if not ignore_existing:
        raise TableExistsError(f"table {table.name} already exists")
    return False


def overwrite(
    table: Table,
    rows: DataFrame,
    *,
    evolve: bool = False,
    clustered_by: Collection[str] = (),
) -> None:
    """Replace all rows of the table, including those in partitions that `rows` doesn't touch."""
    with table.writing():
        table.replace(_conform_to_table(table, rows, evolve), clustered_by=clustered_by)


def is_partitioned_by_load(table: Table) -> bool:
    """Return whether the table is partitioned by its load column. Parquet tables created by an append always are."""
    return table.load_column in table.partition_columns


def append(
    table: Table,
    rows: DataFrame,
    load_id: int | None = None,
    *,
    evolve: bool = False,
    clustered_by: Collection[str] = (),
) -> None:
    """Append `rows` under `load_id`, generating a new ID by default; see `append_loads`."""
    load_id = next_timestamp() if load_id is None else load_id
    append_loads(
        table,
        rows,
        F.lit(load_id),
        [load_id],
        evolve=evolve,
        clustered_by=[*clustered_by, table.load_column],
    )


def append_loads(
    table: Table,
    rows: DataFrame,
    load_id_expr: Column,
    load_ids: Collection[int],
    *,
    evolve: bool = False,
    clustered_by: Collection[str] = (),
) -> None:
    """Append the rows for `load_ids` in a single write, without deduplicating them.

    If the table is partitioned by load, existing rows for those loads are replaced, so retries are
    idempotent. If a load's rows can't be identified, because the table isn't partitioned by load or
    the load has been compacted, the retry is skipped.
    """
    with table.writing():
        existing_receipts = find_existing_receipts(
            table, map(settled_receipt, load_ids)
        )
        if finalized_ids := [
            load_id
            for load_id in load_ids
            if settled_receipt(load_id) in existing_receipts
        ]:
            logger.warning(
                "%s already holds the loads %s, which are left as they are",
                table.name,
                finalized_ids,
            )
            rows, load_ids = rows.filter(~load_id_expr.isin(finalized_ids)), set(
                load_ids
            ) - set(finalized_ids)
            if not load_ids:
                return
        if not is_partitioned_by_load(table):
            table.insert(_conform_to_table(table, rows, evolve), clustered_by)
            table.set_properties(
                build_receipt_properties(table, map(settled_receipt, load_ids))
            )
            return
        if table.load_column.lower() in map(str.lower, rows.columns):
            raise WriteError(
                f"the rows have their own {table.load_column}; give {table.name} another load_column"
            )
        rows_with_load_id = rows.withColumn(
            table.load_column, load_id_expr.cast("bigint")
        )
        replace_loads(
            table,
            _conform_to_table(table, rows_with_load_id, evolve),
            load_ids,
            clustered_by=clustered_by,
        )


def settled_receipt(load_id: int) -> str:
    """Return the receipt that marks an appended load as finalized, meaning its rows can no longer be replaced."""
    return f"{load_id}@settled"


def replace_loads(
    table: ParquetTable, rows: DataFrame, load_ids: Collection[int], **write_options
) -> None:
    """Overwrite the partitions for `load_ids` with `rows`, which must include the load column.

    Only the partitions for those loads are fetched from the catalog.
    """
    with table.writing():
        load_index = table.partition_columns.index(table.load_column)
        target_ids = set(map(str, load_ids))
        lookup_ids = target_ids if table.exists() else ()
        existing = [
            partition
            for load_id in lookup_ids
            for partition in table.partitions({table.load_column: load_id})
        ]
        table.replace(
            rows,
            where=lambda partition: partition[load_index] in target_ids,
            among=existing,
            **write_options,
        )


def list_load_ids(table: ParquetTable) -> list[int]:
    """Return the sorted IDs of the loads that have rows in the table, which must be partitioned by load."""
    load_index = table.partition_columns.index(table.load_column)
    return sorted(
        {
            int(partition[load_index])
            for partition in table.partitions()
            if partition[load_index]
        }
    )


def read_loads(table: Table, load_ids: Iterable[int]) -> DataFrame:
    """Read the rows appended under `load_ids`, pruning all other partitions."""
    return table.read().filter(column(table.load_column).isin(list(load_ids)))
