"""Idempotent sinks for writing micro-batches to tables.

All state lives in the target tables. There is no watermark, so late data is never dropped, and no
state store that would have to retain every id.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadbay.functions.columns import column, columns, null_safe_isin
from loadbay.operators.joins import prefilter_by_keys
from loadbay.streaming.batches import consolidate_earlier_batches
from loadbay.tables import Table, writes

_LAST_COUNTED_LOAD_PROPERTY = "loadbay.lastCountedLoad"


def get_new_rows(
    table: Table, batch_df: DataFrame, load_id: int, id_column: str, day_column: str
) -> DataFrame:
    """Deduplicate `batch_df` and exclude ids that another load has already written to the table.

    Rows with the same integer id must be exact duplicates. They therefore fall in the same day
    partition, so only this batch's day partitions and id range are scanned.
    """
    new_df = batch_df.distinct()
    if table.exists():
        ids = column(id_column)
        min_id, max_id, days = batch_df.select(
            F.min(ids), F.max(ids), F.collect_set(column(day_column))
        ).first()
        in_batch_range = null_safe_isin(day_column, days) & ids.between(
            F.lit(min_id), F.lit(max_id)
        )
        existing_df = table.read().filter(
            in_batch_range & (column(table.load_column) != load_id)
        )
        new_df = new_df.join(
            prefilter_by_keys(existing_df.select(ids), batch_df, [id_column]),
            id_column,
            "left_anti",
        )
    return new_df


def append_new_rows(
    table: Table, batch_df: DataFrame, load_id: int, id_column: str, day_column: str
) -> None:
    """Append the result of `get_new_rows`, so each id is stored exactly once even if it is redelivered."""
    writes.append(
        table, get_new_rows(table, batch_df, load_id, id_column, day_column), load_id
    )
    consolidate_earlier_batches(load_id, table)


def increment_counters(
    table: Table, increments_df: DataFrame, load_id: int, keys: Sequence[str]
) -> None:
    """Add `increments_df` to a table with one row of counters per key.

    The last applied load id is stored as a table property, so a replay of that load is skipped.
    """
    with table.writing():
        if table.properties().get(_LAST_COUNTED_LOAD_PROPERTY) != str(load_id):
            df = (
                table.read().unionByName(increments_df)
                if table.exists()
                else increments_df
            )
            totals = (
                F.sum(column(name)).alias(name) for name in df.drop(*keys).columns
            )
            table.replace(
                df.groupBy(*columns(keys)).agg(*totals),
                properties={_LAST_COUNTED_LOAD_PROPERTY: str(load_id)},
            )
