"""Land source data in the raw table and read the same rows back.

All downstream stages read the raw table, so the source is read once and changes to it can't affect a running load.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadbay.folders import Materializer, materialize
from loadbay.functions import casts
from loadbay.functions.columns import column, literal
from loadbay.plans.spec import LOAD_ID, Target
from loadbay.tables import Table, writes
from loadbay.tables.catalog import NULL_PARTITION

INGESTION_DATE = "ingestion_date"

_MAX_FOLDER_NAME_LENGTH = 255


def _original_value_column(name: str) -> str:
    return f"_{name}_as_read"


def _accepts_column(table: Table, name: str) -> bool:
    return not table.exists() or name in table.read().columns


def _is_invalid_partition_value(name: str) -> Column:
    value = column(name)
    escaped_length = F.length(F.url_encode(F.translate(value, "*", "%")))
    is_invalid = value.isin("", NULL_PARTITION) | value.contains("\0")
    is_invalid |= escaped_length >= _MAX_FOLDER_NAME_LENGTH - 3 * len(name.encode())
    if name.lower() == INGESTION_DATE:
        is_invalid |= casts.parse_text(value, "date", casts.DATE_PATTERN).isNull()
    return is_invalid


def sanitize_partition_values(
    df: DataFrame, table: Table, *, evolve: bool = False
) -> DataFrame:
    """Move partition values that aren't valid directory names, such as empty or overlong strings, to a backup column.

    Malformed `ingestion_date` values are also moved, since each would create its own partition. An existing table
    that lacks the backup column gains it only with `evolve`, and only if an invalid value is present.
    """
    partition_columns = {name.lower() for name in table.partition_columns}
    for name in (
        name
        for name, dtype in df.dtypes
        if name.lower() in partition_columns and dtype == "string"
    ):
        value = column(name)
        is_invalid = _is_invalid_partition_value(name)
        if (
            _accepts_column(table, _original_value_column(name))
            or evolve
            and not df.filter(is_invalid).isEmpty()
        ):
            df = df.withColumns(
                {
                    _original_value_column(name): F.when(is_invalid, value),
                    name: F.when(~is_invalid, value),
                }
            )
    return df


def restore_source_rows(raw_df: DataFrame, source_columns: Sequence[str]) -> DataFrame:
    """Recover the source rows from raw rows by restoring sanitized partition values and dropping audit columns."""
    backup_columns = {
        name: _original_value_column(name)
        for name in source_columns
        if _original_value_column(name) in raw_df.columns
    }
    restored_df = raw_df.withColumns(
        {
            name: F.coalesce(column(backup), column(name))
            for name, backup in backup_columns.items()
        }
    )
    return restored_df.select(*(column(name).alias(name) for name in source_columns))


def land(
    df: DataFrame,
    raw: Target,
    load_id: int,
    ingestion_date: date,
    materializer: Materializer = materialize,
) -> DataFrame:
    """Write `df` to the raw table without validation, and return the rows as stored.

    The audit columns `load_id` and `ingestion_date` are added unless the source already has them.
    In append mode, rerunning a load replaces only that load's rows. If the table can't distinguish this
    load's rows from existing ones, they are returned from a copy created by `materializer`.
    """
    table, source_columns = raw.table, df.columns
    appends_by_load = raw.mode == "append" and writes.is_partitioned_by_load(table)
    needs_materialization = (
        raw.mode in ("append", "merge", "ignore")
        and not appends_by_load
        and table.exists()
    )
    if needs_materialization:
        df = materializer(df)

    audit_columns = {INGESTION_DATE: literal(ingestion_date)} | (
        {} if appends_by_load else {LOAD_ID: F.lit(load_id).cast("bigint")}
    )
    source_names = {name.lower() for name in source_columns}
    audit_columns = {
        name: value
        for name, value in audit_columns.items()
        if name not in source_names and _accepts_column(table, name)
    }
    raw.write(
        sanitize_partition_values(df, table).withColumns(audit_columns),
        load_id,
        clustered_by=audit_columns,
    )

    if needs_materialization:
        return df
    raw_df = writes.read_loads(table, [load_id]) if appends_by_load else table.read()
    return restore_source_rows(raw_df, source_columns)
