"""Error handling for corrupt files and malformed records.

Readers emit one row per read error, with `_error` set and all data columns null. Error rows stay in the
same DataFrame as the valid rows until those are stored, so the input is decoded only once.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadbay.errors import SourceError
from loadbay.tables import Table, writes

FILE = "_file"
ERROR = "_error"
RECORD = "_record"

_MAX_LOGGED_ERRORS = 20

logger = logging.getLogger(__name__)


def get_metadata_columns(df: DataFrame) -> list[str]:
    """Return the columns that every reader step propagates: the file path and, if present, the read error."""
    return [name for name in (FILE, ERROR) if name in df.columns]


def get_upstream_error(df: DataFrame) -> Column:
    """Return the read error from an upstream step such as decryption, or null if there is none."""
    return F.col(ERROR) if ERROR in df.columns else F.lit(None).cast("string")


def _has_error_columns(df: DataFrame) -> bool:
    """Check for both reader metadata columns. Either one on its own is treated as source data."""
    return {FILE, ERROR} <= set(df.columns)


def get_valid_rows(df: DataFrame) -> DataFrame:
    return (
        df.filter(F.col(ERROR).isNull()).drop(FILE, ERROR, RECORD)
        if _has_error_columns(df)
        else df
    )


def get_read_errors(df: DataFrame) -> DataFrame:
    """Return the `path` and `error` of each read error, plus the raw `record` for record-level errors."""
    record = F.col(RECORD) if RECORD in df.columns else F.lit(None).cast("string")
    return df.filter(F.col(ERROR).isNotNull()).select(
        F.col(FILE).alias("path"), F.col(ERROR).alias("error"), record.alias("record")
    )


def fail_on_read_errors(materialized_df: DataFrame) -> DataFrame:
    """Return the valid rows, or raise a `SourceError` naming an affected file if there are any read errors."""
    if _has_error_columns(materialized_df) and (
        first := get_read_errors(materialized_df).select("path", "error").first()
    ):
        raise SourceError(f"{first.path}: {first.error}")
    return get_valid_rows(materialized_df)


def quarantine_read_errors(
    materialized_df: DataFrame, rejects_table: Table, load_id: int
) -> DataFrame:
    """Append read errors to `rejects_table`, log the first few, and return the valid rows."""
    if _has_error_columns(materialized_df):
        writes.append(
            rejects_table,
            rejects_table.rebalanced(get_read_errors(materialized_df)),
            load_id,
        )
        samples = (
            writes.read_loads(rejects_table, [load_id])
            .select("path", "error")
            .orderBy("path")
            .take(_MAX_LOGGED_ERRORS)
        )
        for path, error in dict.fromkeys(samples):
            logger.warning(
                "%s: %s (all read errors are in %s)", path, error, rejects_table.name
            )
    return get_valid_rows(materialized_df)
