"""Write receipts: idempotency markers that are retained indefinitely to prevent duplicate writes.

Recent receipts are stored in a table property, so they are committed along with their rows. Before the property
grows too large, they are archived to the `<name>_receipts` table, and only then removed from the property. Each
receipt starts with its load ID, so a new load, whose ID exceeds every archived ID, can skip the archive lookup.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import functions as F

from loadbay.frames import create_small_dataframe
from loadbay.tables.parquet_table import ParquetTable
from loadbay.tables.table import Table

RECEIPTS_IN_PROPERTY = 50

_RECEIPTS_PROPERTY = "loadbay.mergeReceipts"
_MAX_ARCHIVED_LOAD_PROPERTY = "loadbay.greatestArchivedLoad"


def _get_archive_table(table: Table) -> ParquetTable:
    return ParquetTable(table.spark, f"{table.name}_receipts")


def _parse_load_id(receipt: str) -> int:
    return int(re.match("[0-9]*", receipt)[0] or 0)


def find_existing_receipts(table: Table, wanted: Iterable[str]) -> set[str]:
    """Return the receipts in `wanted` that are already recorded for the table."""
    wanted = set(wanted)
    # A write interrupted mid-commit already has its receipt; entering `writing()` completes that commit.
    with table.writing():
        properties = table.properties()
        existing = wanted.intersection(properties.get(_RECEIPTS_PROPERTY, "").split())
        if archive_candidates := [
            receipt
            for receipt in wanted - existing
            if _parse_load_id(receipt)
            <= int(properties.get(_MAX_ARCHIVED_LOAD_PROPERTY, -1))
        ]:
            existing |= {
                row.receipt
                for row in _get_archive_table(table)
                .read()
                .filter(F.col("receipt").isin(archive_candidates))
                .collect()
            }
    return existing


def build_receipt_properties(
    table: Table, receipts: Iterable[str | None]
) -> dict[str, str]:
    """Return the table properties that record `receipts`, archiving earlier receipts if the property is full.

    Each item may contain several space-separated receipts.
    """
    if not (new_receipts := list(filter(None, receipts))):
        return {}
    properties = table.properties()
    recent_receipts = properties.get(_RECEIPTS_PROPERTY, "").split()
    if len(recent_receipts) < RECEIPTS_IN_PROPERTY:
        return {_RECEIPTS_PROPERTY: " ".join(recent_receipts + new_receipts)}
    _get_archive_table(table).insert(
        create_small_dataframe(
            table.spark, zip(recent_receipts), "receipt string"
        ).coalesce(1)
    )
    max_load_id = max(
        int(properties.get(_MAX_ARCHIVED_LOAD_PROPERTY, 0)),
        *map(_parse_load_id, recent_receipts),
    )
    return {
        _RECEIPTS_PROPERTY: " ".join(new_receipts),
        _MAX_ARCHIVED_LOAD_PROPERTY: str(max_load_id),
    }
