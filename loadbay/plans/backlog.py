"""Backfill from a source that contains multiple daily batches, identified by `ingestion_date`.

The result is equivalent to loading the batches sequentially in date order, where a rejected batch changes
nothing and later batches still run. Internally, the batches share the raw write, rule evaluation and the
processed write, so loading many costs little more than loading a single batch of the same total size.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from itertools import batched, chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadbay.errors import LoadError, SourceError, SpecError, WriteError, reported_as
from loadbay.frames import create_small_dataframe
from loadbay.functions.columns import column, null_safe_isin
from loadbay.operators.distribution import is_small_scan
from loadbay.operators.rules import find_rejected_batches
from loadbay.operators.steps import has_window
from loadbay.plans.landing import (
    INGESTION_DATE,
    restore_source_rows,
    sanitize_partition_values,
)
from loadbay.plans.ledger import COMPLETED, FAILED, PROCESSING, Entry, Ledger
from loadbay.plans.load import Load
from loadbay.plans.spec import LOAD_ID, Target
from loadbay.sources.rejects import get_valid_rows
from loadbay.tables import Table, writes
from loadbay.tables.merging import merge_in_order
from loadbay.tables.receipts import find_existing_receipts, build_receipt_properties

# Called after each write with the layer ('raw' or 'processed') and the batch dates.
WriteListener = Callable[[str, Sequence[date]], None]

_MERGE_CONFLICT_ERROR = "the merge is refused: several batch rows match one stored row"
_CHANGED_AFTER_MERGE_ERROR = "the batch changed after it was merged, and merging it again would undo later batches"
_CHANGED_AFTER_APPEND_ERROR = (
    "the batch changed after it was appended, and its table can't replace those rows"
)

# Batches arrive sequentially, so each task of a large source reads few dates and can write them without a shuffle.
# Even if the dates are interleaved, this caps the number of files that each task writes.
_MAX_DAYS_WITHOUT_SHUFFLE = 16

logger = logging.getLogger(__name__)


def _load_id(day: date) -> int:
    return day.year * 10_000 + day.month * 100 + day.day


def _load_id_expr() -> Column:
    return F.expr(
        f"year({INGESTION_DATE}) * 10000 + month({INGESTION_DATE}) * 100 + day({INGESTION_DATE})"
    )


def _append_days(
    target: Target, df: DataFrame, days: Sequence[date], *, shuffle: bool
) -> None:
    writes.append_loads(
        target.table,
        df.filter(null_safe_isin(INGESTION_DATE, days)),
        _load_id_expr(),
        [_load_id(day) for day in days],
        evolve=target.evolve,
        clustered_by=[] if shuffle else [INGESTION_DATE, target.table.load_column],
    )


def _load_column(raw_table: Table) -> str:
    return raw_table.load_column or LOAD_ID


def _with_load_id(df: DataFrame, raw_table: Table) -> DataFrame:
    """Add the load ID as a regular column if the raw table isn't partitioned by load."""
    if writes.is_partitioned_by_load(raw_table):
        return df
    if _load_column(raw_table).lower() in map(str.lower, df.columns):
        raise WriteError(
            f"the rows have their own {_load_column(raw_table)}, by which {raw_table.name} tells its loads apart"
        )
    return df.withColumn(_load_column(raw_table), _load_id_expr().cast("bigint"))


def batch_sizes(df: DataFrame) -> dict[date, int]:
    """Return the row count of each batch, ordered by date."""
    row_counts = dict(df.groupBy(INGESTION_DATE).agg(F.count("*")).collect())
    if not all(type(day) is date for day in row_counts):
        raise SourceError(f"every row needs a date in {INGESTION_DATE}")
    return dict(sorted(row_counts.items()))


def batch_dates(df: DataFrame) -> list[date]:
    return list(batch_sizes(df))


class Backlog:
    """The daily batches of a load that appends to its raw table and appends to or merges into its processed table.

    Each batch is a separate load with its own ledger entries and its date as the load ID, such as 20260301.
    A completed batch is reprocessed when its row count changes, replacing its previous rows in the raw table and
    in an append-mode processed table. It is rejected instead if it was already merged, or if a table can't replace
    its rows because they were compacted or are stored through a connector.
    """

    def __init__(
        self, load: Load, ledger: Ledger, on_write: WriteListener | None = None
    ) -> None:
        if load.raw.mode != "append" or load.processed.mode not in ("append", "merge"):
            raise SpecError(
                "a backlog appends to the raw table, and appends to or merges into the processed one"
            )
        if load.processed.upsert.newer_by or load.spec.on_violation != "reject":
            raise SpecError(
                "a backlog is ordered by date and rejects whole batches: no newer_by, no quarantine"
            )
        self._load = load
        self._ledger = ledger
        self._on_write = on_write or (lambda layer, days: None)
        self._sizes: dict[date, int] = {}

    def catch_up(self, batches_per_step: int | None = None) -> dict[date, str]:
        """Load every batch not marked completed in the ledger, and return rejection reasons by batch date.

        `batches_per_step` limits the work lost to an interruption; a restart reruns the interrupted step.
        """
        source_df = self._load.read()
        self._sizes = batch_sizes(source_df)
        pending_days = self._not_completed(list(self._sizes))
        # Window functions must not span batches.
        step_size = (
            1
            if has_window(self._load.expressions())
            else batches_per_step or len(pending_days) or 1
        )
        rejections: dict[date, str] = {}
        for days in batched(pending_days, step_size):
            self._ledger.record(self._entry(day, PROCESSING) for day in days)
            raw_df, stale_days = self._land(source_df, days)
            if stale_days:
                rejections |= dict.fromkeys(stale_days, _CHANGED_AFTER_APPEND_ERROR)
                self._record_outcomes(stale_days, rejections)
            if fresh_days := [day for day in days if day not in stale_days]:
                rejections |= self.publish(raw_df, fresh_days)
        return rejections

    def publish(self, raw_df: DataFrame, days: Sequence[date]) -> dict[date, str]:
        """Publish the batches for `days` from raw rows, record each outcome, and return rejection reasons by date."""
        if not self._sizes.keys() >= set(days):
            self._sizes |= dict.fromkeys(days, 0) | batch_sizes(raw_df)
        receipts = {day: self._receipts(day) for day in days}
        committed = find_existing_receipts(
            self._load.processed.table, chain(*receipts.values())
        )
        pending_days = [day for day in days if committed.isdisjoint(receipts[day])]
        reason = (
            _CHANGED_AFTER_MERGE_ERROR
            if self._load.spec.merges
            else _CHANGED_AFTER_APPEND_ERROR
        )
        changed_batches = {
            day: reason
            for day in days
            if day not in pending_days and not committed.issuperset(receipts[day])
        }
        try:
            rejections = changed_batches | self._write_passing(
                raw_df.filter(null_safe_isin(INGESTION_DATE, pending_days)),
                pending_days,
            )
        except LoadError as error:
            self._record_outcomes(days, dict.fromkeys(days, str(error)))
            raise
        self._on_write("processed", days)
        self._record_outcomes(days, rejections)
        return rejections

    def _path(self, day: date) -> str:
        return f"{self._load.processed.name}/{day}"

    def _receipts(self, day: date) -> tuple[str, str]:
        """Return two receipts: one marking the batch as merged, and one that also records its row count."""
        merge_receipt = self._load.receipt(_load_id(day))
        return merge_receipt, f"{merge_receipt}#{self._sizes[day]}"

    def _hash(self, day: date) -> str:
        return f"{self._load.spec.digest()}#{self._sizes[day]}"

    def _entry(self, day: date, status: str, error: str | None = None) -> Entry:
        return Entry(self._path(day), self._hash(day), status, _load_id(day), error)

    def _record_outcomes(
        self, days: Sequence[date], rejections: Mapping[date, str]
    ) -> None:
        statuses = {day: FAILED if day in rejections else COMPLETED for day in days}
        self._ledger.record(
            self._entry(day, status, rejections.get(day))
            for day, status in statuses.items()
        )
        for day, error in sorted(rejections.items()):
            logger.warning("batch %s is rejected: %s", self._path(day), error)

    def _not_completed(self, days: Sequence[date]) -> list[date]:
        if self._ledger.is_blank():
            return list(days)
        inputs = ((day, self._path(day), self._hash(day)) for day in days)
        plan_df = self._ledger.plan(
            create_small_dataframe(
                self._load.warehouse.spark, inputs, "day date, path string, hash string"
            )
        )
        return sorted(row.day for row in plan_df.collect() if row.due)

    def _land(
        self, df: DataFrame, days: Sequence[date]
    ) -> tuple[DataFrame, list[date]]:
        """Append batches to the raw table. Return the valid rows and the dates whose stale rows can't be replaced."""
        raw = self._load.raw
        with reported_as(SourceError, "the batches can't be landed"):
            existing_receipts = find_existing_receipts(
                raw.table, (writes.settled_receipt(_load_id(day)) for day in days)
            )
            shuffle = len(days) > _MAX_DAYS_WITHOUT_SHUFFLE or is_small_scan(df)
            _append_days(
                raw,
                _with_load_id(sanitize_partition_values(df, raw.table), raw.table),
                days,
                shuffle=shuffle,
            )
        self._on_write("raw", days)
        raw_df = raw.table.read().filter(
            column(_load_column(raw.table)).isin([_load_id(day) for day in days])
        )
        row_counts = batch_sizes(raw_df) if existing_receipts else self._sizes
        return get_valid_rows(restore_source_rows(raw_df, df.columns)), [
            day for day in days if row_counts.get(day) != self._sizes[day]
        ]

    def _write_passing(
        self, raw_df: DataFrame, days: Sequence[date]
    ) -> dict[date, str]:
        target = self._load.processed
        with self._load.transformed(raw_df) as df:
            rejections = find_rejected_batches(
                df, self._load.spec.validations, INGESTION_DATE
            )
            valid_days = [day for day in days if day not in rejections]
            receipts = {day: " ".join(self._receipts(day)) for day in valid_days}
            with reported_as(WriteError, "the processed table can't be written"):
                if target.mode == "append":
                    _append_days(target, df, valid_days, shuffle=False)
                    if not writes.is_partitioned_by_load(target.table):
                        target.table.set_properties(
                            build_receipt_properties(target.table, receipts.values())
                        )
                    return rejections
                conflicting_days = merge_in_order(
                    target.table,
                    df,
                    INGESTION_DATE,
                    valid_days,
                    target.upsert,
                    evolve=target.evolve,
                    receipts=receipts,
                )
        return rejections | dict.fromkeys(conflicting_days, _MERGE_CONFLICT_ERROR)
