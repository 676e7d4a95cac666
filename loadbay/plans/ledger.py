"""The ledger: an append-only table that tracks the processing status of each input (a spec, file or batch).

An entry has `entry_id`, `path`, `hash`, `status`, `recorded_at`, `error`, and the `load_id` under which
the input's rows were written. An input's current state is its latest entry by `recorded_at`, then `entry_id`.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadbay.frames import create_small_dataframe
from loadbay.functions.casts import epoch_to_timestamp_ntz
from loadbay.operators.history import latest_per_key
from loadbay.operators.joins import lookup
from loadbay.stamps import next_timestamp
from loadbay.tables import Warehouse, writes
from loadbay.tables.maintenance import consolidate_loads_if_needed

PROCESSING = "processing"
COMPLETED = "completed"
FAILED = "failed"

_ENTRY_ORDER = ["recorded_at", "entry_id"]
_ENTRY_SCHEMA = "path string, hash string, status string, load_id bigint, error string"


class Entry(NamedTuple):
    path: str
    hash: str
    status: str
    load_id: int | None = None
    error: str | None = None


def current_states(entries_df: DataFrame) -> DataFrame:
    """Return the latest entry for each path."""
    return latest_per_key(entries_df, ["path"], _ENTRY_ORDER)


def plan_inputs(inputs_df: DataFrame, entries_df: DataFrame) -> DataFrame:
    """Add `due` and `reason` columns to `inputs_df` (`path`, `hash`), showing which inputs need loading and why.

    An input is due if it is 'new', 'changed', 'failed' or 'interrupted', and skipped if 'unchanged' (completed
    with the same hash). `open_load_id` identifies an incomplete attempt that may have already written rows.
    """
    load_id = (
        F.col("load_id")
        if "load_id" in entries_df.columns
        else F.lit(None).cast("bigint")
    )
    projected_df = entries_df.select(
        "path", "hash", "status", *_ENTRY_ORDER, load_id.alias("load_id")
    )
    states_df = current_states(projected_df).select(
        "path", F.struct("hash", "status", "load_id").alias("_state")
    )
    state = F.col("_state")
    reason = (
        F.when(state.isNull(), "new")
        .when(state["hash"] != F.col("hash"), "changed")
        .when(state["status"] == COMPLETED, "unchanged")
        .when(state["status"] == FAILED, "failed")
        .otherwise("interrupted")
    )
    open_load_id = F.when(state["status"] != COMPLETED, state["load_id"])
    plan_columns = {
        "reason": reason,
        "due": reason != "unchanged",
        "open_load_id": open_load_id,
    }
    return (
        inputs_df.join(states_df, "path", "left")
        .withColumns(plan_columns)
        .drop("_state")
    )


def state_report(entries_df: DataFrame) -> DataFrame:
    """Return each input's current state, with `last_completed_at` and the `open_attempts` started since then."""
    sort_key = F.struct(*_ENTRY_ORDER)
    status = F.col("status")
    last_success_df = (
        entries_df.filter(status == COMPLETED)
        .groupBy("path")
        .agg(F.max(sort_key).alias("_success"))
    )
    is_open_attempt = (status == PROCESSING) & (
        F.col("_success").isNull() | (sort_key > F.col("_success"))
    )
    return (
        lookup(entries_df, last_success_df, ["path"])
        .groupBy("path")
        .agg(
            F.max_by(
                F.struct("hash", "status", "recorded_at", "error"), sort_key
            ).alias("_state"),
            F.max("_success.recorded_at").alias("last_completed_at"),
            F.count_if(is_open_attempt).alias("open_attempts"),
        )
        .select("path", "_state.*", "last_completed_at", "open_attempts")
    )


def failure_report(entries_df: DataFrame) -> DataFrame:
    """Aggregate failures by `error_kind`, the error message up to its first colon or line break.

    `inputs` counts the inputs that ever failed with that error, and `still_failing` those whose latest entry did.
    """
    classified_df = entries_df.select(
        "path",
        "status",
        *_ENTRY_ORDER,
        F.regexp_extract("error", r"^[^:\r\n]*", 0).alias("error_kind"),
    )
    has_failed = F.col("status") == FAILED
    failures_df = classified_df.filter(has_failed).withColumn("_is_state", F.lit(False))
    current_failures_df = (
        current_states(classified_df)
        .filter(has_failed)
        .withColumn("_is_state", F.lit(True))
    )
    return (
        failures_df.unionByName(current_failures_df)
        .groupBy("error_kind")
        .agg(
            F.count_if(~F.col("_is_state")).alias("failures"),
            F.count_distinct("path").alias("inputs"),
            F.count_if("_is_state").alias("still_failing"),
            F.max("recorded_at").alias("last_failed_at"),
        )
    )


class Ledger:
    """The ledger table of a warehouse. `earlier_entries` supplies prior history from an external log."""

    def __init__(
        self,
        warehouse: Warehouse,
        name: str = "ops.ledger",
        earlier_entries: DataFrame | None = None,
    ):
        self.table = warehouse.table(name, load_column="entry_id")
        self._earlier_entries = earlier_entries
        self._last_stamp: int | None = None

    def is_blank(self) -> bool:
        return self._earlier_entries is None and not self.table.exists()

    def entries(self) -> DataFrame:
        schema = f"{_ENTRY_SCHEMA}, recorded_at timestamp_ntz, entry_id bigint"
        entries_df = (
            self.table.read()
            if self.table.exists()
            else create_small_dataframe(self.table.spark, [], schema)
        )
        if self._earlier_entries is None:
            return entries_df
        return entries_df.unionByName(self._earlier_entries, allowMissingColumns=True)

    def plan(self, inputs_df: DataFrame) -> DataFrame:
        """See `plan_inputs`."""
        return plan_inputs(inputs_df, self.entries())

    def runs_of_loads(self, job_path: str) -> DataFrame:
        """Map each `load_id` to the 1-based `run_no` that last completed it. A run ends when `job_path` completes."""
        completed_df = self.entries().filter(F.col("status") == COMPLETED)
        run_end_times = (
            completed_df.filter(F.col("path") == job_path)
            .agg(F.collect_list("recorded_at"))
            .scalar()
        )
        loads_df = (
            completed_df.groupBy("load_id")
            .agg(F.max("recorded_at").alias("loaded_at"))
            .withColumn("ends", run_end_times)
        )
        return loads_df.selectExpr(
            "load_id",
            "1 + size(filter(ends, ended_at -> ended_at < loaded_at)) AS run_no",
        )

    def record_all(self, entries_df: DataFrame) -> None:
        """Atomically append `entries_df`, which must have the fields of `Entry` and one row per path."""
        with self.table.writing():
            if self._last_stamp is None and not self.is_blank():
                max_timestamp_sql = "timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01', max(recorded_at))"
                self._last_stamp = (
                    self.entries().selectExpr(max_timestamp_sql).first()[0]
                )
            # New entries must sort after existing ones, even if this machine's clock is behind.
            self._last_stamp = next_timestamp(after=self._last_stamp or 0)
            recorded_at = epoch_to_timestamp_ntz(
                "MICROSECOND", F.lit(self._last_stamp)
            ).alias("recorded_at")
            writes.append(
                self.table,
                entries_df.select(*Entry._fields, recorded_at),
                self._last_stamp,
            )
            # Compaction changes `entry_id`, but ordering is unaffected because each write has a unique `recorded_at`.
            consolidate_loads_if_needed(self.table, lambda _: True)

    def record(self, entries: Iterable[Entry]) -> None:
        """Append a small in-memory collection of entries using `record_all`."""
        if entries := list(entries):
            self.record_all(
                create_small_dataframe(
                    self.table.spark, entries, _ENTRY_SCHEMA
                ).coalesce(1)
            )
