"""Incremental loading of files that are new, changed or not yet successfully loaded."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable
from contextlib import ExitStack
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadbay.errors import LoadError, SourceError, SpecError, reported_as
from loadbay.folders import staged
from loadbay.functions.columns import quote_name
from loadbay.operators.files import fingerprint
from loadbay.plans.ledger import COMPLETED, FAILED, PROCESSING, Ledger, current_states
from loadbay.plans.load import Load
from loadbay.sources.files import list_files, many_files_per_task
from loadbay.sources.registry import parse_files
from loadbay.sources.rejects import FILE
from loadbay.stamps import next_timestamp
from loadbay.tables import Table, writes

FILES_PER_LOAD = 100_000

_PORTION = "portion"


def load_changed_files(load: Load, files_df: DataFrame, ledger: Ledger) -> int:
    """Load the files in `files_df` (`path`, `content`) that the ledger reports as pending, and return their count.

    The files form a new load and are marked completed only after their rows are written. In append-mode tables,
    each file replaces only its own rows from previous loads, matched on `path_column`. Without that column, only
    rows from incomplete loads are replaced. Files already merged by an interrupted run are just marked completed.
    """

    def read_files(pending_df: DataFrame) -> DataFrame:
        return parse_files(
            files_df.join(pending_df, "path", "left_semi"), load.spec.source
        )

    return _load_pending_files(
        load,
        fingerprint(files_df.select("path", F.col("path").alias("file"), "content")),
        read_files,
        ledger,
    )


def load_folder_changes(
    load: Load, ledger: Ledger, spec_hash: str | None = None
) -> None:
    """Like `load_changed_files`, but list a file source's directory and open only the pending files.

    A file is pending unless its size, modification time and spec all match its last completed load.
    Large listings are loaded in chunks of about `FILES_PER_LOAD` files, in path order.
    """
    if load.spec.source["type"] != "file" or load.processed.mode not in (
        "append",
        "merge",
    ):
        raise SpecError(
            "an incremental load reads files, and appends to or merges into its processed table"
        )
    with reported_as(SourceError, "the folder can't be listed"):
        listing_df = list_files(load.warehouse.spark, load.spec.source)
    file_signature = F.concat_ws(
        " ",
        "length",
        F.unix_micros("modified_at"),
        F.lit(spec_hash or load.spec.digest()),
    )
    digest = F.sha2(file_signature, 256)
    # Multiple specs may read the same directory, so the ledger key includes the target table.
    ledger_key = F.concat(F.lit(f"{load.processed.name} < "), "full_path")
    inputs_df = listing_df.select(
        ledger_key.alias("path"),
        F.col(FILE).alias("file"),
        "full_path",
        digest.alias("hash"),
    )

    def read_files(pending_df: DataFrame) -> DataFrame:
        return load.read(
            only_files=[path for (path,) in pending_df.select("full_path").collect()]
        )

    with many_files_per_task(load.warehouse.spark):
        _load_pending_files(load, inputs_df, read_files, ledger, FILES_PER_LOAD)


def _load_pending_files(
    load: Load,
    inputs_df: DataFrame,
    read_files: Callable[[DataFrame], DataFrame],
    ledger: Ledger,
    most: int | None = None,
) -> int:
    with ExitStack() as stack:
        # Concurrent specs share the ledger, so one must not compact its files while another is reading them.
        with ledger.table.writing():
            pending_df = stack.enter_context(
                staged(
                    ledger.plan(inputs_df).filter("due").withColumn(_PORTION, F.lit(0))
                )
            )
        pending_count, open_load_ids = pending_df.select(
            F.count("*"), F.collect_set("open_load_id")
        ).first()
        if merged_load_ids := [
            load_id for load_id in open_load_ids if load.is_merged(load_id)
        ]:
            states_df = current_states(ledger.entries()).filter(
                F.col("load_id").isin(merged_load_ids)
            )
            ledger.record_all(states_df.withColumn("status", F.lit(COMPLETED)))
            _load_pending_files(load, inputs_df, read_files, ledger, most)
        elif pending_count:
            chunk_ids = [0]
            if most and pending_count > most:
                # Each path range overlaps few previous loads, which avoids rewriting all of them for every chunk.
                partitioned_df = pending_df.repartitionByRange(
                    ceil(pending_count / most), "path"
                )
                pending_df = stack.enter_context(
                    staged(partitioned_df.withColumn(_PORTION, F.spark_partition_id()))
                )
                chunk_ids = sorted(
                    chunk_id
                    for (chunk_id,) in pending_df.select(_PORTION).distinct().collect()
                )
            previous_loads = _find_previous_loads(pending_df, ledger)
            for chunk_id in chunk_ids:
                _load_files(
                    load,
                    pending_df.filter(F.col(_PORTION) == chunk_id),
                    read_files,
                    ledger,
                    previous_loads[chunk_id],
                )
    return pending_count


def _load_files(
    load: Load,
    due: DataFrame,
    read_files: Callable[[DataFrame], DataFrame],
    ledger: Ledger,
    previous_loads: dict[int, bool],
) -> None:
    load_id = next_timestamp()

    def record_status(status: str, error: str | None = None) -> None:
        status_columns = {
            "status": F.lit(status),
            "load_id": F.lit(load_id),
            "error": F.lit(error).cast("string"),
        }
        ledger.record_all(due.withColumns(status_columns))

    record_status(PROCESSING)
    try:
        # The reader can't infer any columns if every file is empty.
        if (
            (source_df := read_files(due))
            .drop(load.spec.source.get("path_column", ""))
            .columns
        ):
            load.ingest(source_df, load_id)
    except LoadError as error:
        incomplete_loads = {
            prev_id: False
            for prev_id, is_completed in previous_loads.items()
            if not is_completed
        }
        _delete_previous_rows(
            load.raw.table, load.spec.source.get("path_column"), due, incomplete_loads
        )
        record_status(FAILED, str(error))
        raise
    for table in (load.raw.table, load.processed.table, load.quarantine):
        _delete_previous_rows(
            table, load.spec.source.get("path_column"), due, previous_loads
        )
    record_status(COMPLETED)


def _find_previous_loads(due: DataFrame, ledger: Ledger) -> dict[int, dict[int, bool]]:
    """Return `{chunk_id: {load_id: is_completed}}` for previous loads that included any of a chunk's files."""
    previous_loads = defaultdict(dict)
    if ledger.table.exists():
        with ledger.table.writing():
            entries_df = (
                ledger.table.read()
                .join(due.select("path", _PORTION), "path")
                .filter("load_id IS NOT NULL")
            )
            loads_df = entries_df.groupBy(_PORTION, "load_id").agg(
                F.bool_or(F.col("status") == COMPLETED)
            )
            for chunk_id, load_id, is_completed in loads_df.collect():
                previous_loads[chunk_id][load_id] = is_completed
    return previous_loads


def _delete_previous_rows(
    table: Table,
    path_column: str | None,
    due: DataFrame,
    previous_loads: dict[int, bool],
) -> None:
    if not (previous_loads and table.exists() and writes.is_partitioned_by_load(table)):
        return
    existing_df = writes.read_loads(table, previous_loads)
    if path_column in existing_df.columns:
        retained_df = existing_df.join(
            due, existing_df[quote_name(path_column)] == due["file"], "left_anti"
        )
        writes.replace_loads(
            table, retained_df, list(previous_loads), clustered_by=[table.load_column]
        )
    else:
        writes.replace_loads(
            table,
            existing_df.limit(0),
            [load_id for load_id in previous_loads if not previous_loads[load_id]],
        )
