"""Run a folder of specs concurrently, skipping completed specs and retrying failed ones."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from concurrent.futures import FIRST_COMPLETED, ThreadPoolExecutor, wait
from dataclasses import dataclass, field
from time import sleep

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.errors import LoadError, SpecError, reported_as
from loadbay.plans.changed_files import load_folder_changes
from loadbay.plans.ledger import COMPLETED, FAILED, PROCESSING, Entry, Ledger
from loadbay.plans.load import Load
from loadbay.plans.spec import LoadSpec
from loadbay.sources import Secrets
from loadbay.sources.files import read_whole_files
from loadbay.sources.rejects import FILE
from loadbay.stamps import next_timestamp
from loadbay.tables import Warehouse

logger = logging.getLogger(__name__)


@dataclass
class SpecRun:
    """The execution state of one spec. `reason` is why it needs to run, or 'unchanged' if it doesn't."""

    config_path: str
    body: str = field(repr=False)
    hash: str
    reason: str
    load_id: int
    attempts: int = 0
    error: LoadError | None = None
    load: Load | None = field(default=None, repr=False)
    landed: DataFrame | None = field(default=None, repr=False)

    @property
    def status(self) -> str:
        return FAILED if self.error else COMPLETED

    @property
    def error_text(self) -> str | None:
        return self.error and f"{type(self.error).__name__}: {self.error}"

    def entry(self, status: str) -> Entry:
        return Entry(
            self.config_path,
            self.hash,
            status,
            self.load_id,
            self.error_text if status == FAILED else None,
        )


class SpecsFailedError(LoadError):
    """Raised when at least one spec fails. `runs` holds the results of all specs, including completed ones."""

    def __init__(self, runs: Sequence[SpecRun]) -> None:
        failed_paths = [run.config_path for run in runs if run.error]
        super().__init__(
            f"{len(failed_paths)} of {len(runs)} specs failed: {', '.join(failed_paths)}"
        )
        self.runs = runs


def read_spec_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read the YAML files in `folder` into a DataFrame with `config_path` and `body` columns."""
    files_df = read_whole_files(
        spark, {"path": folder, "options": {"pathGlobFilter": "*.{yml,yaml}"}}
    )
    return files_df.select(
        F.col(FILE).alias("config_path"), F.col("content").cast("string").alias("body")
    )


def _tracks_progress(body: str) -> bool:
    try:
        return LoadSpec.from_yaml(body).tracks_progress
    except SpecError:
        return False


@dataclass(frozen=True)
class SpecRunner:
    """Runs specs against a warehouse. Relative source paths are resolved against `source_folder`.

    Up to `workers` specs run concurrently. After each round, failed specs are retried, up to `attempts`
    total attempts, with exponential backoff that starts at `first_wait` seconds and doubles each round.
    Invalid specs are not retried because their content can't change between attempts.
    """

    warehouse: Warehouse
    ledger: Ledger
    source_folder: str | None = None
    secrets: Secrets | None = None
    workers: int = 5
    attempts: int = 4
    first_wait: float = 1.0

    def run(self, specs: DataFrame, *, skip_unchanged: bool = True) -> list[SpecRun]:
        """Run the pending specs in `specs` (columns `config_path` and `body`) and record each in the ledger.

        Specs that track their own progress, such as streams, always run.
        Failures are isolated per spec. If any spec fails, `SpecsFailedError` is raised after all have finished.
        """
        runs = self._plan(specs)
        pending = [
            run for run in runs if run.reason != "unchanged" or not skip_unchanged
        ]
        with ThreadPoolExecutor(self.workers) as pool:
            while pending:
                if attempts_made := pending[0].attempts:
                    sleep(self.first_wait * 2 ** (attempts_made - 1))
                self._attempt_all(pending, pool)
                pending = [run for run in pending if self._will_retry(run)]
        if any(run.error for run in runs):
            raise SpecsFailedError(runs)
        return runs

    def _plan(self, specs: DataFrame) -> list[SpecRun]:
        inputs_df = specs.select(
            F.col("config_path").alias("path"),
            "body",
            F.sha2("body", 256).alias("hash"),
        )
        runs = []
        for row in sorted(
            self.ledger.plan(inputs_df).collect(), key=lambda row: row.path
        ):
            # Reuse an unfinished load's ID so the rerun replaces any rows it already appended.
            load_id = (
                row.open_load_id if row.reason in ("failed", "interrupted") else None
            )
            reason = (
                "continued"
                if row.reason == "unchanged" and _tracks_progress(row.body)
                else row.reason
            )
            runs.append(
                SpecRun(
                    row.path, row.body, row.hash, reason, load_id or next_timestamp()
                )
            )
        return runs

    def _will_retry(self, run: SpecRun) -> bool:
        return (
            run.error is not None
            and not isinstance(run.error, SpecError)
            and run.attempts < self.attempts
        )

    def _attempt_all(self, runs: Sequence[SpecRun], pool: ThreadPoolExecutor) -> None:
        self.ledger.record(run.entry(PROCESSING) for run in runs)
        running = {
            pool.submit(
                inheritable_thread_target(self.warehouse.spark)(self._attempt), run
            )
            for run in runs
        }
        while running:
            done, running = wait(running, return_when=FIRST_COMPLETED)
            finished_runs = (future.result() for future in done)
            self.ledger.record(
                run.entry(run.status)
                for run in finished_runs
                if not self._will_retry(run)
            )

    def _attempt(self, run: SpecRun) -> SpecRun:
        run.attempts += 1
        run.error = None
        try:
            with reported_as(LoadError, "the load failed"):
                self._load(run)
        except LoadError as error:
            run.error = error
            level = logging.INFO if self._will_retry(run) else logging.ERROR
            logger.log(
                level,
                "%s failed in attempt %d: %s",
                run.config_path,
                run.attempts,
                error,
            )
        return run

    def _load(self, run: SpecRun) -> None:
        """Run a load or resume it from the failed stage, without rewriting rows already in the raw table."""
        if run.load is None:
            spec = LoadSpec.from_yaml(run.body)
            spec = spec.reading_from(self.source_folder) if self.source_folder else spec
            run.load = Load(self.warehouse, spec, self.secrets)
        if run.load.spec.is_stream:
            run.load.run()
        elif run.load.spec.is_incremental:
            load_folder_changes(run.load, self.ledger, run.hash)
        elif not run.load.is_merged(run.load_id):
            if run.landed is None:
                run.landed = run.load.land(run.load.read(), run.load_id)
            run.load.publish(run.landed, run.load_id)
