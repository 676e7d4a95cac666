"""Run the retail YAML load specs, resolving their source paths against the data directory."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.frames import create_small_dataframe, union_all
from loadbay.jobs import retail
from loadbay.plans.ledger import Ledger
from loadbay.plans.spec import table_name
from loadbay.plans.spec_folder import SpecRun, SpecRunner, SpecsFailedError
from loadbay.tables import Warehouse

# All sources here are files, which either exist or don't, so a long retry backoff wouldn't help.
_INITIAL_BACKOFF_SECONDS = 0.05

logger = logging.getLogger(__name__)


def _run_specs(
    warehouse: Warehouse, data_dir: str, ledger: Ledger
) -> Sequence[SpecRun]:
    runner = SpecRunner(
        warehouse, ledger, source_folder=data_dir, first_wait=_INITIAL_BACKOFF_SECONDS
    )
    try:
        return runner.run(retail.read_input(warehouse.spark, data_dir, "load_specs"))
    except SpecsFailedError as exc:
        logger.error("%s", exc)
        return exc.runs


def _count_table_rows(warehouse: Warehouse, runs: Sequence[SpecRun]) -> DataFrame:
    """Count the rows in each spec's raw and processed tables in a single Spark job."""
    tagged_dfs = [
        create_small_dataframe(
            warehouse.spark, [], "config_path string, section string"
        )
    ]
    for run in (run for run in runs if run.load):
        for section in ("raw", "processed"):
            name = table_name(getattr(run.load.spec, section))
            if name and (table := warehouse.table(name)).exists():
                tagged_dfs.append(
                    table.read()
                    .select(F.lit(run.config_path), F.lit(section))
                    .toDF(*tagged_dfs[0].columns)
                )
    count_exprs = (
        F.count_if(F.col("section") == section).alias(f"{section}_rows")
        for section in ("raw", "processed")
    )
    return union_all(tagged_dfs).groupBy("config_path").agg(*count_exprs)


def run_spec_folder(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Run all pending specs and report each one's status, failed stage and table row counts."""
    warehouse = warehouse or Warehouse.sandbox(spark)
    runs = _run_specs(warehouse, data_dir, Ledger(warehouse))
    status_df = create_small_dataframe(
        spark,
        (
            (run.config_path, run.status, run.error and run.error.stage, run.error_text)
            for run in runs
        ),
        "config_path string, status string, failed_stage string, error string",
    )
    return (
        status_df.join(_count_table_rows(warehouse, runs), "config_path", "left")
        .fillna({"raw_rows": 0, "processed_rows": 0})
        .select(
            "config_path",
            "status",
            "failed_stage",
            "raw_rows",
            "processed_rows",
            "error",
        )
    )


def rerun_changed_specs(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Resume from the run log: run only new, changed, failed or interrupted specs, and report the reason for each."""
    warehouse = warehouse or Warehouse.sandbox(spark)
    ledger = Ledger(
        warehouse, earlier_entries=retail.read_input(spark, data_dir, "run_log")
    )
    runs = _run_specs(warehouse, data_dir, ledger)
    return create_small_dataframe(
        spark,
        (
            (run.config_path, run.hash, run.reason, run.attempts > 0, run.status)
            for run in runs
        ),
        "config_path string, hash string, reason string, ran boolean, status string",
    )
