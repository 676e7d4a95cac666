"""Run a directory of load specs: `python -m loadbay SPEC_FOLDER`. The exit code is 1 if any spec failed."""

from __future__ import annotations

import argparse
import logging
import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession

from loadbay import Ledger, SpecRunner, SpecsFailedError, Warehouse, read_spec_folder


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="loadbay", description="Run a folder's new, changed and unfinished specs."
    )
    parser.add_argument("specs", help="folder of .yml and .yaml load specs")
    parser.add_argument(
        "--sources", help="folder in which relative source paths are looked up"
    )
    parser.add_argument(
        "--location",
        help="folder for new databases (default: Spark's warehouse folder)",
    )
    parser.add_argument(
        "--prefix", default="", help="put before every database name, as in dev_"
    )
    parser.add_argument(
        "--format",
        default=Warehouse.table_format,
        help="format of tables whose spec names none",
    )
    parser.add_argument(
        "--all",
        action="store_true",
        help="also run the specs that completed and haven't changed",
    )
    parser.add_argument(
        "--workers", type=int, default=SpecRunner.workers, help="specs to run at a time"
    )
    parser.add_argument(
        "--attempts", type=int, default=SpecRunner.attempts, help="tries for each spec"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("loadbay").setLevel(logging.INFO)
    # Enable Hive support: tables and the ledger must persist across runs, and Spark's in-memory catalog does not.
    spark = (
        SparkSession.getActiveSession()
        or SparkSession.builder.appName("loadbay").enableHiveSupport().getOrCreate()
    )
    warehouse = Warehouse(spark, args.location, args.prefix, args.format)
    runner = SpecRunner(
        warehouse,
        Ledger(warehouse),
        args.sources,
        workers=args.workers,
        attempts=args.attempts,
    )
    try:
        runs, exit_code = (
            runner.run(
                read_spec_folder(spark, args.specs), skip_unchanged=not args.all
            ),
            0,
        )
    except SpecsFailedError as error:
        runs, exit_code = error.runs, 1
    for run in runs:
        print(
            f"{run.status:<9}  {run.reason:<11}  {run.config_path}  {run.error_text or ''}".rstrip()
        )
    return exit_code


if __name__ == "__main__":
    sys.exit(main())
