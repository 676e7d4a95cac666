"""Jobs that load the order CSV files sent by stores."""

from __future__ import annotations

import yaml
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.frames import create_small_dataframe
from loadbay.functions.columns import quote_text
from loadbay.jobs import retail
from loadbay.operators.joins import lookup
from loadbay.plans.changed_files import load_changed_files
from loadbay.plans.ledger import Ledger
from loadbay.plans.load import Load
from loadbay.plans.spec import LoadSpec
from loadbay.plans.spec_folder import SpecRunner
from loadbay.tables import Warehouse

_ORDER_FILE_SCHEMA = (
    "order_id string, account_no string, store_code string, status string, amount string, "
    "quantity string, currency string, ordered_at string, note string, ingestion_date string"
)
ORDER_CSV = {
    "format": "csv_by_header",
    "options": {"recursiveFileLookup": True},
    "schema": _ORDER_FILE_SCHEMA,
    "rebalance": True,
}
_ORDER_STEPS_WITH_DATE_CAST = [
    *retail.ORDER_TRANSFORMATIONS,
    {"cast": {"ingestion_date": retail.ISO_DATE_CAST}},
]
_RECORD_SCHEMA = "path string, transaction_id string, account_no string, status string, amount double, currency string"
_INBOX_SPEC = "order_inbox.yml"


def merge_order_files(warehouse: Warehouse, folder: str) -> DataFrame:
    """Ingest all files in `folder` as one batch, merge it into the orders table, and return the table.

    If multiple records match the same existing order, the merge is rejected and the records stay in the raw table.
    """
    spec = LoadSpec(
        source={"type": "file", "path": folder, **ORDER_CSV},
        raw={
            "table_name": "landing.order_files",
            "mode": "overwrite",
            "partition_by": ["ingestion_date"],
        },
        transformations=_ORDER_STEPS_WITH_DATE_CAST,
        processed=retail.ORDER_MERGE_CONFIG,
    )
    load = Load(warehouse, spec)
    with retail.refusal_logged(load):
        load.run()
    return load.published().select(*retail.ORDER_COLUMNS)


def stream_order_files(warehouse: Warehouse, folder: str) -> DataFrame:
    """Append records from files added to `folder` since the last call, and return all records loaded so far."""
    spec = LoadSpec(
        source={
            "type": "stream",
            "path": folder,
            "path_column": "path",
            **ORDER_CSV,
            # By default Spark ignores files that are a week older than the newest one.
            "options": {**ORDER_CSV["options"], "maxFileAge": "365000d"},
        },
        raw={"table_name": "landing.streamed_order_files", "mode": "append"},
        transformations=_ORDER_STEPS_WITH_DATE_CAST,
        processed={"table_name": "curated.streamed_order_records", "mode": "append"},
    )
    load = Load(warehouse, spec)
    load.run()
    return load.published().select(
        "path",
        "transaction_id",
        "ingestion_date",
        "account_no",
        "status",
        "amount",
        "currency",
    )


def ingest_changed_files(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Append new, changed or incompletely loaded order files from the inbox, and return all records loaded so far.

    The ledger is seeded from the run log. The load repeats until no files are pending, which takes
    two passes if the inbox doesn't change.
    """
    warehouse = warehouse or Warehouse.sandbox(spark)
    ledger = Ledger(
        warehouse, earlier_entries=retail.read_input(spark, data_dir, "run_log")
    )
    spec = LoadSpec(
        source={
            "type": "file",
            "format": "csv_by_header",
            "schema": _ORDER_FILE_SCHEMA,
            "path_column": "path",
        },
        raw={"table_name": "landing.order_records", "mode": "append"},
        transformations=retail.ORDER_TRANSFORMATIONS,
        processed={"table_name": "curated.order_records", "mode": "append"},
    )
    load = Load(warehouse, spec)
    while load_changed_files(
        load, retail.read_inbox_files(spark, data_dir, "orders"), ledger
    ):
        continue
    return load.processed.table.read_as(_RECORD_SCHEMA)


def sync_inbox(
    warehouse: Warehouse, folder: str, default_currency: str | None = None
) -> None:
    """Run the YAML spec that syncs a table with `folder`, appending new files and replacing rows from changed ones.

    Changing `default_currency` changes the spec, which reloads every file.
    """
    steps = [{"rename": {"order_id": "transaction_id"}}]
    if default_currency:
        steps.append(
            {
                "expr": {
                    "currency": f"coalesce(currency, {quote_text(default_currency)})"
                }
            }
        )
    spec = {
        "source": {
            "type": "file",
            "path": folder,
            "incremental": True,
            "path_column": "path",
            **ORDER_CSV,
        },
        "raw": {"table_name": "landing.inbox_records", "mode": "append"},
        "processing": {"transformations": steps},
        "processed": {"table_name": "curated.inbox_records", "mode": "append"},
    }
    specs_df = create_small_dataframe(
        warehouse.spark,
        [(_INBOX_SPEC, yaml.safe_dump(spec))],
        "config_path string, body string",
    )
    SpecRunner(warehouse, Ledger(warehouse)).run(specs_df)


def read_inbox_records(warehouse: Warehouse) -> DataFrame:
    """Read the records written by `sync_inbox`, each with the `run_no` that last loaded its file."""
    columns = ["path", "transaction_id", "account_no", "status", "amount", "currency"]
    records_df = warehouse.table("curated.inbox_records").read_as(
        " string, ".join([*columns, "load_id bigint"])
    )
    runs_df = F.broadcast(Ledger(warehouse).runs_of_loads(_INBOX_SPEC))
    return lookup(records_df, runs_df, ["load_id"]).select(*columns, "run_no")
