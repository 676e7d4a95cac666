"""Full loads of the budget, basket, invoice, payout and shipment feeds.

Unreadable input is quarantined, with its file path, in `<raw table>_rejects`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from loadbay.jobs import retail
from loadbay.operators.steps import Step
from loadbay.plans.load import Load
from loadbay.plans.spec import LoadSpec
from loadbay.sources.encrypted import decrypt_files
from loadbay.sources.registry import parse_files
from loadbay.sources.settings import Source
from loadbay.tables import Warehouse

SHIPMENT_TYPES = {
    "shipment_id": "bigint",
    "order_id": "string",
    "carrier": "string",
    "shipped_at": "timestamp_ntz",
    "weight_kg": "double",
    "destination": "struct<city:string,postcode:string>",
    "parcels": "array<struct<parcel_no:int,sku:string,units:int>>",
    "handling": "array<string>",
}


def _load_folder(
    warehouse: Warehouse, table_name: str, source: Source, steps: Sequence[Step]
) -> DataFrame:
    spec = LoadSpec(
        source={**source, "rebalance": True, "on_read_error": "set_aside"},
        raw={"table_name": f"landing.{table_name}", "mode": "overwrite"},
        transformations=steps,
        processed={"table_name": f"curated.{table_name}", "mode": "overwrite"},
    )
    load = Load(warehouse, spec)
    load.run()
    return load.published()


def load_budgets(warehouse: Warehouse, folder: str) -> DataFrame:
    """Load the first sheet of every budget workbook. Amounts stored as text are cast to numbers where possible."""
    schema = "store_code string, period timestamp_ntz, category string, amount string, approved boolean"
    source = {
        **retail.folder_source(folder, "excel", schema),
        "row_column": "sheet_row",
    }
    return _load_folder(
        warehouse, "budgets", source, [{"cast": {"period": "date", "amount": "double"}}]
    )


def load_baskets(warehouse: Warehouse, folder: str) -> DataFrame:
    """Load JSON baskets, exploded to one row per basket line. A basket without lines still produces one row."""
    schema = (
        "basket_id string, account_no string, ship struct<city:string,postcode:string>, "
        "lines array<struct<sku:string,qty:bigint,price:double>>, memo string"
    )
    steps = [
        {
            "expr": {
                "lines": "explode_outer(transform(lines, (item, i) -> struct(i + 1 AS position, item AS item)))"
            }
        },
        {"rename": {"lines": "line"}},
        {
            "expr": {
                "city": "ship.city",
                "postcode": "ship.postcode",
                "position": "line.position",
            }
        },
        {
            "expr": {
                "sku": "line.item.sku",
                "qty": "line.item.qty",
                "price": "line.item.price",
            }
        },
    ]
    lines_df = _load_folder(
        warehouse, "baskets", retail.folder_source(folder, "json_lines", schema), steps
    )
    return lines_df.select(
        "path",
        "basket_id",
        "account_no",
        "city",
        "postcode",
        "position",
        "sku",
        "qty",
        "price",
    )


def load_invoices(warehouse: Warehouse, folder: str) -> DataFrame:
    """Load one row per XML invoice, with line item totals. Complete invoices in a truncated file are still loaded."""
    schema = (
        "_id string, _currency string, order_id string, total string, memo string, "
        "line array<struct<_sku:string,qty:string>>"
    )
    source = retail.folder_source(
        folder, "checked_xml", schema, rootTag="invoices", rowTag="invoice"
    )
    steps = [
        {"rename": {"_id": "invoice_id", "_currency": "currency"}},
        {
            "expr": {
                name: f"nullif({name}, '')"
                for name in ("invoice_id", "currency", "order_id", "memo")
            }
        },
        {"cast": {"total": "decimal(12,2)"}},
        {"expr": {"line": "coalesce(line, array())", "line_count": "array_size(line)"}},
        {
            "expr": {
                "units": "aggregate(line.qty, 0L, (n, qty) -> try_add(n, coalesce(try_cast(qty AS bigint), 0)))"
            }
        },
    ]
    invoices_df = _load_folder(warehouse, "invoices", source, steps)
    return invoices_df.select(
        "path",
        "invoice_id",
        "currency",
        "order_id",
        "total",
        "memo",
        "line_count",
        "units",
    )


def ingest_encrypted_files(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Authenticate, decrypt and load the encrypted payout files. A file that fails produces no records."""
    spec = LoadSpec(
        source={
            "type": "file",
            "format": "csv",
            "options": {"header": True, "multiLine": True},
            "schema": "payout_id string, account_no string, amount string, paid_on string, memo string",
            "path_column": "path",
            "on_read_error": "set_aside",
        },
        raw={"table_name": "landing.payouts", "mode": "append"},
        transformations=[
            {"cast": {"amount": "decimal(12,2)", "paid_on": retail.ISO_DATE_CAST}}
        ],
        processed={"table_name": "curated.payouts", "mode": "append"},
    )
    files_df, keys_df = (
        retail.read_input(spark, data_dir, name)
        for name in ("sealed_files", "file_keys")
    )
    load = Load(warehouse or Warehouse.sandbox(spark), spec)
    # Every run reads all encrypted files, so use a fixed load ID to replace the previous run's rows.
    load.ingest(parse_files(decrypt_files(files_df, keys_df), spec.source), load_id=1)
    return load.published().select(
        "path", "payout_id", "account_no", "amount", "paid_on", "memo"
    )


def _load_shipments(warehouse: Warehouse, source: Source) -> DataFrame:
    spec = LoadSpec(
        source=source,
        raw={"table_name": "landing.shipments", "mode": "overwrite"},
        expected_schema={
            name: SHIPMENT_TYPES[name]
            for name in ("shipment_id", "destination", "parcels")
        },
        transformations=[
            {"rename": {"order_id": "transaction_id"}},
            {"expr": {"ship_month": "trunc(CAST(shipped_at AS date), 'month')"}},
        ],
        validations=[{"non_null": ["shipment_id"]}, {"custom": "weight_kg >= 0"}],
        processed={
            "table_name": "curated.shipments",
            "mode": "overwrite",
            "partition_by": ["ship_month"],
        },
    )
    load = Load(warehouse, spec)
    with retail.refusal_logged(load):
        load.run()
    return load.published()


def ingest_parquet_shipments(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Overwrite the shipments table, partitioned by month, with the carriers' export and return it.

    An export with a null ID or a negative weight is rejected, leaving the table unchanged.
    """
    return _load_shipments(
        warehouse or Warehouse.sandbox(spark),
        retail.input_source(data_dir, "shipments"),
    )


def load_shipment_documents(warehouse: Warehouse, folder: str) -> DataFrame:
    """Load shipments as `ingest_parquet_shipments` does, but from a document store's Extended JSON export."""
    schema = ", ".join(
        f"{name} {type_name}" for name, type_name in SHIPMENT_TYPES.items()
    )
    return _load_shipments(
        warehouse,
        {"type": "file", "format": "extended_json", "path": folder, "schema": schema},
    )
