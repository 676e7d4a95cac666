"""Load encrypted order line exports written in a custom CSV dialect."""

from __future__ import annotations

from pyspark.sql import DataFrame

from loadbay.plans.load import Load
from loadbay.plans.spec import LoadSpec
from loadbay.tables import Warehouse

EXPORT_SCHEMA = "line_id bigint, ingestion_date date, order_id string, amount string, note string, attrs string"
EXPORT_DIALECT = {
    "sep": "|",
    "quote": "'",
    "escape": "\\",
    "comment": "#",
    "dateFormat": "dd.MM.yyyy",
}


def load_encrypted_exports(
    warehouse: Warehouse, source_dir: str, encryption_key: str
) -> DataFrame:
    """Overwrite the exported lines table with all files in `source_dir` and return its contents.

    If any file fails authentication with `encryption_key`, the load fails and the table is left unchanged.
    """
    spec = LoadSpec(
        source={
            "type": "file",
            "format": "csv",
            "path": source_dir,
            "encrypted": True,
            "encryption_key": encryption_key,
            "schema": EXPORT_SCHEMA,
            "options": {"header": True, "multiLine": True, **EXPORT_DIALECT},
        },
        raw={"table_name": "landing.exported_lines", "mode": "overwrite"},
        processed={"table_name": "curated.exported_lines", "mode": "overwrite"},
    )
    load = Load(warehouse, spec)
    load.run()
    return load.published()
