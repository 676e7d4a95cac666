"""Load a schemaless collection from the web shop's document store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.jobs import retail
from loadbay.operators.distribution import repartition_if_small
from loadbay.plans.load import Load
from loadbay.plans.spec import LoadSpec
from loadbay.sources.line_formats import parse_extended_json
from loadbay.sources.rejects import FILE
from loadbay.tables import Warehouse

_LISTING_SCHEMA = (
    "sku string, title string, price double, active boolean, updated_at timestamp_ntz, "
    "maker struct<name:string,city:string>, tags array<string>, variants array<struct<code:string,stock:bigint>>"
)


def load_listings(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Overwrite the typed listings table with one row per document and return its contents.

    Missing or mistyped values become null without affecting other fields. A body that isn't a single JSON object is
    quarantined in `landing.listings_rejects` under its document id. Null or duplicate ids leave the table unchanged.
    """
    spec = LoadSpec(
        source={
            "type": "database",
            "format": "extended_json",
            "schema": _LISTING_SCHEMA,
            "on_read_error": "set_aside",
        },
        raw={"table_name": "landing.listings", "mode": "overwrite"},
        validations=[{"non_null": ["document_id"], "unique": ["document_id"]}],
        processed={"table_name": "curated.listings", "mode": "overwrite"},
    )
    documents_df = retail.read_input(spark, data_dir, "shop_documents").filter(
        "collection = 'listings'"
    )
    bodies_df = documents_df.select(
        F.col("document_id").cast("string").alias(FILE), F.col("body").alias("line")
    )
    listings_df = parse_extended_json(repartition_if_small(bodies_df), spec.source)
    load = Load(warehouse or Warehouse.sandbox(spark), spec)
    # Every run is a full refresh, so a fixed load id lets each run replace the previous one.
    load.ingest(
        listings_df.select(F.col(FILE).cast("bigint").alias("document_id"), "*"),
        load_id=1,
    )
    return load.published()
