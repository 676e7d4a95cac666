"""Jobs that read the product catalogue exported by a paginated API."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadbay.jobs import retail
from loadbay.sources import paged_api, read_source, register_source


def scan_custom_api(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the paginated API as a custom source and read the catalogue records through it."""
    register_source("paged_api", paged_api.read_paged_api, paged_api.REQUIRED_OPTIONS)
    options = {
        "request_log": retail.input_path(data_dir, "api_pages"),
        "record_schema": "sku string, title string, price double",
    }
    return read_source(
        spark, {"type": "api", "format": "paged_api", "options": options}
    )


def follow_api_cursors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether pagination completed for each export and, if not, where the cursor chain breaks."""
    return paged_api.get_pagination_status(
        retail.read_input(spark, data_dir, "api_pages")
    )
