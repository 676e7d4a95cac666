"""Source for a paginated JSON API, read from its request log.

The log has one row per request: `fetch_id`, `export_no`, `page_token`, `next_token`, `http_status`,
`fetched_at` and `body`. Requests can fail and be retried, so a page may have any number of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from loadbay.operators.chains import follow_chains
from loadbay.operators.history import latest_per_key
from loadbay.operators.json_text import scalar_or_its_text, with_json_object
from loadbay.sources.settings import Source, option

REQUIRED_OPTIONS = ("request_log", "record_schema")
FIRST_TOKEN = "start"


def get_latest_page_responses(requests_df: DataFrame, *value_columns: str) -> DataFrame:
    """Return `value_columns` from the latest successful request for each page."""
    keys = ["export_no", "page_token"]
    order_by = ["fetched_at", "fetch_id"]
    return latest_per_key(
        requests_df.filter(F.col("http_status") == 200).select(
            *keys, *order_by, *value_columns
        ),
        keys,
        order_by,
    )


def read_paged_api(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per record in each page's response, with its 1-based `position` in the page.

    The options are `request_log` (the log's path), `record_schema` and `records_field` (the array in the
    response body). A page yields no rows if its latest successful response is truncated or lacks that array.
    """
    records_field = option(source, "records_field", "records")
    body_schema = StructType().add(
        records_field, ArrayType(StructType.fromDDL(option(source, "record_schema")))
    )
    responses_df = get_latest_page_responses(
        spark.read.parquet(option(source, "request_log")), "body"
    )
    return (
        with_json_object(
            responses_df, "body", F.col("body"), body_schema, scalar_or_its_text
        )
        .select(
            "export_no",
            "page_token",
            F.posexplode(F.col("body")[records_field]).alias("_index", "_item"),
        )
        .select(
            "export_no",
            "page_token",
            (F.col("_index") + 1).alias("position"),
            "_item.*",
        )
    )


def get_pagination_status(requests_df: DataFrame) -> DataFrame:
    """Report whether each export's page tokens lead from the first page to a final one, or end in a 'gap' or 'loop'."""
    links_df = get_latest_page_responses(requests_df, "next_token").select(
        "export_no", "page_token", "next_token"
    )
    chains_df = follow_chains(links_df.toDF("chain", "node", "next"), FIRST_TOKEN)
    chains_df = chains_df.toDF(
        "export_no", "ending", "stop_token", "pages_reached", "pages_stray"
    )
    all_requests_failed = F.col("ending").isNull()
    return (
        requests_df.select("export_no")
        .distinct()
        .join(chains_df, "export_no", "left")
        .withColumn(
            "stop_token",
            F.when(all_requests_failed, FIRST_TOKEN).otherwise(F.col("stop_token")),
        )
        .fillna({"ending": "gap", "pages_reached": 0, "pages_stray": 0})
    )
