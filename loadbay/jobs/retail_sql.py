"""Shared fragments for the `*_sql` modules, which define each job's expected output in DuckDB SQL.

The queries favour readability over speed, and the tests compare job output against them.
"""

from loadbay.jobs.retail import ORDER_COLUMNS

ORDER_FIELDS = ", ".join(ORDER_COLUMNS)

_NUMBER_PATTERN = r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*"
_TIME_PATTERN = r"([01]\d|2[0-3]):[0-5]\d:[0-5]\d"

AMOUNT = rf"""CASE WHEN regexp_full_match(amount, '\s*(NaN|[+-]?Infinity)\s*')
                    OR regexp_full_match(amount, '{_NUMBER_PATTERN}') AND isfinite(try_cast(amount AS DOUBLE))
                   THEN try_cast(amount AS DOUBLE) END"""
EXACT_AMOUNT = f"CASE WHEN regexp_full_match(amount, '{_NUMBER_PATTERN}') THEN try_cast(amount AS DECIMAL(12,2)) END"
QUANTITY = r"CASE WHEN regexp_full_match(quantity, '\s*[+-]?\d+\s*') THEN try_cast(quantity AS INTEGER) END"
ORDERED_AT = rf"""CASE WHEN regexp_full_match(ordered_at, ' *\d\d\d\d-\d\d-\d\d([ T]{_TIME_PATTERN})? *')
                       THEN try_cast(trim(ordered_at) AS TIMESTAMP) END"""
GIFT = """CASE WHEN lower(trim(gift)) IN ('t', 'true', 'y', 'yes', '1') THEN true
               WHEN lower(trim(gift)) IN ('f', 'false', 'n', 'no', '0') THEN false END"""

NEWEST_FIRST = "ORDER BY ingestion_date DESC, line_id DESC"

LINES_CTE = f"""lines AS (
    SELECT * EXCLUDE (order_id, amount), order_id AS transaction_id, {AMOUNT} AS amount FROM order_feed)"""


def passing_dates_sql(table: str) -> str:
    """Build a query for the dates on which `table` has no null keys, duplicate keys or negative amounts."""
    return f"""SELECT ingestion_date FROM {table} GROUP BY ingestion_date
               HAVING count(DISTINCT transaction_id) = count(*) AND count(*) FILTER (amount < 0) = 0"""


def latest_per_key_sql(table: str, *keys: str, keep_null_keys: bool = False) -> str:
    """Build a query for the latest order line per key."""
    has_null_key = " OR ".join(f"{key} IS NULL" for key in keys)
    is_latest = f"row_number() OVER (PARTITION BY {', '.join(keys)} {NEWEST_FIRST}) = 1"
    return f"SELECT * FROM {table} QUALIFY CASE WHEN {has_null_key} THEN {keep_null_keys} ELSE {is_latest} END"


def merge_into_order_book_sql(batch: str, *keys: str) -> str:
    """Build a query for the order book after upserting `batch`, with the columns of both and each row's `action`."""
    using_clause = f"USING ({', '.join(keys)})"
    return f"""SELECT *, 'kept' AS action FROM order_book ANTI JOIN {batch} {using_clause}
               UNION ALL BY NAME SELECT {batch}.*, 'updated' AS action FROM {batch} JOIN order_book {using_clause}
               UNION ALL BY NAME SELECT *, 'inserted' AS action FROM {batch} ANTI JOIN order_book {using_clause}"""
