"""DuckDB reference queries for the jobs in `merges`."""

from loadbay.jobs.retail_sql import (
    LINES_CTE,
    ORDER_FIELDS,
    latest_per_key_sql,
    merge_into_order_book_sql,
)

_MERGED_CTES = f"""{LINES_CTE}, batch AS ({latest_per_key_sql("lines", "transaction_id")}),
merged AS ({merge_into_order_book_sql("batch", "transaction_id")})"""

ORDERS_WITH_ACTIONS = f"""
WITH {LINES_CTE}, batch AS ({latest_per_key_sql("lines", "transaction_id", keep_null_keys=True)})
SELECT {ORDER_FIELDS}, action FROM ({merge_into_order_book_sql("batch", "transaction_id")})
"""

ORDERS_MERGED_PER_STORE = f"""
WITH {LINES_CTE}, batch AS ({latest_per_key_sql("lines", "store_code", "transaction_id", keep_null_keys=True)})
SELECT {ORDER_FIELDS} FROM ({merge_into_order_book_sql("batch", "store_code", "transaction_id")})
"""

ORDERS_WITH_LATEST_LINES = f"WITH {_MERGED_CTES} SELECT {ORDER_FIELDS} FROM merged"

ORDERS_WITH_EVOLVED_SCHEMA = (
    f"WITH {_MERGED_CTES} SELECT {ORDER_FIELDS}, line_id, gift, attrs FROM merged"
)

PARTITION_MOVES = f"""
WITH {_MERGED_CTES},
moves AS (
    SELECT order_book.ingestion_date AS origin, batch.ingestion_date AS destination
    FROM order_book JOIN batch USING (transaction_id) WHERE origin IS DISTINCT FROM destination),
events AS (
    SELECT ingestion_date, 'before' AS event FROM order_book
    UNION ALL SELECT origin, 'out' FROM moves
    UNION ALL SELECT destination, 'in' FROM moves
    UNION ALL SELECT ingestion_date, action FROM merged)
SELECT ingestion_date, count(*) FILTER (event = 'before') AS rows_before, count(*) FILTER (event = 'out') AS moved_out,
       count(*) FILTER (event = 'in') AS moved_in, count(*) FILTER (event = 'inserted') AS inserted_rows,
       count(*) FILTER (event IN ('kept', 'updated', 'inserted')) AS rows_after
FROM events GROUP BY ingestion_date
"""

MERGE_PREVIEW = f"""
WITH {LINES_CTE},
stored AS (SELECT *, row_number() OVER () AS stored_no FROM order_book),
hits AS (
    SELECT lines.ingestion_date, count(*) AS line_count,
           bool_or(lines.status IS DISTINCT FROM stored.status OR lines.amount IS DISTINCT FROM stored.amount)
               AS differs
    FROM lines JOIN stored USING (transaction_id) GROUP BY lines.ingestion_date, stored_no),
events AS (
    SELECT * FROM hits UNION ALL SELECT ingestion_date, 0, false FROM lines ANTI JOIN stored USING (transaction_id))
SELECT ingestion_date, count(*) FILTER (line_count = 0) AS would_insert,
       count(*) FILTER (line_count = 1) AS would_update,
       count(*) FILTER (line_count = 1 AND differs) AS would_change, count(*) FILTER (line_count > 1) AS conflicts,
       conflicts > 0 AS refused
FROM events GROUP BY ingestion_date
"""

DUPLICATE_ORDER_IDS = """
SELECT ingestion_date, order_id, count(*) AS line_count, min(line_id) AS first_line_id,
       count(DISTINCT (account_no, store_code, status, amount, quantity, currency, ordered_at, note, gift, attrs))
           AS variants,
       (SELECT count(*) FROM order_book WHERE transaction_id = order_id) AS stored_rows,
       EXISTS (SELECT 1 FROM order_book WHERE transaction_id = order_id) AS blocks_merge
FROM order_feed GROUP BY ingestion_date, order_id HAVING count(*) > 1
"""
