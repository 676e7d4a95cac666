"""Reference DuckDB SQL for the expected output of the `table_writes` jobs."""

from loadbay.jobs.retail_sql import LINES_CTE, ORDER_FIELDS

FEED_AS_ORDERS = f"WITH {LINES_CTE} SELECT {ORDER_FIELDS} FROM lines"

FEED_BY_STORE = """
SELECT line_id, ingestion_date, nullif(store_code, '') AS store_code, order_id, amount, note FROM order_feed
"""

CREATE_ONLY_OUTCOMES = """
WITH batches AS (
    SELECT ingestion_date, count(*) AS batch_rows, row_number() OVER (ORDER BY ingestion_date) = 1 AS is_first
    FROM order_feed GROUP BY ingestion_date)
SELECT write_mode, ingestion_date, if(is_first, 'created', later) AS outcome, batch_rows,
       (SELECT batch_rows FROM batches WHERE is_first) AS table_rows
FROM batches, (VALUES ('ignore', 'skipped'), ('errorifexists', 'refused')) AS modes(write_mode, later)
"""

ORDER_BOOK_FEED_UNION = f"WITH {LINES_CTE} SELECT * FROM order_book UNION ALL BY NAME SELECT * EXCLUDE (note) FROM lines"
