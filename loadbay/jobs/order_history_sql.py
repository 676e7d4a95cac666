"""DuckDB reference queries for the jobs in `order_history`, using their default dates."""

from loadbay.jobs.retail_sql import LINES_CTE, latest_per_key_sql

ORDERS_AS_OF = f"""
WITH loaded AS (SELECT * FROM order_feed WHERE ingestion_date <= DATE '2026-03-08')
SELECT order_id, line_id, ingestion_date, account_no, status, amount, quantity, currency
FROM ({latest_per_key_sql("loaded", "order_id")})
"""

CHANGED_ORDERS = f"""
WITH loaded AS (SELECT * FROM order_feed WHERE ingestion_date <= DATE '2026-03-05')
SELECT order_id, if(was.line_id IS NULL, 'added', 'changed') AS change, was.status AS old_status,
       was.amount AS old_amount, now.status AS new_status, now.amount AS new_amount
FROM ({latest_per_key_sql("order_feed", "order_id")}) AS now LEFT JOIN ({latest_per_key_sql("loaded", "order_id")}) AS was USING (order_id)
WHERE was.line_id IS NULL OR was.status IS DISTINCT FROM now.status OR was.amount IS DISTINCT FROM now.amount
"""

ORDER_VALIDITY_PERIODS = f"""
WITH starts AS (
    SELECT * FROM ({latest_per_key_sql("order_feed", "order_id", "ingestion_date")})
    WINDOW days AS (PARTITION BY order_id ORDER BY ingestion_date)
    QUALIFY row_number() OVER days = 1 OR status IS DISTINCT FROM lag(status) OVER days
         OR amount IS DISTINCT FROM lag(amount) OVER days)
SELECT order_id, ingestion_date AS valid_from,
       lead(ingestion_date) OVER (PARTITION BY order_id ORDER BY ingestion_date) AS valid_to, status, amount
FROM starts
"""

ORDERS_WITHOUT_BAD_LOAD = f"""
WITH {LINES_CTE}, good AS (SELECT * FROM lines WHERE ingestion_date <> DATE '2026-03-06')
SELECT transaction_id, kept.line_id, kept.ingestion_date, kept.status, kept.amount,
       kept.line_id <> was.line_id AS reverted
FROM ({latest_per_key_sql("good", "transaction_id")}) AS kept
JOIN ({latest_per_key_sql("lines", "transaction_id")}) AS was USING (transaction_id)
"""
