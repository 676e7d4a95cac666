"""Reference DuckDB SQL for the expected output of the `order_loads` jobs."""

from loadbay.jobs.retail_sql import (
    LINES_CTE,
    ORDER_FIELDS,
    QUANTITY,
    latest_per_key_sql,
    merge_into_order_book_sql,
    passing_dates_sql,
)

ORDERS_AFTER_PASSING_BATCHES = f"""
WITH {LINES_CTE},
passing AS (SELECT * FROM lines WHERE ingestion_date IN ({passing_dates_sql("lines")})),
batch AS ({latest_per_key_sql("passing", "transaction_id")})
SELECT {ORDER_FIELDS} FROM ({merge_into_order_book_sql("batch", "transaction_id")})
"""

LINES_OF_PASSING_BATCHES = f"""
WITH {LINES_CTE}
SELECT line_id, ingestion_date, transaction_id, account_no, status, amount, {QUANTITY} AS quantity, currency
FROM lines
WHERE ingestion_date NOT IN (SELECT ingestion_date FROM lines WHERE transaction_id IS NULL OR amount < 0)
"""

RECOVERED_LINES = f"""
WITH {LINES_CTE},
mended AS (
    SELECT line_id, ingestion_date, coalesce(transaction_id, 'LINE-' || line_id) AS transaction_id,
           if(amount < 0, NULL, amount) AS amount,
           lines.transaction_id IS NULL OR coalesce(lines.amount < 0, false) AS repaired
    FROM lines WHERE ingestion_date NOT IN ({passing_dates_sql("lines")}))
SELECT * FROM mended WHERE ingestion_date IN ({passing_dates_sql("mended")})
"""

ROUTED_LINES = f"""
WITH {LINES_CTE},
judged AS (
    SELECT *, list_filter([if(transaction_id IS NULL, 'non_null', NULL),
                           if(count(*) OVER (PARTITION BY ingestion_date, transaction_id) > 1, 'unique', NULL),
                           if(amount < 0, 'custom', NULL)], lambda reason: reason IS NOT NULL) AS reasons
    FROM lines)
SELECT line_id, ingestion_date, transaction_id, amount,
       if(len(reasons) = 0, 'published', 'quarantined') AS route, reasons
FROM judged
"""

BATCH_AUDIT = f"""
WITH {LINES_CTE},
passing AS ({passing_dates_sql("lines")}),
matched AS (
    SELECT ingestion_date,
           greatest((SELECT count(*) FROM order_book WHERE order_book.transaction_id = lines.transaction_id),
                    (row_number() OVER (PARTITION BY transaction_id ORDER BY ingestion_date) > 1)::BIGINT) AS stored
    FROM lines SEMI JOIN passing USING (ingestion_date)),
merges AS (
    SELECT ingestion_date, count(*) FILTER (stored = 0) AS inserted, sum(stored) AS updated FROM matched GROUP BY 1)
SELECT ingestion_date, landed_rows, inserted IS NOT NULL AS published,
       coalesce(inserted, 0) AS inserted_rows, coalesce(updated, 0)::BIGINT AS updated_rows,
       ((SELECT count(*) FROM order_book) + sum(inserted_rows) OVER (ORDER BY ingestion_date))::BIGINT AS table_rows
FROM (SELECT ingestion_date, count(*) AS landed_rows FROM lines GROUP BY 1) LEFT JOIN merges USING (ingestion_date)
"""
