"""Reference DuckDB SQL for the expected output of the exact (non-approximate) `profiles` jobs."""

from loadbay.jobs.retail_sql import AMOUNT, GIFT, ORDERED_AT, QUANTITY

_CELLS = " UNION ALL ".join(
    f"SELECT ingestion_date, '{name}' AS column_name, {name} AS text, ({cast_sql}) IS NOT NULL AS converts FROM order_feed"
    for name, cast_sql in {
        "amount": AMOUNT,
        "quantity": QUANTITY,
        "ordered_at": ORDERED_AT,
        "gift": GIFT,
    }.items()
)

CAST_LOSSES = f"""
WITH cells AS (SELECT * REPLACE (converts AND regexp_full_match(text, '[ -~]*') AS converts),
                      count(*) OVER (PARTITION BY ingestion_date, column_name, text) AS copies FROM ({_CELLS}))
SELECT ingestion_date, column_name, count(*) - count(text) AS source_nulls, count(*) FILTER (converts) AS converted,
       count(text) FILTER (NOT converts) AS lost,
       first(text ORDER BY copies DESC, text) FILTER (NOT converts AND text IS NOT NULL) AS top_lost
FROM cells GROUP BY ingestion_date, column_name
"""

MESSAGE_FIELDS = """
WITH messages AS (
    SELECT DISTINCT message_id, sent_at, if(json_valid(payload), payload, NULL) AS doc FROM stock_messages)
SELECT field.key AS field_name,
       CASE field.type WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'integer' WHEN 'UBIGINT' THEN 'integer'
            WHEN 'DOUBLE' THEN 'number' ELSE lower(field.type) END AS json_type,
       count(*) AS messages, min(sent_at) AS first_sent_at, max(sent_at) AS last_sent_at
FROM messages, json_each(doc) AS field WHERE json_type(doc) = 'OBJECT' GROUP BY ALL
"""

PARTITIONS_PER_LAYOUT = """
WITH sizes AS (
    SELECT 'ingestion_date' AS layout, count(*) AS n FROM order_feed GROUP BY ingestion_date
    UNION ALL SELECT 'store_code', count(*) FROM order_feed GROUP BY nullif(store_code, '')
    UNION ALL SELECT 'currency', count(*) FROM order_feed GROUP BY nullif(currency, '')
    UNION ALL SELECT 'account_no', count(*) FROM order_feed GROUP BY nullif(account_no, '')
    UNION ALL SELECT 'ingestion_date,store_code', count(*) FROM order_feed
              GROUP BY ingestion_date, nullif(store_code, ''))
SELECT layout, count(*) AS partitions, max(n) AS largest_rows, count(*) FILTER (n < 1000) AS small_partitions
FROM sizes GROUP BY layout
"""
