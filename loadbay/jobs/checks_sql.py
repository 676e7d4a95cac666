"""DuckDB reference queries for the jobs in `checks`."""

from loadbay.jobs.retail_sql import LINES_CTE

NULLS_PER_COLUMN = """
SELECT subject, violations, violations = 0 AS passed
FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM shipments) ON COLUMNS(*) INTO NAME subject VALUE violations)
"""

DUPLICATES_PER_KEY = " UNION ALL ".join(
    f"""SELECT '{key}' AS subject, count(*) AS violations, coalesce(sum(n), 0)::BIGINT AS rows_involved,
               count(*) = 0 AS passed
        FROM (SELECT count(*) AS n FROM order_feed GROUP BY {key} HAVING n > 1)"""
    for key in (
        "line_id",
        "order_id",
        "ingestion_date,order_id",
        "account_no,ordered_at",
    )
)

PREDICATE_VIOLATIONS = " UNION ALL ".join(
    f"""SELECT '{name}' AS subject, count(*) FILTER (NOT ({condition})) AS violations,
               count(*) FILTER (({condition}) IS NULL) AS undecided, violations = 0 AS passed
        FROM order_book"""
    for name, condition in {
        "positive_amount": "amount > 0",
        "known_status": "status IN ('placed', 'paid', 'shipped', 'delivered', 'cancelled', 'returned')",
        "currency_code": "regexp_full_match(currency, '[A-Z]{3}')",
        "large_has_account": "amount < 1000 OR account_no IS NOT NULL",
    }.items()
)

RULE_RESULTS_PER_BATCH = f"""
WITH {LINES_CTE},
counts AS (
    SELECT ingestion_date, 1 AS rule_no, 'non_null' AS kind, count(*) - count(transaction_id) AS violations
    FROM lines GROUP BY 1
    UNION ALL SELECT ingestion_date, 2, 'unique', count(*) FILTER (n > 1)
    FROM (SELECT ingestion_date, count(*) AS n FROM lines GROUP BY ingestion_date, transaction_id) GROUP BY 1
    UNION ALL SELECT ingestion_date, 3, 'custom', count(*) FILTER (amount < 0) FROM lines GROUP BY 1
    UNION ALL SELECT ingestion_date, 4, 'custom', count(*) FILTER (amount > 1000000) FROM lines GROUP BY 1)
SELECT *, violations = 0 AS passed,
       violations > 0 AND violations = sum(violations) OVER (PARTITION BY ingestion_date ORDER BY rule_no) AS blocks
FROM counts
"""

UNKNOWN_ACCOUNTS = """
SELECT account_no, count(*) AS line_count, min(ingestion_date) AS first_date, max(ingestion_date) AS last_date
FROM order_feed ANTI JOIN crm_accounts USING (account_no) WHERE account_no IS NOT NULL GROUP BY account_no
"""

AMOUNTS_OUT_OF_BOUNDS = f"""
WITH {LINES_CTE},
sorted AS (
    SELECT currency, list(amount ORDER BY amount) AS amounts, count(*) AS n
    FROM order_book WHERE isfinite(amount) GROUP BY currency),
bounds AS (
    SELECT currency, amounts[(n + 99) // 100] AS lower_bound, amounts[(99 * n + 99) // 100] AS upper_bound FROM sorted)
SELECT ingestion_date, lines.currency, lower_bound, upper_bound, count(amount) AS checked,
       count(*) FILTER (amount < lower_bound OR amount > upper_bound) AS violations
FROM lines LEFT JOIN bounds USING (currency) GROUP BY ALL
"""
