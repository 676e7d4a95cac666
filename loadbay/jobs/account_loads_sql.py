"""DuckDB reference query for the account reconciliation in `account_loads`."""

_COMPARED_COLUMNS = [
    "account_no",
    "holder",
    "email",
    "segment",
    "credit_limit",
    "active",
    "opened_on",
    "updated_at",
]
_COLUMN_DIFF_EXPRS = ", ".join(
    f"if(s.{name} IS DISTINCT FROM t.{name}, '{name}', NULL)"
    for name in _COMPARED_COLUMNS
)

ACCOUNT_DIFFERENCES = f"""
WITH compared AS (
    SELECT account_id,
           CASE WHEN t.account_id IS NULL THEN 'only_source' WHEN s.account_id IS NULL THEN 'only_target'
                ELSE 'different' END AS finding,
           if(finding = 'different', [{_COLUMN_DIFF_EXPRS}], []) AS differing
    FROM crm_accounts AS s FULL JOIN account_mirror AS t USING (account_id))
SELECT account_id, finding, list_filter(differing, lambda name: name IS NOT NULL) AS changed_columns,
       finding = 'different' AND NOT list_contains(changed_columns, 'updated_at') AS silent
FROM compared WHERE finding <> 'different' OR len(changed_columns) > 0
"""
