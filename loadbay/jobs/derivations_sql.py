"""DuckDB reference queries for the jobs in `derivations`."""

from loadbay.jobs.retail_sql import AMOUNT, EXACT_AMOUNT, GIFT, ORDERED_AT, QUANTITY

UNIT_PRICES = f"""
WITH typed AS (SELECT *, {AMOUNT} AS gross, {QUANTITY} AS units FROM order_feed)
SELECT line_id, order_id AS transaction_id, gross, if(units >= 1, units, 1) AS quantity, amount AS amount_text,
       gross / if(units >= 1, units, 1) AS unit_price
FROM typed
"""

TYPED_LINES = f"""
SELECT line_id, {AMOUNT} AS amount, {EXACT_AMOUNT} AS amount_exact, {QUANTITY} AS quantity,
       {ORDERED_AT} AS ordered_at, ({ORDERED_AT})::DATE AS ordered_on, {GIFT} AS gift
FROM order_feed
"""

ORDER_CALENDAR = f"""
SELECT line_id, ({ORDERED_AT})::DATE AS order_date, date_trunc('week', order_date)::DATE AS week_start,
       isodow(order_date)::INTEGER AS weekday, last_day(order_date) AS month_end,
       (ingestion_date - order_date)::INTEGER AS lag_days, lag_days > 1 AS is_late
FROM order_feed
"""

EXACT_AMOUNTS = f"""
WITH typed AS (
    SELECT *, {EXACT_AMOUNT} AS gross, (gross * 100)::BIGINT AS cents, ({QUANTITY})::BIGINT AS n FROM order_feed)
SELECT line_id, gross,
       (CASE WHEN n > 0 THEN sign(cents) * ((2 * abs(cents) + n) // (2 * n)) END * 0.01)::DECIMAL(12,2) AS unit_price,
       (CASE lower(trim(status, ' ')) WHEN 'cancelled' THEN gross - gross WHEN 'returned' THEN -gross
             ELSE gross END)::DECIMAL(12,2) AS net
FROM typed
"""

MASKED_ACCOUNTS = """
WITH split AS (SELECT *, lower(trim(email, ' ')) AS address, string_split(address, '@') AS parts,
                      len(parts) = 2 AND parts[1] <> '' AND parts[2] <> '' AS is_valid
               FROM crm_accounts)
SELECT account_id, nullif(regexp_replace(lower(trim(holder, ' ')), ' +', ' ', 'g'), '') AS holder,
       if(is_valid, parts[2], NULL) AS email_domain, if(is_valid, sha256(address), NULL) AS email_digest,
       repeat('*', length(account_no) - 4) || right(account_no, 4) AS account_mask
FROM split
"""

LINE_ATTRIBUTES = """
WITH valid AS (SELECT line_id, if(json_valid(attrs), attrs, NULL)::JSON AS value FROM order_feed),
objects AS (SELECT line_id, if(json_type(value) = 'OBJECT', value, NULL) AS doc FROM valid)
SELECT line_id,
       if(json_type(doc, '$.channel') = 'VARCHAR', doc ->> '$.channel', NULL) AS channel,
       if(json_type(doc, '$.coupon.code') = 'VARCHAR', doc ->> '$.coupon.code', NULL) AS coupon_code,
       if(json_type(doc, '$.coupon.percent') LIKE '%BIGINT', try_cast(doc ->> '$.coupon.percent' AS INTEGER), NULL)
           AS coupon_percent,
       if(json_type(doc, '$.tags') = 'ARRAY', doc ->> '$.tags[*]', NULL) AS tags,
       list_sort(list_distinct(json_keys(doc))) AS attr_keys
FROM objects
"""

SHIPMENT_SUMMARIES = """
SELECT shipment_id, destination.city AS city, len(parcels)::INTEGER AS parcel_count,
       if(parcels IS NULL, NULL, coalesce(list_sum(list_transform(parcels, lambda p: p.units)), 0))::BIGINT
           AS total_units,
       list_sort(list_distinct(list_transform(parcels, lambda p: p.sku))) AS skus,
       coalesce(len(list_filter(handling, lambda note: lower(note) = 'fragile')) > 0, false) AS is_fragile
FROM shipments
"""

ORDER_VERSIONS = """
SELECT line_id, order_id, row_number() OVER versions AS version_no, lead(line_id) OVER versions IS NULL AS is_latest,
       lag(status) OVER versions AS previous_status,
       version_no > 1 AND status IS DISTINCT FROM previous_status AS status_changed
FROM order_feed
WINDOW versions AS (PARTITION BY order_id, if(order_id IS NULL, line_id, NULL) ORDER BY ingestion_date, line_id)
"""

RUNNING_UNITS = f"""
WITH counted AS (SELECT *, coalesce({QUANTITY}, 0) AS units FROM order_feed)
SELECT line_id, account_no,
       (sum(units) OVER (PARTITION BY account_no ORDER BY ingestion_date, line_id))::BIGINT AS running_units,
       (sum(units) OVER (PARTITION BY account_no ORDER BY ingestion_date
                         RANGE BETWEEN INTERVAL 2 DAYS PRECEDING AND CURRENT ROW))::BIGINT AS units_3d
FROM counted
"""

LINES_WITH_ACCOUNTS = """
SELECT line_id, order_feed.account_no, count(account_id) OVER (PARTITION BY line_id) AS matches, account_id, segment
FROM order_feed LEFT JOIN crm_accounts USING (account_no)
QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY account_id DESC) = 1
"""

CHECKED_ACCOUNT_NUMBERS = """
WITH weighted AS (
    SELECT *, list_transform(range(1, 11), lambda i: try_cast(account_no[-i] AS INTEGER) * (2 - i % 2)) AS products
    FROM order_feed)
SELECT line_id, account_no,
       regexp_full_match(account_no, 'AC[0-9]{10}')
           AND list_sum(list_transform(products, lambda p: if(p > 9, p - 9, p))) % 10 = 0 AS account_ok
FROM weighted
"""
