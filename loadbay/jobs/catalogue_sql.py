"""DuckDB reference queries for the jobs in `catalogue`."""

_RESPONSES_CTE = """answers AS (
    SELECT * FROM api_pages WHERE http_status = 200
    QUALIFY row_number() OVER (PARTITION BY export_no, page_token ORDER BY fetched_at DESC, fetch_id DESC) = 1)"""

CATALOGUE_RECORDS = f"""
WITH {_RESPONSES_CTE},
lists AS (
    SELECT export_no, page_token, json_extract(if(json_valid(body), body, NULL), '$.records[*]') AS items FROM answers),
items AS (SELECT export_no, page_token, generate_subscripts(items, 1) AS place, unnest(items) AS item FROM lists)
SELECT export_no, page_token, place::INTEGER AS position, item ->> 'sku' AS sku, item ->> 'title' AS title,
       try_cast((item -> 'price')::VARCHAR AS DOUBLE) AS price
FROM items
"""

EXPORT_PAGINATION_STATUS = f"""
WITH RECURSIVE {_RESPONSES_CTE},
walk AS (
    SELECT DISTINCT export_no, 'start' AS token, []::VARCHAR[] AS visited FROM api_pages
    UNION ALL
    SELECT walk.export_no, next_token, list_append(visited, token)
    FROM walk JOIN answers ON answers.export_no = walk.export_no AND page_token = token
    WHERE NOT list_contains(visited, token))
SELECT export_no,
       CASE WHEN token IS NULL THEN 'complete' WHEN list_contains(visited, token) THEN 'loop' ELSE 'gap' END AS ending,
       token AS stop_token, len(visited) AS pages_reached,
       (SELECT count(*) FROM answers WHERE answers.export_no = walk.export_no) - len(visited) AS pages_stray
FROM walk QUALIFY len(visited) = max(len(visited)) OVER (PARTITION BY export_no)
"""
