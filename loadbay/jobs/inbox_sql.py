"""DuckDB reference queries for the jobs in `inbox`."""

_LATEST_STATES_CTE = """states AS (
    SELECT * FROM run_log QUALIFY row_number() OVER (PARTITION BY path ORDER BY recorded_at DESC, entry_id DESC) = 1)"""

FILE_LOAD_PLAN = f"""
WITH {_LATEST_STATES_CTE}
SELECT path, feed, sha256(content) AS hash, octet_length(content) AS size_bytes,
       CASE WHEN states.hash IS NULL THEN 'new' WHEN states.hash <> sha256(content) THEN 'changed'
            WHEN status = 'completed' THEN 'unchanged' WHEN status = 'failed' THEN 'failed'
            ELSE 'interrupted' END AS reason,
       reason <> 'unchanged' AS due
FROM drop_files LEFT JOIN states USING (path)
"""

RUN_STATES = f"""
WITH {_LATEST_STATES_CTE},
numbered AS (SELECT *, row_number() OVER (PARTITION BY path ORDER BY recorded_at, entry_id) AS place FROM run_log),
successes AS (
    SELECT path, max(place) AS place, max(recorded_at) AS last_completed_at
    FROM numbered WHERE status = 'completed' GROUP BY path)
SELECT path, hash, status, recorded_at, error, last_completed_at,
       (SELECT count(*) FROM numbered WHERE numbered.path = states.path AND numbered.status = 'processing'
                                        AND numbered.place > coalesce(successes.place, 0)) AS open_attempts
FROM states LEFT JOIN successes USING (path)
"""

RESENT_FILES = """
SELECT path, feed, first(path) OVER (PARTITION BY feed, content ORDER BY modified_at, path) AS original_path,
       octet_length(content) AS size_bytes
FROM drop_files WHERE octet_length(content) > 0 QUALIFY path <> original_path
"""

FAILURES_PER_KIND = r"""
WITH entries AS (
    SELECT *, row_number() OVER (PARTITION BY path ORDER BY recorded_at DESC, entry_id DESC) = 1 AS is_last
    FROM run_log)
SELECT regexp_split_to_array(error, '[:\r\n]')[1] AS error_kind, count(*) AS failures, count(DISTINCT path) AS inputs,
       count(*) FILTER (is_last) AS still_failing, max(recorded_at) AS last_failed_at
FROM entries WHERE status = 'failed' GROUP BY error_kind
"""

DELIVERIES_PER_DAY = """
WITH daily AS (
    SELECT feed, modified_at::DATE AS arrived_on, count(*) AS files, sum(octet_length(content))::BIGINT AS size_bytes
    FROM drop_files GROUP BY ALL),
compared AS (
    SELECT daily.*, max(earlier.arrived_on) AS previous_day,
           avg(earlier.size_bytes) FILTER (daily.arrived_on - earlier.arrived_on <= 7) AS usual
    FROM daily LEFT JOIN daily AS earlier ON earlier.feed = daily.feed AND earlier.arrived_on < daily.arrived_on
    GROUP BY ALL)
SELECT feed, arrived_on, files, size_bytes, (arrived_on - previous_day - 1)::INTEGER AS silent_days,
       CASE WHEN size_bytes < usual / 2 THEN 'low' WHEN size_bytes > usual * 2 THEN 'high'
            WHEN usual IS NOT NULL THEN 'usual' END AS volume
FROM compared
"""
