"""DuckDB reference queries that independently verify the final results of :mod:`crystal_screen.plans.changes`."""

FILE_CATALOG = """
SELECT path, event_id, event_ts, op = 'delete' AS deleted,
       if(deleted, NULL, coalesce(strlen(text), 0)) AS size_bytes,
       min(event_ts) OVER (PARTITION BY path) AS first_ts
FROM file_events WHERE op IN ('put', 'delete')
QUALIFY row_number() OVER (PARTITION BY path ORDER BY event_ts DESC, event_id DESC) = 1"""

RUN_SESSIONS = """
WITH puts AS (
    SELECT DISTINCT event_id, run_id, event_ts, coalesce(strlen(text), 0) AS n_bytes
    FROM file_events WHERE op = 'put' AND run_id IS NOT NULL
), pauses AS (
    SELECT *, epoch_us(event_ts) - lag(epoch_us(event_ts)) OVER run > 30 * 60 * 1e6 AS after_pause
    FROM puts WINDOW run AS (PARTITION BY run_id ORDER BY event_ts, event_id)
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY run_id ORDER BY event_ts) AS session_no
    FROM pauses
)
SELECT run_id, min(event_ts) AS started_at, max(event_ts) AS ended_at, count(*) AS n_puts,
       count(*) FILTER (n_bytes = 0) AS n_empty, sum(n_bytes)::BIGINT AS total_bytes
FROM numbered GROUP BY run_id, session_no"""
