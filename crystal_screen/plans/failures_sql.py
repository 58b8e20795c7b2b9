"""DuckDB reference queries that independently verify :mod:`crystal_screen.plans.failures`."""

_DIAGNOSED_CTE = r"""
WITH logged AS (
    SELECT * REPLACE (nullif(replace(path, '\', '/'), '') AS path, nullif(error, '') AS error)
    FROM prediction_errors
), facts AS (
    SELECT path, run_id, size_bytes,
           regexp_matches(coalesce(text, ''),
               '(^\x{FEFF}?|[\r\n])# WARNING[^\r\n]*could not post-process') AS has_warning
    FROM cif_files
), classified AS (
    SELECT *, coalesce(split_part(path, '/', 1), 'unknown') AS source,
           CASE WHEN size_bytes IS NULL THEN 'file_not_found'
                WHEN size_bytes = 0 THEN 'empty_file'
                WHEN has_warning THEN 'crystallm_postprocess_failed'
                WHEN error LIKE '%no structures%' THEN 'no_structures_parsed'
                ELSE 'other' END AS category
    FROM logged LEFT JOIN facts USING (path)
), hints(category, hint) AS (
    VALUES ('file_not_found', 'File not found.'),
           ('empty_file', 'Generated CIF is empty (0 bytes).'),
           ('crystallm_postprocess_failed', 'CrystaLLM reported post-processing failure.'),
           ('no_structures_parsed', 'Parser could not build any structure from CIF.'),
           ('other', 'See the original error.')
), diagnosed AS (
    SELECT * FROM classified JOIN hints USING (category)
)"""
_PERCENT_OF_TOTAL_EXPR = (
    "floor(10000 * count(*) / (SELECT count(*) FROM diagnosed) + 0.5) / 100"
)

FAILURE_DIAGNOSIS = f"""{_DIAGNOSED_CTE}
SELECT batch_id, path, source, error, size_bytes, has_warning, category, hint FROM diagnosed"""

ERRORS_BY_SOURCE_AND_CATEGORY = f"""{_DIAGNOSED_CTE}
SELECT source, category, hint, count(*) AS n_errors, count(DISTINCT path) AS n_files,
       {_PERCENT_OF_TOTAL_EXPR} AS share
FROM diagnosed GROUP BY source, category, hint"""

ERROR_TOTAL = "SELECT count(*) AS n FROM prediction_errors"

ERRORS_BY_CATEGORY = f"""{_DIAGNOSED_CTE}
SELECT (row_number() OVER (ORDER BY count(*) DESC, category))::INT AS rank,
       category, count(*) AS n, {_PERCENT_OF_TOTAL_EXPR} AS share, hint
FROM diagnosed GROUP BY category, hint"""

ERRORS_BY_SOURCE = f"""{_DIAGNOSED_CTE}
SELECT (row_number() OVER (ORDER BY count(*) DESC, source))::INT AS rank,
       source, count(*) AS n, {_PERCENT_OF_TOTAL_EXPR} AS share
FROM diagnosed GROUP BY source"""

TOP_MESSAGES = f"""{_DIAGNOSED_CTE}
SELECT category,
       (row_number() OVER (PARTITION BY category ORDER BY count(*) DESC, error))::INT AS rank,
       error, count(*) AS n
FROM diagnosed WHERE error IS NOT NULL GROUP BY category, error QUALIFY rank <= 3"""

EXAMPLE_FILES = f"""{_DIAGNOSED_CTE}
SELECT category, (row_number() OVER (PARTITION BY category ORDER BY path))::INT AS rank, path
FROM diagnosed WHERE path IS NOT NULL GROUP BY category, path QUALIFY rank <= 3"""

TOP_CATEGORIES = f"""
WITH messages AS (SELECT category, error AS top_error FROM ({TOP_MESSAGES}) WHERE rank = 1),
     examples AS (SELECT category, path AS example_path FROM ({EXAMPLE_FILES}) WHERE rank = 1)
SELECT category, rank, n, share, top_error, example_path
FROM ({ERRORS_BY_CATEGORY}) LEFT JOIN messages USING (category) LEFT JOIN examples USING (category)
WHERE rank <= 5"""

REPORT_ENTRIES = f"""
WITH categories AS ({ERRORS_BY_CATEGORY})
SELECT 'total' AS section, '' AS category, 1 AS rank, NULL AS item, count(*) AS n, NULL AS share
FROM prediction_errors
UNION ALL SELECT 'category', '', rank, category, n, share FROM categories
UNION ALL SELECT 'source', '', rank, source, n, share FROM ({ERRORS_BY_SOURCE})
UNION ALL SELECT 'message', category, rank, error, n, NULL FROM ({TOP_MESSAGES})
          WHERE category IN (SELECT category FROM categories WHERE rank <= 5)
UNION ALL SELECT 'example', category, rank, path, NULL, NULL FROM ({EXAMPLE_FILES})
          WHERE category IN (SELECT category FROM categories WHERE rank <= 5)"""

REVIEW_SAMPLE = f"""{_DIAGNOSED_CTE}
SELECT source, category, (row_number() OVER (stratum ORDER BY sha256(path)))::INT AS rank, path,
       count(*) OVER stratum AS n_files, n_files / least(n_files, 20) AS weight
FROM (SELECT DISTINCT source, category, path FROM diagnosed WHERE path IS NOT NULL)
WINDOW stratum AS (PARTITION BY source, category) QUALIFY rank <= 20"""

BATCH_COMPARISON = f"""{_DIAGNOSED_CTE}, pairs AS (
    SELECT batch_id, lag(batch_id) OVER (ORDER BY started_at, batch_id) AS previous_batch_id
    FROM prediction_batches QUALIFY previous_batch_id IS NOT NULL
)
SELECT pairs.batch_id, category, previous_batch_id,
       count(*) FILTER (d.batch_id = previous_batch_id) AS n_before,
       count(*) FILTER (d.batch_id = pairs.batch_id) AS n_after, n_after - n_before AS change
FROM pairs JOIN diagnosed d ON d.batch_id IN (pairs.batch_id, previous_batch_id)
GROUP BY pairs.batch_id, category, previous_batch_id"""

REPROCESS_QUEUE = f"""{_DIAGNOSED_CTE}
SELECT path, source, run_id, count(*) AS n_errors,
       min(logged_at) AS first_logged_at, max(logged_at) AS last_logged_at
FROM diagnosed WHERE size_bytes != 0 AND has_warning GROUP BY path, source, run_id"""

FAILURE_TRANSITIONS = r"""
WITH batches AS (
    SELECT batch_id, row_number() OVER (ORDER BY started_at, batch_id) AS k FROM prediction_batches
), histories AS (
    SELECT list(DISTINCT k) AS failed FROM prediction_errors JOIN batches USING (batch_id)
    WHERE path IS NOT NULL GROUP BY replace(path, '\', '/')
)
SELECT batch_id,
       count(*) FILTER (k IN failed) AS n_failing,
       count(*) FILTER (k = list_min(failed)) AS n_new,
       count(*) FILTER (k IN failed AND k - 1 IN failed) AS n_persisting,
       count(*) FILTER (k IN failed AND k - 1 NOT IN failed AND k > list_min(failed)) AS n_returned,
       count(*) FILTER (k NOT IN failed) AS n_resolved
FROM batches LEFT JOIN histories ON list_has_any(failed, [k - 1, k]) GROUP BY batch_id"""

TRACEBACK_SIGNATURES = r"""
WITH calls AS (
    SELECT *, regexp_extract(
        chr(10) || replace(coalesce(traceback, ''), chr(13) || chr(10), chr(10)),
        '(?s).*\n *File "([^\n]*)", line [0-9]+, in ([^\n]*)(.*)', ['file', 'name', 'rest']) AS last
    FROM prediction_errors
)
SELECT split_part(regexp_extract(last.rest, '\n([^ \t\n][^\n]*)', 1), ':', 1) AS exception,
       regexp_extract(last.file, '[^/\\]*$') AS file_name, last.name AS function_name,
       count(*) AS n_errors, count(DISTINCT replace(path, '\', '/')) AS n_files,
       min(logged_at) AS first_seen, max(logged_at) AS last_seen
FROM calls GROUP BY ALL"""

EXPORTED_LOG = """
SELECT batch_id, nullif(path, '') AS path, frame, nullif(stage, '') AS stage,
       nullif(error, '') AS error, nullif(detail, '') AS detail, nullif(traceback, '') AS traceback,
       logged_at
FROM prediction_errors"""
