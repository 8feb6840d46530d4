WITH tries AS (
    SELECT pipeline_run_id, notebook_name, status = 'FAILED' AS failed, start_time, end_time, min(log_id) AS log_id
    FROM execution_log
    WHERE status IN ('SUCCESS', 'FAILED') AND pipeline_run_id <> ''
    GROUP BY ALL
), placed AS (
    SELECT *, row_number() OVER (PARTITION BY pipeline_run_id, notebook_name
                                 ORDER BY start_time DESC NULLS LAST, log_id DESC) = 1 AS is_last
    FROM tries
)
SELECT pipeline_run_id, count(DISTINCT notebook_name) AS notebooks, count(*) AS attempts,
       count(*) FILTER (failed) AS failed_attempts,
       CASE WHEN bool_or(failed AND is_last) THEN 'failed' WHEN bool_or(failed) THEN 'recovered' ELSE 'succeeded' END
           AS outcome,
       first(notebook_name ORDER BY start_time NULLS FIRST, log_id) FILTER (failed) AS first_failed_notebook,
       min(start_time) AS started_at, max(end_time) AS ended_at
FROM placed
GROUP BY pipeline_run_id
