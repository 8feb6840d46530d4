WITH placed AS (
    SELECT *, row_number() OVER w AS age, count(*) FILTER (status = 'SUCCESS') OVER w AS successes_since
    FROM execution_log
    WINDOW w AS (PARTITION BY notebook_name ORDER BY start_time DESC NULLS LAST, log_id DESC)
)
SELECT notebook_name,
       max(log_id) FILTER (age = 1) AS last_log_id,
       max(status) FILTER (age = 1) AS last_status,
       max(start_time) FILTER (age = 1) AS last_start,
       max(error_message) FILTER (age = 1) AS last_error,
       max(start_time) FILTER (status = 'SUCCESS') AS last_success_at,
       count(*) FILTER (status = 'FAILED' AND successes_since = 0) AS failures_since_success
FROM placed
GROUP BY notebook_name
