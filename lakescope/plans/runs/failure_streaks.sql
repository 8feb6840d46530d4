WITH runs AS (
    SELECT *, row_number() OVER w AS place, lead(start_time) OVER w AS next_start,
           row_number() OVER (PARTITION BY notebook_name, status ORDER BY start_time, log_id) AS place_in_status
    FROM execution_log
    WHERE start_time IS NOT NULL AND status IN ('SUCCESS', 'FAILED')
    WINDOW w AS (PARTITION BY notebook_name ORDER BY start_time, log_id)
)
SELECT arg_min(log_id, place) AS first_log_id, notebook_name, min(start_time) AS first_failed_at,
       max(start_time) AS last_failed_at, count(*) AS failures, last(next_start ORDER BY place) AS recovered_at,
       (epoch_us(recovered_at) - epoch_us(first_failed_at)) // 1000000 AS recovery_sec
FROM runs
WHERE status = 'FAILED'
GROUP BY notebook_name, place - place_in_status
