SELECT log_id, notebook_name, start_time, duration_sec, (count(*) OVER w)::INT AS baseline_runs,
       median(duration_sec) OVER w AS median_sec
FROM execution_log
WHERE status = 'SUCCESS' AND start_time IS NOT NULL AND duration_sec >= 0
WINDOW w AS (PARTITION BY notebook_name ORDER BY start_time, log_id ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
QUALIFY baseline_runs >= 5 AND duration_sec > 3 * median_sec
