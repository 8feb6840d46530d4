SELECT notebook_name, coalesce(start_time, logged_at)::DATE AS run_date, count(*) AS runs,
       count(*) FILTER (status = 'SUCCESS') AS succeeded,
       count(*) FILTER (status = 'FAILED') AS failed,
       100 * failed / runs AS failure_pct,
       (sum(duration_sec) FILTER (duration_sec >= 0))::BIGINT AS total_sec,
       avg(duration_sec) FILTER (duration_sec >= 0) AS avg_sec,
       max(duration_sec) FILTER (duration_sec >= 0) AS max_sec
FROM execution_log
GROUP BY 1, 2
