WITH runs AS (
    SELECT * FROM execution_log WHERE end_time > start_time
), starts AS (
    SELECT a.log_id, a.start_time, count(*) AS running
    FROM runs a JOIN runs b ON b.start_time <= a.start_time AND a.start_time < b.end_time
    GROUP BY ALL
)
SELECT start_time::DATE AS run_date, count(*) AS runs_started, max(running) AS peak_running,
       first(start_time ORDER BY running DESC, start_time) AS peak_at
FROM starts
GROUP BY 1
