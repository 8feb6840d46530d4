WITH placed AS (
    SELECT *, time_bucket(INTERVAL 6 HOURS, reported_at) - to_hours(unnest([0, 6, 12, 18])) AS window_start
    FROM (SELECT DISTINCT * FROM notebook_exits)
    WHERE notebook_name IS NOT NULL AND status IN ('SUCCESS', 'FAILED')
)
SELECT notebook_name, window_start, window_start + INTERVAL 24 HOURS AS window_end, count(*) AS runs,
       count(*) FILTER (status = 'FAILED') AS failures, 100 * failures / runs AS failure_pct
FROM placed
GROUP BY 1, 2
HAVING failures > 0
