WITH marked AS (
    SELECT *, reported_at > lag(reported_at) OVER (PARTITION BY notebook_name ORDER BY reported_at, exit_id)
                            + INTERVAL 30 MINUTES AS is_apart
    FROM (SELECT DISTINCT * FROM notebook_exits)
    WHERE notebook_name IS NOT NULL AND status = 'FAILED'
), numbered AS (
    SELECT *, count(*) FILTER (is_apart) OVER (PARTITION BY notebook_name ORDER BY reported_at, exit_id) AS burst
    FROM marked
)
SELECT notebook_name, min(reported_at) AS burst_start, max(reported_at) AS burst_end, count(*) AS failures,
       first(exit_id ORDER BY reported_at, exit_id) AS first_exit_id,
       first(activity_error ORDER BY reported_at, exit_id) AS first_error
FROM numbered
GROUP BY notebook_name, burst
