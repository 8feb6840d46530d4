WITH exits AS (
    SELECT *, CASE WHEN json_valid(exit_payload) THEN exit_payload END AS payload,
           [CASE WHEN regexp_full_match(t, '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3])(:[0-5]\d){2}(\.\d{1,6})?'
                                           || '(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?') THEN t END
            FOR t IN [payload ->> 'start_time', payload ->> 'end_time']] AS texts,
           [regexp_extract(t, '(Z|[+-]\d\d:\d\d)$') FOR t IN texts] AS zones,
           [try_cast(texts[i][:len(texts[i]) - len(zones[i])] AS TIMESTAMP)
            - to_minutes(coalesce(try_cast(zones[i][:3] AS INT) * 60 + try_cast(zones[i][1] || zones[i][5:] AS INT), 0))
            FOR i IN [1, 2]] AS times
    FROM (SELECT DISTINCT * FROM notebook_exits)
    WHERE len(pipeline_run_id) <= 200 AND len(notebook_name) <= 200 AND len(status) <= 20
)
SELECT * FROM execution_log
UNION ALL
SELECT (SELECT coalesce(max(log_id), 0) FROM execution_log) + row_number() OVER (ORDER BY reported_at, exit_id),
       pipeline_run_id, notebook_name, status, times[1], times[2],
       CASE WHEN (zones[1] = '') = (zones[2] = '')
            THEN try_cast((epoch_us(times[2]) - epoch_us(times[1])) // 1000000 AS INT) END,
       CASE WHEN status = 'FAILED' THEN nullif(activity_error, '') END,
       TIMESTAMP '2025-09-01'
FROM exits
