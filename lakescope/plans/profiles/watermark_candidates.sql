WITH times AS (
    SELECT loaded_at, unnest(['ledger_date', 'event_ts', 'loaded_at']) AS column_name,
           unnest([ledger_date::TIMESTAMP, event_ts, loaded_at]) AS value
    FROM stock_ledger
), marked AS (
    SELECT *, max(value) OVER (PARTITION BY column_name ORDER BY loaded_at
                               RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) AS watermark
    FROM times
)
SELECT column_name, count(loaded_at) AS row_count, count(loaded_at) - count(value) AS null_count,
       count(*) FILTER (value <= watermark) AS missed_rows,
       max((epoch_us(watermark) - epoch_us(value)) // 1000000) FILTER (value <= watermark) AS max_lag_sec,
       null_count + missed_rows = 0 AS is_safe
FROM unnest(['ledger_date', 'event_ts', 'loaded_at']) candidates(column_name) LEFT JOIN marked USING (column_name)
GROUP BY column_name
