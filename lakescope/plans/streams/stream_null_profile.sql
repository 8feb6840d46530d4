WITH wide AS (
    SELECT event_ts::DATE AS event_date, count(*) AS row_count, max(loaded_at) AS last_loaded_at, count(COLUMNS(*))
    FROM stock_ledger
    GROUP BY 1
), days AS (
    UNPIVOT wide ON COLUMNS(* EXCLUDE (event_date, row_count, last_loaded_at)) INTO NAME column_name VALUE filled
)
SELECT event_date, column_name, row_count, row_count - filled AS null_count,
       (null_count * 10000 // row_count
        + (2 * (null_count * 10000 % row_count) + null_count * 10000 // row_count % 2 > row_count)::INT) / 100
           AS null_pct,
       last_loaded_at
FROM days
