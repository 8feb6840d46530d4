WITH wide AS (
    SELECT ledger_date, count(*) AS row_count, count(COLUMNS(* EXCLUDE (ledger_date)))
    FROM stock_ledger
    WHERE ledger_date IS NOT NULL
    GROUP BY ledger_date
), days AS (
    SELECT ledger_date, column_name, row_count, row_count - filled AS null_count
    FROM (UNPIVOT wide ON COLUMNS(* EXCLUDE (ledger_date, row_count)) INTO NAME column_name VALUE filled)
), compared AS (
    SELECT *, sum(row_count) OVER w AS prior_rows, sum(null_count) OVER w AS prior_nulls
    FROM days
    WINDOW w AS (PARTITION BY column_name ORDER BY ledger_date
                 RANGE BETWEEN INTERVAL 7 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING)
)
SELECT ledger_date, column_name, row_count, null_count, 100 * null_count / row_count AS null_pct,
       100 * prior_nulls / prior_rows AS prior_null_pct,
       coalesce(5 * abs(null_count * prior_rows - prior_nulls * row_count) > row_count * prior_rows, false) AS is_jump
FROM compared
