WITH figures AS (
    UNPIVOT (SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM stock_ledger)
    ON COLUMNS(*) INTO NAME column_name VALUE counts
), profile AS (
    SELECT column_name, counts[1] AS row_count, counts[1] - counts[2] AS null_count, counts[3] AS distinct_count
    FROM figures
)
SELECT column_name, ordinal_position::INT AS position, row_count, null_count,
       (null_count * 10000 // row_count
        + (2 * (null_count * 10000 % row_count) + null_count * 10000 // row_count % 2 > row_count)::INT) / 100
           AS null_pct,
       distinct_count, distinct_count = row_count AS likely_pk_candidate
FROM profile JOIN information_schema.columns USING (column_name)
WHERE table_name = 'stock_ledger' AND row_count > 0
