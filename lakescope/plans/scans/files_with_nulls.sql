WITH entries AS (
    SELECT scan_ts, file_path, row_count, unnest(column_stats, recursive := true),
           generate_subscripts(column_stats, 1) AS place
    FROM (SELECT DISTINCT * FROM scan_records)
    WHERE row_count > 0
), shares AS (
    SELECT *,
           (null_count * 10000 // row_count
            + (2 * (null_count * 10000 % row_count) + null_count * 10000 // row_count % 2 > row_count)::INT) AS cents
    FROM entries
    WHERE column_name IS NOT NULL AND null_count >= 0
)
SELECT scan_ts, file_path,
       list(column_name ORDER BY place) FILTER (cents > 0) AS has_nulls_in_cols,
       list(format('{}: {}.{:02d}', column_name, cents // 100, cents % 100) ORDER BY place) AS null_pct_per_col
FROM shares
GROUP BY ALL
HAVING max(cents) > 0
