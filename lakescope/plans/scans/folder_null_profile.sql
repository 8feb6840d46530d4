WITH files AS (
    SELECT *,
           regexp_extract(replace(file_path, '\', '/'), '(?s)^(.*)/', 1) AS folder,
           [c FOR c IN column_stats IF c.column_name IS NOT NULL] AS stats,
           [lower(c.column_name) FOR c IN stats] AS names
    FROM (SELECT DISTINCT * FROM scan_records)
    WHERE row_count > 0
), taken AS (
    SELECT * FROM files WHERE len([c FOR c IN stats IF c.null_count IS NULL]) = 0
), entries AS (
    SELECT scan_ts, folder, row_count, lower(c.column_name) AS column_name, c.column_type, c.null_count
    FROM (SELECT *, unnest([stats[list_position(names, n)] FOR n IN list_distinct(names)]) AS c FROM taken)
), totals AS (
    SELECT scan_ts, folder, sum(row_count)::BIGINT AS total_rows FROM taken GROUP BY ALL
)
SELECT scan_ts, folder, column_name, count(*) AS files_with_column, total_rows, sum(null_count)::BIGINT AS stored_nulls,
       total_rows - sum(row_count)::BIGINT AS absent_rows, 100 * (stored_nulls + absent_rows) / total_rows AS null_pct
FROM entries JOIN totals USING (scan_ts, folder)
GROUP BY scan_ts, folder, column_name, total_rows
