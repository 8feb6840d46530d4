WITH files AS (
    SELECT *,
           regexp_extract(replace(file_path, '\', '/'), '(?s)^(.*)/', 1) AS folder,
           [c FOR c IN column_stats IF c.column_name IS NOT NULL] AS stats,
           [lower(c.column_name) FOR c IN stats] AS names
    FROM (SELECT * FROM scan_records QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY scan_ts DESC) = 1)
    WHERE column_stats IS NOT NULL AND modified_at IS NOT NULL
), pairs AS (
    SELECT *, lag(file_path) OVER w AS previous_file, lag(names) OVER w AS old_names, lag(stats) OVER w AS old_stats
    FROM files
    WINDOW w AS (PARTITION BY folder ORDER BY modified_at, file_path)
), steps AS (
    SELECT file_path, folder, modified_at, previous_file,
           [n FOR n IN list_sort(list_distinct(names)) IF NOT list_contains(old_names, n)] AS added_columns,
           [n FOR n IN list_sort(list_distinct(old_names)) IF NOT list_contains(names, n)] AS removed_columns,
           [n FOR n IN list_sort(list_distinct(names))
              IF list_contains(old_names, n)
                 AND coalesce(stats[list_position(names, n)].column_type, '')
                     <> coalesce(old_stats[list_position(old_names, n)].column_type, '')] AS retyped_columns
    FROM pairs
    WHERE previous_file IS NOT NULL
)
SELECT *, len(removed_columns) + len(retyped_columns) = 0 AS is_additive
FROM steps
WHERE len(added_columns) + len(removed_columns) + len(retyped_columns) > 0
