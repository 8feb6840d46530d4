WITH files AS (
    SELECT *,
           regexp_extract(replace(file_path, '\', '/'), '(?s)^(.*)/', 1) AS folder,
           [c FOR c IN column_stats IF c.column_name IS NOT NULL] AS stats,
           [lower(c.column_name) FOR c IN stats] AS names
    FROM (SELECT DISTINCT * FROM scan_records)
    WHERE column_stats IS NOT NULL
), usual AS (
    SELECT scan_ts, folder, list_sort(list_distinct(names)) AS usual_names, count(*) AS usual_files
    FROM files
    GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (PARTITION BY scan_ts, folder ORDER BY count(*) DESC, min(file_path)) = 1
)
SELECT scan_ts, file_path, folder,
       [n FOR n IN usual_names IF NOT list_contains(names, n)] AS missing_columns,
       [n FOR n IN list_sort(list_distinct(names)) IF NOT list_contains(usual_names, n)] AS extra_columns,
       usual_files
FROM files JOIN usual USING (scan_ts, folder)
WHERE list_sort(list_distinct(names)) <> usual_names
