WITH files AS (
    SELECT *,
           regexp_extract(replace(file_path, '\', '/'), '(?s)^(.*)/', 1) AS folder,
           [c FOR c IN column_stats IF c.column_name IS NOT NULL] AS stats,
           [lower(c.column_name) FOR c IN stats] AS names,
           CASE WHEN names IS NOT NULL
                THEN sha256(coalesce(array_to_string(list_sort(names), '|'), ''))[:12] END AS schema_fingerprint
    FROM (SELECT DISTINCT * FROM scan_records)
    WHERE column_stats IS NOT NULL
)
SELECT scan_ts, schema_fingerprint, count(*) AS file_count, count(DISTINCT folder) AS folder_count,
       min(file_path) AS first_file,
       arg_min([c.column_name FOR c IN stats], file_path) AS column_names,
       arg_min([c.column_name || ': ' || coalesce(c.column_type, '') FOR c IN stats], file_path) AS column_types
FROM files
GROUP BY scan_ts, schema_fingerprint
