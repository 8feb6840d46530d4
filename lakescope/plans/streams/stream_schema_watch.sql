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
SELECT folder, schema_fingerprint, min(scan_ts) AS first_seen, max(scan_ts) AS last_seen,
       first(file_path ORDER BY scan_ts, file_path) AS first_file,
       min(scan_ts) > min(min(scan_ts)) OVER (PARTITION BY folder) AS is_drift
FROM files
GROUP BY folder, schema_fingerprint
