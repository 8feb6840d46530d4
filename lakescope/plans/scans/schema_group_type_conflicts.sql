WITH files AS (
    SELECT *,
           [c FOR c IN column_stats IF c.column_name IS NOT NULL] AS stats,
           [lower(c.column_name) FOR c IN stats] AS names,
           CASE WHEN names IS NOT NULL
                THEN sha256(coalesce(array_to_string(list_sort(names), '|'), ''))[:12] END AS schema_fingerprint
    FROM (SELECT DISTINCT * FROM scan_records)
), types AS (
    SELECT scan_ts, schema_fingerprint, lower(c.column_name) AS column_name, c.column_type,
           count(DISTINCT file_path) AS file_count, min(file_path) AS first_file
    FROM (SELECT scan_ts, schema_fingerprint, file_path, unnest(stats) AS c FROM files)
    WHERE c.column_type IS NOT NULL
    GROUP BY ALL
)
SELECT * FROM types QUALIFY count(*) OVER (PARTITION BY scan_ts, schema_fingerprint, column_name) > 1
