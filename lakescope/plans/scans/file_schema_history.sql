WITH files AS (
    SELECT *,
           [c FOR c IN column_stats IF c.column_name IS NOT NULL] AS stats,
           [lower(c.column_name) FOR c IN stats] AS names,
           CASE WHEN names IS NOT NULL
                THEN sha256(coalesce(array_to_string(list_sort(names), '|'), ''))[:12] END AS schema_fingerprint
    FROM (SELECT DISTINCT * FROM scan_records)
    WHERE column_stats IS NOT NULL
), islands AS (
    SELECT *, row_number() OVER (PARTITION BY file_path ORDER BY scan_ts)
              - row_number() OVER (PARTITION BY file_path, schema_fingerprint ORDER BY scan_ts) AS island
    FROM files
), versions AS (
    SELECT file_path, schema_fingerprint, min(scan_ts) AS valid_from, count(*) AS scan_count
    FROM islands
    GROUP BY file_path, schema_fingerprint, island
)
SELECT file_path, valid_from, coalesce(lead(valid_from) OVER w, TIMESTAMP '9999-12-31') AS valid_to,
       lead(valid_from) OVER w IS NULL AS is_current, schema_fingerprint, scan_count
FROM versions
WINDOW w AS (PARTITION BY file_path ORDER BY valid_from)
