WITH files AS (
    SELECT *,
           replace(file_path, '\', '/') AS slashed,
           [lower(c.column_name) FOR c IN column_stats IF c.column_name IS NOT NULL] AS names
    FROM (SELECT DISTINCT * FROM scan_records)
    WHERE column_stats IS NOT NULL AND scan_error IS NULL AND file_size_bytes < 32 * 1024 * 1024
)
SELECT scan_ts,
       regexp_extract(slashed, '(?s)^(.*)/', 1) AS folder,
       lower(regexp_extract(slashed, '\.[^./]*$')) AS file_extension,
       sha256(coalesce(array_to_string(list_sort(names), '|'), ''))[:12] AS schema_fingerprint,
       count(*) AS small_files,
       sum(file_size_bytes)::BIGINT AS total_bytes,
       greatest(ceil(total_bytes / (128 * 1024 * 1024)), 1)::BIGINT AS files_after
FROM files
GROUP BY 1, 2, 3, 4
HAVING small_files >= 5
