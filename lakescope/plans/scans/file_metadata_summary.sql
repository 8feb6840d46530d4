WITH files AS (
    SELECT *,
           regexp_extract(file_path, '[^/\\]*$') AS file_name,
           regexp_extract(replace(file_path, '\', '/'), '(?s)^(.*)/', 1) AS folder,
           lower(regexp_extract(file_path, '\.[^./\\]*$')) AS file_extension,
           CASE WHEN file_extension NOT IN ('.csv', '.tsv', '.parquet', '.json', '.delta', '.avro', '.orc')
                THEN 'unsupported_format'
                WHEN column_stats IS NULL THEN 'read_error'
                WHEN scan_error IS NOT NULL THEN 'partial_error'
                ELSE 'success' END AS scan_status,
           [c FOR c IN column_stats IF c.column_name IS NOT NULL] AS stats,
           [lower(c.column_name) FOR c IN stats] AS names,
           CASE WHEN names IS NOT NULL
                THEN sha256(coalesce(array_to_string(list_sort(names), '|'), ''))[:12] END AS schema_fingerprint
    FROM (SELECT DISTINCT * FROM scan_records)
), details AS (
    SELECT scan_ts, file_path, file_extension[2:] AS format_read_as, row_count, len(stats)::INT AS column_count,
           nullif([c.column_name || ': ' || coalesce(c.column_type, '') FOR c IN stats], []) AS column_types,
           schema_fingerprint
    FROM files
    WHERE scan_status IN ('success', 'partial_error')
)
SELECT scan_ts, file_path, file_name, folder, file_extension, scan_status, details.* EXCLUDE (scan_ts, file_path)
FROM files LEFT JOIN details USING (scan_ts, file_path)
