WITH files AS (
    SELECT *,
           lower(regexp_extract(file_path, '\.[^./\\]*$')) AS file_extension,
           CASE WHEN file_extension NOT IN ('.csv', '.tsv', '.parquet', '.json', '.delta', '.avro', '.orc')
                THEN 'unsupported_format'
                WHEN column_stats IS NULL THEN 'read_error'
                WHEN scan_error IS NOT NULL THEN 'partial_error'
                ELSE 'success' END AS scan_status
    FROM (SELECT DISTINCT * FROM scan_records)
)
SELECT scan_ts, 'extension' AS breakdown, file_extension AS label, count(*) AS file_count FROM files GROUP BY ALL
UNION ALL
SELECT scan_ts, 'status', scan_status, count(*) FROM files GROUP BY ALL
