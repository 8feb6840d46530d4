SELECT *, row_number() OVER (PARTITION BY scan_ts ORDER BY file_size_bytes DESC, file_path) AS size_rank
FROM (SELECT DISTINCT scan_ts, file_path, file_size_bytes, row_count FROM scan_records)
