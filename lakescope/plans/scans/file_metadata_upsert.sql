SELECT file_path, min(scan_ts) OVER w AS first_seen, scan_ts AS last_seen, count(*) OVER w AS times_seen,
       file_size_bytes, modified_at, row_count, scan_error, scan_ts < max(scan_ts) OVER () AS is_missing
FROM (SELECT DISTINCT * FROM scan_records)
WINDOW w AS (PARTITION BY file_path)
QUALIFY scan_ts = max(scan_ts) OVER w
