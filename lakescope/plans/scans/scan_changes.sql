WITH files AS (
    SELECT *, dense_rank() OVER (ORDER BY scan_ts) AS scan_no,
           [[c.column_name, c.column_type] FOR c IN column_stats] AS layout
    FROM (SELECT DISTINCT * FROM scan_records)
), changes AS (
    SELECT coalesce(b.scan_no, a.scan_no + 1) AS scan_no,
           coalesce(b.file_path, a.file_path) AS file_path,
           CASE WHEN a.file_path IS NULL THEN 'added'
                WHEN b.file_path IS NULL THEN 'removed'
                WHEN a.layout IS NOT NULL AND b.layout IS NOT NULL AND a.layout IS DISTINCT FROM b.layout THEN 'schema'
                WHEN a.file_size_bytes <> b.file_size_bytes OR a.modified_at IS DISTINCT FROM b.modified_at
                THEN 'rewritten' END AS change_kind,
           coalesce(b.file_size_bytes, 0) - coalesce(a.file_size_bytes, 0) AS bytes_change,
           if(b.file_path IS NULL, 0, b.row_count) - if(a.file_path IS NULL, 0, a.row_count) AS rows_change
    FROM files a FULL JOIN files b ON a.file_path = b.file_path AND a.scan_no + 1 = b.scan_no
)
SELECT scan_ts, changes.* EXCLUDE (scan_no)
FROM changes JOIN (SELECT DISTINCT scan_no, scan_ts FROM files) USING (scan_no)
WHERE scan_no > 1 AND change_kind IS NOT NULL
