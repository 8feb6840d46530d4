WITH listed AS (
    SELECT entry_path AS file_path, * FROM archive_entries WHERE is_file
    QUALIFY row_number() OVER (PARTITION BY entry_path ORDER BY entry_id DESC) = 1
), scanned AS (
    SELECT * FROM scan_records QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY scan_ts DESC) = 1
)
SELECT file_path,
       CASE WHEN scan_ts IS NULL THEN 'new'
            WHEN entry_id IS NULL THEN 'gone'
            WHEN size_bytes <> file_size_bytes OR coalesce(listed.modified_at <> scanned.modified_at, true)
            THEN 'changed'
            WHEN scan_error IS NOT NULL THEN 'retry'
            ELSE 'keep' END AS action,
       scan_ts AS last_scan_ts,
       if(action IN ('new', 'changed', 'retry'), size_bytes, 0) AS bytes_to_read
FROM listed FULL JOIN scanned USING (file_path)
