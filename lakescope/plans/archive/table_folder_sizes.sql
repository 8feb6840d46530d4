WITH sizes AS (
    SELECT folder.entry_id,
           rtrim(folder.entry_name, '/') AS table_name,
           if(folder.list_error IS NULL, 'ok', 'error') AS status,
           CASE WHEN folder.list_error IS NULL THEN count(child.entry_id) END AS parquet_files,
           CASE WHEN folder.list_error IS NULL THEN coalesce(sum(child.size_bytes), 0)::BIGINT END AS total_bytes
    FROM archive_entries base
    JOIN archive_entries folder ON folder.parent_id = base.entry_id AND folder.is_dir
    LEFT JOIN archive_entries child ON child.parent_id = folder.entry_id AND child.entry_name LIKE '%.parquet'
    WHERE base.entry_path = 'Archive/tables'
    GROUP BY folder.entry_id, folder.entry_name, folder.list_error
)
SELECT *, round_even(total_bytes * 10 / 1048576, 0) / 10 AS total_mb FROM sizes
