WITH RECURSIVE reached AS (
    SELECT *, 0 AS depth FROM archive_entries WHERE is_dir AND parent_id IS NULL
    UNION ALL
    SELECT child.*, parent.depth + 1
    FROM reached parent JOIN archive_entries child ON child.parent_id = parent.entry_id
    WHERE parent.is_dir AND parent.list_error IS NULL
)
SELECT entry_id, entry_name AS file_name, entry_path AS file_path, size_bytes AS file_size_bytes, depth
FROM reached
WHERE is_file AND NOT is_dir
