WITH RECURSIVE rooted AS (
    SELECT *, 0 AS depth, []::BIGINT[] AS ancestors FROM archive_entries WHERE is_dir AND parent_id IS NULL
    UNION ALL
    SELECT child.*, parent.depth + 1, list_append(parent.ancestors, parent.entry_id)
    FROM rooted parent JOIN archive_entries child ON child.parent_id = parent.entry_id
    WHERE parent.is_dir
), below AS (
    SELECT unnest(ancestors) AS entry_id, is_dir, is_file AND NOT is_dir AS counts, size_bytes, modified_at FROM rooted
)
SELECT entry_id, entry_path, depth,
       count(*) FILTER (below.is_dir) AS folder_count,
       count(*) FILTER (counts) AS file_count,
       coalesce(sum(below.size_bytes) FILTER (counts), 0)::BIGINT AS total_bytes,
       max(below.modified_at) FILTER (counts) AS newest_file_at
FROM rooted LEFT JOIN below USING (entry_id)
WHERE rooted.is_dir
GROUP BY ALL
