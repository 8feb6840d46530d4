WITH files AS (
    SELECT size_bytes,
           string_split(replace(entry_path, '\', '/'), '/')[:-2] AS segments,
           [s FOR s IN segments IF strpos(s, '=') > 1] AS parts
    FROM archive_entries
    WHERE is_file
), layouts AS (
    SELECT coalesce(array_to_string(segments[:list_position(segments, parts[1]) - 1], '/'), '') AS table_path,
           array_to_string([split_part(s, '=', 1) FOR s IN parts], '/') AS partition_columns,
           count(DISTINCT parts) AS partition_count,
           count(*) AS file_count,
           sum(size_bytes)::BIGINT AS total_bytes
    FROM files
    WHERE len(parts) > 0
    GROUP BY 1, 2
)
SELECT *, count(*) OVER (PARTITION BY table_path) > 1 AS is_mixed FROM layouts
