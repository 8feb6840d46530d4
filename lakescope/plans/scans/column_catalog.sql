WITH files AS (
    SELECT *,
           regexp_extract(replace(file_path, '\', '/'), '(?s)^(.*)/', 1) AS folder,
           [c FOR c IN column_stats IF c.column_name IS NOT NULL] AS stats,
           [lower(c.column_name) FOR c IN stats] AS names
    FROM (SELECT * FROM scan_records QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY scan_ts DESC) = 1)
), entries AS (
    SELECT scan_ts, folder, row_count, lower(c.column_name) AS column_name, c.column_type, c.null_count
    FROM (SELECT *, unnest([stats[list_position(names, n)] FOR n IN list_distinct(names)]) AS c FROM files)
), usual AS (
    SELECT column_name, column_type AS usual_type
    FROM entries
    WHERE column_type IS NOT NULL
    GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, column_type) = 1
)
SELECT column_name, count(*) AS file_count, count(DISTINCT folder) AS folder_count,
       count(DISTINCT column_type) AS type_count, usual_type,
       coalesce(sum(row_count) FILTER (row_count > 0 AND null_count IS NOT NULL), 0)::BIGINT AS counted_rows,
       100 * sum(null_count) FILTER (row_count > 0) / counted_rows AS null_pct
FROM entries LEFT JOIN usual USING (column_name)
GROUP BY column_name, usual_type
