WITH found AS (
    SELECT split_part(file_path, '/', 4) AS table_name, count(*) AS files
    FROM lake_files
    WHERE regexp_full_match(file_path, 'Files/feeds/parquet/[^/]*/[^/]*[.]parquet')
    GROUP BY 1
), settings AS (
    SELECT * FROM registry_settings WHERE table_name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY table_name ORDER BY entry_no DESC) = 1
)
SELECT table_name,
       CASE WHEN entry_no IS NULL THEN 'new' WHEN files IS NULL THEN 'gone' ELSE 'kept' END AS registry_state,
       coalesce(files, 0) AS file_count, coalesce(primary_keys, []) AS primary_keys, watermark_column,
       coalesce(load_type, 'full_snapshot') AS load_type, coalesce(partition_columns, []) AS partition_columns,
       coalesce(z_order_columns, []) AS z_order_columns, coalesce(enabled, true) AS enabled,
       coalesce(priority, 1) AS priority, coalesce(owner, '') AS owner, coalesce(sla_minutes, 60) AS sla_minutes
FROM found FULL JOIN settings USING (table_name)
