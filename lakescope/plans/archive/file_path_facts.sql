WITH scaled AS (
    SELECT *,
           len([p FOR p IN range(1, 6) IF abs(size_bytes::HUGEINT) >= 1::HUGEINT << (10 * p)]) AS steps,
           1::HUGEINT << (10 * steps) AS unit,
           abs(size_bytes::HUGEINT) * 100 AS amount,
           amount // unit + (2 * (amount % unit) + amount // unit % 2 > unit)::INT AS cents,
           format('{}{}.{:02d} {}', if(size_bytes < 0, '-', ''), cents::BIGINT // 100, cents::BIGINT % 100,
                  ['B', 'KB', 'MB', 'GB', 'TB', 'PB'][steps + 1]) AS friendly
    FROM archive_entries
)
SELECT entry_id,
       regexp_extract(replace(entry_path, '\', '/'), '(?s)^(.*)/', 1) AS folder,
       lower(regexp_extract(entry_name, '\.[^.]*$')) AS file_extension,
       file_extension IN ('.csv', '.tsv', '.parquet', '.json', '.delta', '.avro', '.orc') AS is_supported,
       CASE WHEN is_supported THEN file_extension[2:] END AS format_label,
       friendly AS file_size_friendly
FROM scaled
WHERE is_file
