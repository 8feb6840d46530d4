WITH files AS (
    SELECT *,
           regexp_extract(file_path, '[^/\\]*$') AS file_name
    FROM (SELECT DISTINCT * FROM scan_records)
), scaled AS (
    SELECT *,
           len([p FOR p IN range(1, 6) IF abs(file_size_bytes::HUGEINT) >= 1::HUGEINT << (10 * p)]) AS steps,
           1::HUGEINT << (10 * steps) AS unit,
           abs(file_size_bytes::HUGEINT) * 100 AS amount,
           amount // unit + (2 * (amount % unit) + amount // unit % 2 > unit)::INT AS cents,
           format('{}{}.{:02d} {}', if(file_size_bytes < 0, '-', ''), cents::BIGINT // 100, cents::BIGINT % 100,
                  ['B', 'KB', 'MB', 'GB', 'TB', 'PB'][steps + 1]) AS friendly
    FROM files
)
SELECT scan_ts, (row_number() OVER (PARTITION BY scan_ts ORDER BY file_size_bytes DESC, file_path))::INT AS size_rank,
       file_path, file_name, friendly AS file_size_friendly, row_count
FROM scaled
QUALIFY size_rank <= 10
