WITH files AS (
    SELECT *,
           [c FOR c IN column_stats IF c.column_name IS NOT NULL] AS stats,
           [lower(c.column_name) FOR c IN stats] AS names,
           CASE WHEN names IS NOT NULL
                THEN sha256(coalesce(array_to_string(list_sort(names), '|'), ''))[:12] END AS schema_fingerprint
    FROM (SELECT DISTINCT * FROM scan_records)
), totals AS (
    SELECT scan_ts, count(*) AS total_files, sum(file_size_bytes)::BIGINT AS total_bytes,
           sum(coalesce(row_count, 0))::BIGINT AS total_rows, count(DISTINCT schema_fingerprint) AS unique_schemas
    FROM files
    GROUP BY scan_ts
), scaled AS (
    SELECT *,
           len([p FOR p IN range(1, 6) IF abs(total_bytes::HUGEINT) >= 1::HUGEINT << (10 * p)]) AS steps,
           1::HUGEINT << (10 * steps) AS unit,
           abs(total_bytes::HUGEINT) * 100 AS amount,
           amount // unit + (2 * (amount % unit) + amount // unit % 2 > unit)::INT AS cents,
           format('{}{}.{:02d} {}', if(total_bytes < 0, '-', ''), cents::BIGINT // 100, cents::BIGINT % 100,
                  ['B', 'KB', 'MB', 'GB', 'TB', 'PB'][steps + 1]) AS friendly
    FROM totals
)
SELECT scan_ts, total_files, total_bytes, friendly AS total_size_friendly, total_rows, unique_schemas FROM scaled
