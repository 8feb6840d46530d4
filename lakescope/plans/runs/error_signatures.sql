SELECT regexp_extract(coalesce(error_message, ''), '^[^\r\n]*')
           -- DuckDB's lower() lacks two of Unicode's rules: the final sigma, and the dot that İ keeps.
           .regexp_replace('(\pL)Σ(\PL|$)', '\1ς\2', 'g')
           .replace('İ', 'i' || chr(775))
           .lower()
           .regexp_replace('[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}', '<id>', 'g')
           .regexp_replace('[0-9]+', '#', 'g')
           .regexp_replace('[ \t]+', ' ', 'g')
           .trim(' ') AS signature,
       count(*) AS failures, count(DISTINCT notebook_name) AS notebooks, min(start_time) AS first_seen,
       max(start_time) AS last_seen, min(log_id) AS example_log_id
FROM execution_log
WHERE status = 'FAILED'
GROUP BY 1
