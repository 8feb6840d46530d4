WITH RECURSIVE files AS (
    SELECT *,
           [c FOR c IN column_stats IF c.column_name IS NOT NULL] AS stats,
           [lower(c.column_name) FOR c IN stats] AS names
    FROM (SELECT DISTINCT * FROM scan_records)
), schemas AS (
    SELECT list_sort(list_distinct(names)) AS column_names, count(DISTINCT file_path) AS file_count
    FROM files
    WHERE len(names) > 0
    GROUP BY 1
), numbered AS (
    SELECT *, row_number() OVER (ORDER BY column_names) AS id FROM schemas
), uses AS (
    SELECT id, len(column_names) AS size, unnest(column_names) AS name FROM numbered
), links AS (
    SELECT a.id AS a, b.id AS b
    FROM uses a JOIN uses b USING (name)
    GROUP BY a.id, b.id, a.size, b.size
    HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
), reach AS (
    SELECT a, b FROM links
    UNION
    SELECT reach.a, links.b FROM reach JOIN links ON reach.b = links.a
)
SELECT own.column_names, own.file_count, min(other.column_names) AS family_columns, count(*) AS family_size
FROM reach JOIN numbered own ON own.id = reach.a JOIN numbered other ON other.id = reach.b
GROUP BY ALL
