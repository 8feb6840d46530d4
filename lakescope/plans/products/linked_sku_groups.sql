WITH RECURSIVE codes AS (
    SELECT DISTINCT sku, unnest(['ean', 'asin']) AS kind, unnest([ean, asin]) AS code
    FROM sku_history
    WHERE sku IS NOT NULL
), links AS (
    SELECT a.sku AS a, b.sku AS b FROM codes a JOIN codes b USING (kind, code) WHERE NOT regexp_full_match(code, '0*')
), reach AS (
    SELECT sku, sku AS other FROM codes
    UNION
    SELECT sku, b FROM reach JOIN links ON other = a
)
SELECT sku, min(other) AS group_sku, count(DISTINCT other) AS group_size FROM reach GROUP BY sku
