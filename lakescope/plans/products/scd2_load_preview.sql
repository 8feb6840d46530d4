WITH sides AS (
    SELECT sku, ean, asin, ean_qty_per_sku AS qty, true AS is_source FROM sku_source
    UNION ALL
    SELECT sku, ean, asin, ean_qty_per_sku, false FROM sku_history WHERE is_current
), listed AS (
    SELECT sku, ean, asin,
           coalesce(list(qty) FILTER (is_source), []) AS offered, coalesce(list(qty) FILTER (NOT is_source), []) AS held
    FROM sides
    GROUP BY ALL
), judged AS (
    SELECT *, sku IS NULL OR ean IS NULL OR asin IS NULL AS null_key,
           NOT null_key AND len([a FOR a IN list_distinct(offered) IF len([b FOR b IN held IF a <> b]) > 0]) > 0
               AS expires
    FROM listed
)
SELECT sku, ean, asin, len(offered) AS source_rows, len(held) AS current_rows,
       if(expires, len(held), 0) AS rows_to_expire,
       len([q FOR q IN offered IF null_key OR expires OR q IS NULL OR NOT list_contains(held, q)]) AS rows_to_insert,
       CASE WHEN source_rows = 0 THEN 'missing' WHEN null_key THEN 'null_key' WHEN current_rows = 0 THEN 'new'
            WHEN expires THEN 'changed' WHEN rows_to_insert > 0 THEN 'extra_current' ELSE 'unchanged' END AS outcome
FROM judged
