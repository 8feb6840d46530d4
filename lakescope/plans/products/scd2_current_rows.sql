SELECT sku, ean, asin, surrogate_key, ean_qty_per_sku, valid_from,
       count(*) OVER (PARTITION BY sku, ean, asin) AS current_rows
FROM sku_history
WHERE is_current
QUALIFY row_number() OVER (PARTITION BY sku, ean, asin ORDER BY valid_from DESC, surrogate_key DESC) = 1
