WITH starts AS (
    SELECT *, lag(ean_qty_per_sku) OVER (PARTITION BY sku, ean, asin ORDER BY valid_from, surrogate_key) AS old_qty,
           row_number() OVER (PARTITION BY sku, ean, asin, ean_qty_per_sku ORDER BY valid_from, surrogate_key) > 1
               AS is_return
    FROM sku_history
    WHERE ean_qty_per_sku IS NOT NULL
    QUALIFY old_qty IS DISTINCT FROM ean_qty_per_sku
)
SELECT surrogate_key, valid_from, sku, ean, asin, old_qty, ean_qty_per_sku AS new_qty,
       (epoch_us(valid_from) - epoch_us(lag(valid_from) OVER w)) // 1000000 AS held_sec, is_return
FROM starts
WINDOW w AS (PARTITION BY sku, ean, asin ORDER BY valid_from, surrogate_key)
QUALIFY held_sec IS NOT NULL
