WITH kept AS (
    SELECT *, bool_or(is_current) OVER k AS is_open, max(greatest(valid_from, valid_to)) OVER k AS last_end
    FROM sku_history
    WINDOW k AS (PARTITION BY sku, ean, asin)
    QUALIFY row_number() OVER (PARTITION BY sku, ean, asin, valid_from ORDER BY surrogate_key DESC) = 1
), starts AS (
    SELECT * FROM kept
    WINDOW w AS (PARTITION BY sku, ean, asin ORDER BY valid_from)
    QUALIFY row_number() OVER w = 1 OR ean_qty_per_sku IS DISTINCT FROM lag(ean_qty_per_sku) OVER w
)
SELECT surrogate_key, sku, ean, asin, ean_qty_per_sku, valid_from,
       coalesce(lead(valid_from) OVER w, if(is_open, TIMESTAMP '9999-12-31', last_end)) AS valid_to,
       is_open AND lead(valid_from) OVER w IS NULL AS is_current
FROM starts
WINDOW w AS (PARTITION BY sku, ean, asin ORDER BY valid_from)
