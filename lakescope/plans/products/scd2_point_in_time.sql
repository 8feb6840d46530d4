SELECT as_of, sku, ean, asin, ean_qty_per_sku, valid_from, valid_to,
       count(*) OVER (PARTITION BY as_of, sku, ean, asin) AS valid_rows
FROM unnest(['2024-10-01', '2025-01-01', '2025-04-01', '2025-07-01']::TIMESTAMP[]) times(as_of)
JOIN sku_history ON valid_from <= as_of AND as_of < valid_to
QUALIFY row_number() OVER (PARTITION BY as_of, sku, ean, asin ORDER BY valid_from DESC, surrogate_key DESC) = 1
