SELECT ledger_id,
       CASE WHEN event_ts IS NULL THEN 'no_time' WHEN known.sku IS NULL THEN 'unknown_key'
            WHEN h.valid_from IS NULL THEN 'no_version' ELSE 'matched' END AS match_status,
       surrogate_key, valid_from, ean_qty_per_sku, quantity::BIGINT * ean_qty_per_sku AS ean_units
FROM stock_ledger l
LEFT JOIN (SELECT DISTINCT sku, ean, asin FROM sku_history) known
       ON l.sku = known.sku AND l.ean = known.ean AND l.asin = known.asin
LEFT JOIN sku_history h
       ON l.sku = h.sku AND l.ean = h.ean AND l.asin = h.asin AND valid_from <= event_ts AND event_ts < valid_to
QUALIFY row_number() OVER (PARTITION BY ledger_id ORDER BY valid_from DESC, surrogate_key DESC) = 1
