WITH reached AS (
    SELECT *, max(valid_to) OVER (PARTITION BY sku, ean, asin ORDER BY valid_from, surrogate_key
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
    FROM sku_history
)
SELECT sku, ean, asin, count(*) AS versions,
       count(*) FILTER (is_current) AS current_rows,
       count(*) FILTER (valid_from < reach) AS overlap_rows,
       count(*) FILTER (valid_from > reach) AS gap_rows,
       count(*) FILTER (valid_to <= valid_from) AS bad_range_rows,
       count(*) FILTER (is_current <> (valid_to = TIMESTAMP '9999-12-31')) AS bad_flag_rows,
       count(*) FILTER (sku IS NULL OR ean IS NULL OR asin IS NULL OR ean_qty_per_sku IS NULL) AS null_rows
FROM reached
GROUP BY ALL
HAVING current_rows > 1 OR overlap_rows + gap_rows + bad_range_rows + bad_flag_rows + null_rows > 0
