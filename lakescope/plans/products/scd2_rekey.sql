SELECT row_number() OVER (ORDER BY valid_from, h.surrogate_key) AS surrogate_key, h.* EXCLUDE (surrogate_key),
       h.surrogate_key AS old_surrogate_key, count(*) OVER (PARTITION BY h.surrogate_key) > 1 AS was_shared
FROM sku_history h
