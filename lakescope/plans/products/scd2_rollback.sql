SELECT * REPLACE (
    if(NOT is_current AND valid_to > TIMESTAMP '2025-04-01', TIMESTAMP '9999-12-31', valid_to) AS valid_to,
    is_current OR valid_to > TIMESTAMP '2025-04-01' AS is_current
)
FROM sku_history
WHERE valid_from <= TIMESTAMP '2025-04-01'
