WITH totals AS (
    SELECT 'region' AS table_name, [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM region
    UNION ALL BY NAME
    SELECT 'nation' AS table_name, [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM nation
    UNION ALL BY NAME
    SELECT 'customer' AS table_name, [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM customer
    UNION ALL BY NAME
    SELECT 'supplier' AS table_name, [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM supplier
    UNION ALL BY NAME
    SELECT 'part' AS table_name, [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM part
    UNION ALL BY NAME
    SELECT 'orders' AS table_name, [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM orders
    UNION ALL BY NAME
    SELECT 'lineitem' AS table_name, [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM lineitem
    UNION ALL BY NAME
    SELECT 'events' AS table_name, [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM events
)
SELECT table_name, column_name, counts[1] AS row_count, counts[1] - counts[2] AS null_count,
       CASE WHEN null_count > 0 THEN 'has_nulls' WHEN counts[3] < row_count THEN 'has_repeats' ELSE 'candidate' END
           AS verdict
FROM (UNPIVOT totals ON COLUMNS(* EXCLUDE (table_name)) INTO NAME column_name VALUE counts)
WHERE row_count > 0
