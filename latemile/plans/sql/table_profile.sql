WITH counted AS (
    SELECT 'customers' AS table_name, [count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] AS '\0' FROM customers
    UNION ALL BY NAME
    SELECT 'sellers' AS table_name, [count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] AS '\0' FROM sellers
    UNION ALL BY NAME
    SELECT 'category_translation' AS table_name, [count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] AS '\0'
    FROM category_translation
    UNION ALL BY NAME
    SELECT 'products' AS table_name, [count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] AS '\0' FROM products
    UNION ALL BY NAME
    SELECT 'shop_orders' AS table_name, [count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] AS '\0' FROM shop_orders
    UNION ALL BY NAME
    SELECT 'order_items' AS table_name, [count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] AS '\0' FROM order_items
    UNION ALL BY NAME
    SELECT 'order_payments' AS table_name, [count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] AS '\0'
    FROM order_payments
    UNION ALL BY NAME
    SELECT 'order_reviews' AS table_name, [count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] AS '\0'
    FROM order_reviews
    UNION ALL BY NAME
    SELECT 'geolocation' AS table_name, [count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] AS '\0' FROM geolocation
)
SELECT
    table_name, column_name, column_position, row_count, row_count - counts[1] AS null_count,
    counts[2] AS distinct_count
FROM (UNPIVOT counted ON COLUMNS(* EXCLUDE (table_name)) INTO NAME column_name VALUE counts)
JOIN declared_columns USING (table_name, column_name)
JOIN table_shapes USING (table_name)
