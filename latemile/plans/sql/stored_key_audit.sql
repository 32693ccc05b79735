WITH key_values (table_name, column_names, copies) AS (
    SELECT 'customers', 'customer_id', count(customer_id) FROM customers GROUP BY customer_id
    UNION ALL SELECT 'sellers', 'seller_id', count(seller_id) FROM sellers GROUP BY seller_id
    UNION ALL SELECT 'category_translation', 'product_category_name', count(product_category_name)
        FROM category_translation GROUP BY product_category_name
    UNION ALL SELECT 'products', 'product_id', count(product_id) FROM products GROUP BY product_id
    UNION ALL SELECT 'shop_orders', 'order_id', count(order_id) FROM shop_orders GROUP BY order_id
    UNION ALL SELECT 'order_items', 'order_id,order_item_id', count(order_id || order_item_id)
        FROM order_items GROUP BY order_id, order_item_id
    UNION ALL SELECT 'order_payments', 'order_id,payment_sequential', count(order_id || payment_sequential)
        FROM order_payments GROUP BY order_id, payment_sequential
    UNION ALL SELECT 'order_reviews', 'review_id', count(review_id) FROM order_reviews GROUP BY review_id
    UNION ALL SELECT table_name, string_agg(column_name, ',' ORDER BY column_position), 0
        FROM declared_columns WHERE in_key GROUP BY table_name
), links (table_name, column_name, text) AS (
    SELECT 'products', 'product_category_name', product_category_name FROM products
    UNION ALL SELECT 'shop_orders', 'customer_id', customer_id FROM shop_orders
    UNION ALL SELECT 'order_items', 'order_id', order_id FROM order_items
    UNION ALL SELECT 'order_items', 'product_id', product_id FROM order_items
    UNION ALL SELECT 'order_items', 'seller_id', seller_id FROM order_items
    UNION ALL SELECT 'order_payments', 'order_id', order_id FROM order_payments
    UNION ALL SELECT 'order_reviews', 'order_id', order_id FROM order_reviews
)
SELECT
    table_name, 'primary_key' AS constraint_kind, column_names, sum(copies)::BIGINT AS rows_checked,
    count(*) FILTER (copies > 1) AS bad_values, sum(if(copies > 1, copies, 0))::BIGINT AS bad_rows
FROM key_values
GROUP BY ALL
UNION ALL
SELECT
    table_name, 'foreign_key', column_name, count(text),
    count(DISTINCT text) FILTER (found IS NULL), count(text) FILTER (found IS NULL)
FROM declared_foreign_keys
LEFT JOIN links USING (table_name, column_name)
LEFT JOIN (SELECT DISTINCT *, true AS found FROM stored_parent_keys) USING (parent_table, text)
GROUP BY ALL
