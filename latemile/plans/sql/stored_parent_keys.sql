SELECT 'customers' AS parent_table, customer_id AS text FROM customers
UNION ALL SELECT 'sellers', seller_id FROM sellers
UNION ALL SELECT 'category_translation', product_category_name FROM category_translation
UNION ALL SELECT 'products', product_id FROM products
UNION ALL SELECT 'shop_orders', order_id FROM shop_orders
