SELECT *
FROM (VALUES
    ('products', 'product_category_name', 'category_translation'),
    ('shop_orders', 'customer_id', 'customers'),
    ('order_items', 'order_id', 'shop_orders'),
    ('order_items', 'product_id', 'products'),
    ('order_items', 'seller_id', 'sellers'),
    ('order_payments', 'order_id', 'shop_orders'),
    ('order_reviews', 'order_id', 'shop_orders')
) AS declared (table_name, column_name, parent_table)
