SELECT
    route.* EXCLUDE (customer_zip_code_prefix, seller_zip_code_prefix), customer_state, price, freight_value,
    product_weight_g, product_length_cm, product_height_cm, product_width_cm, seller_state,
    route.customer_zip_code_prefix, route.seller_zip_code_prefix
FROM order_routes AS route
JOIN order_items USING (order_id, order_item_id)
JOIN shop_orders USING (order_id)
JOIN customers USING (customer_id)
JOIN products USING (product_id)
JOIN sellers USING (seller_id)
