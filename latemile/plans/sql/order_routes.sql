SELECT
    order_id, order_item_id, order_purchase_timestamp, order_estimated_delivery_date,
    order_delivered_customer_date, order_status, customer_zip_code_prefix, seller_zip_code_prefix
FROM order_items
JOIN shop_orders USING (order_id)
JOIN customers USING (customer_id)
JOIN sellers USING (seller_id)
WHERE order_status = 'delivered'
