SELECT customer_state, order_status, count(*) AS order_count
FROM shop_orders JOIN customers USING (customer_id)
GROUP BY ALL
