SELECT *, count(*) OVER () AS mart_rows FROM orders_transformed ORDER BY order_id LIMIT 5
