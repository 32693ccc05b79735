SELECT * FROM orders_transformed
