SELECT * EXCLUDE (order_delivered_customer_date, order_status)
FROM order_routes
WHERE order_delivered_customer_date IS NULL
