SELECT
    order_delivered_customer_date::DATE AS delivery_day, count(*) AS delivered_orders,
    count(*) FILTER (is_late) AS late_orders, 100 * late_orders / delivered_orders AS late_pct,
    max(delivery_delay_days) AS max_delay_days
FROM order_lateness
WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL
GROUP BY delivery_day
