SELECT
    seller_id, order_delivered_customer_date::DATE AS delivery_day,
    count(*) AS day_orders, count(*) FILTER (is_late) AS day_late,
    (sum(day_orders) OVER thirty_days)::BIGINT AS window_orders,
    (sum(day_late) OVER thirty_days)::BIGINT AS window_late,
    100 * window_late / window_orders AS window_late_pct
FROM (SELECT DISTINCT order_id, seller_id FROM order_items WHERE seller_id IS NOT NULL)
JOIN order_lateness USING (order_id)
WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL
GROUP BY seller_id, delivery_day
WINDOW thirty_days AS (PARTITION BY seller_id ORDER BY delivery_day RANGE INTERVAL 29 DAYS PRECEDING)
