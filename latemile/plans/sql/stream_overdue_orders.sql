WITH clock AS (SELECT max(changed_at) FROM order_updates)
SELECT
    order_id, order_status, order_estimated_delivery_date, changed_at,
    floor((epoch_us((FROM clock)) - epoch_us(order_estimated_delivery_date)) / 86400e6)::INTEGER AS overdue_days
FROM latest_order_updates
WHERE order_status IN ('created', 'approved', 'shipped') AND order_estimated_delivery_date < (FROM clock)
