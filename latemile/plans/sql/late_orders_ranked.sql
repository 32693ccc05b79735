SELECT
    order_id, row_number() OVER (ORDER BY late_seconds DESC, order_id) AS late_rank, late_seconds,
    delivery_delay_days, review_score
FROM (
    SELECT *,
        (epoch_us(order_delivered_customer_date) - epoch_us(order_estimated_delivery_date)) // 1000000
        AS late_seconds
    FROM orders_transformed
    WHERE is_late
)
