WITH purchases AS (
    SELECT * FROM order_lateness JOIN customers USING (customer_id)
), waits AS (
    SELECT base.order_id, base.is_late,
        min(epoch_us(later.order_purchase_timestamp) - epoch_us(base.order_delivered_customer_date)) / 86400e6
        AS days_to_next
    FROM purchases AS base LEFT JOIN purchases AS later
        ON later.customer_unique_id = base.customer_unique_id AND later.order_id <> base.order_id
        AND later.order_purchase_timestamp > base.order_delivered_customer_date
    WHERE base.order_status = 'delivered' AND base.order_delivered_customer_date IS NOT NULL
    GROUP BY ALL
)
SELECT
    is_late, count(*) AS order_count, count(days_to_next) AS followed_orders,
    100 * followed_orders / order_count AS repeat_pct, avg(days_to_next) AS avg_days_to_next
FROM waits
GROUP BY is_late
