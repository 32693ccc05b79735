WITH parts AS (
    SELECT seller_id, is_late, review_score, order_delivered_carrier_date > deadline AS missed
    FROM (SELECT seller_id, order_id, min(shipping_limit_date) AS deadline FROM order_items GROUP BY ALL)
    JOIN orders_transformed USING (order_id)
    WHERE is_late IS NOT NULL
)
SELECT
    seller_id, count(is_late) AS delivered_orders, count(*) FILTER (is_late) AS late_orders,
    100 * late_orders / nullif(delivered_orders, 0) AS late_pct,
    count(*) FILTER (missed) AS missed_handovers, count(*) FILTER (missed AND is_late) AS late_after_miss,
    avg(review_score) AS avg_review_score, rank() OVER (ORDER BY late_orders DESC) AS late_rank
FROM sellers LEFT JOIN parts USING (seller_id)
GROUP BY seller_id
