WITH sold AS (
    SELECT DISTINCT seller_id, shop_orders.* FROM order_items JOIN shop_orders USING (order_id) WHERE seller_id IS NOT NULL
)
SELECT
    shop_orders.order_id,
    count(DISTINCT own.seller_id) AS seller_count,
    count(past.order_id) AS prior_deliveries,
    count(*) FILTER (past.order_delivered_customer_date > past.order_estimated_delivery_date) AS prior_late,
    prior_late / nullif(prior_deliveries, 0) AS seller_late_rate
FROM shop_orders
LEFT JOIN sold AS own ON own.order_id = shop_orders.order_id
LEFT JOIN sold AS past
    ON past.seller_id = own.seller_id AND past.order_id <> own.order_id AND past.order_status = 'delivered'
    AND past.order_delivered_customer_date < own.order_purchase_timestamp
GROUP BY shop_orders.order_id
