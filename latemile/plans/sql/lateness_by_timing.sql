SELECT
    feature, feature_value, count(*) AS order_count, count(*) FILTER (is_late) AS late_orders,
    100 * late_orders / order_count AS late_pct
FROM (
    SELECT is_late, unnest(['estimated_delivery_days', 'purchase_dayofweek', 'purchase_month']) AS feature,
        unnest([
            floor((epoch_us(order_estimated_delivery_date) - epoch_us(order_purchase_timestamp)) / 86400e6),
            isodow(order_purchase_timestamp) - 1,
            month(order_purchase_timestamp)
        ]::INTEGER[]) AS feature_value
    FROM order_lateness
    WHERE order_status = 'delivered'
)
WHERE feature_value IS NOT NULL
GROUP BY feature, feature_value
