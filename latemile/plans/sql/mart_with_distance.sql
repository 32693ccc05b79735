SELECT order_id, order_status, mart.is_late, delivery_delay_days, review_score, distance_km
FROM orders_transformed AS mart LEFT JOIN geo_features USING (order_id)
