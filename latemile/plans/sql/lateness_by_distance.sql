SELECT
    coalesce(floor(distance_km / 250) * 250, -1)::INTEGER AS band_start_km, same_state,
    count(*) AS order_count, sum(is_late)::BIGINT AS late_orders, 100 * late_orders / order_count AS late_pct,
    avg(distance_km) AS avg_distance_km, avg(estimated_delivery_days) AS avg_estimated_days
FROM order_features
GROUP BY band_start_km, same_state
