SELECT
    grain, seller_state, customer_state, count(*) AS order_count, sum(is_late)::BIGINT AS late_orders,
    100 * late_orders / order_count AS late_pct, avg(distance_km) AS avg_distance_km
FROM (
    SELECT is_late, distance_km, unnest(['lane', 'origin', 'destination', 'total']) AS grain,
        unnest([origin, origin, '(all)', '(all)']) AS seller_state,
        unnest([destination, '(all)', destination, '(all)']) AS customer_state
    FROM (
        SELECT is_late, distance_km, coalesce(seller_state, '(unknown)') AS origin,
            coalesce(customer_state, '(unknown)') AS destination
        FROM order_features
    )
)
GROUP BY grain, seller_state, customer_state
