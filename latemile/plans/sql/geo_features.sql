SELECT order_id, avg(distance_km) AS distance_km, is_late::INTEGER AS is_late
FROM item_routes JOIN order_lateness USING (order_id)
GROUP BY ALL
