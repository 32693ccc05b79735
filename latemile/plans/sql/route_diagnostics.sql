SELECT
    (SELECT count(*) FROM geolocation) AS point_count,
    (SELECT count(*) FROM zip_centroids) AS zip_count,
    count(*) AS route_count,
    count(*) FILTER (NOT customer_valid) AS bad_customer_coords,
    count(*) FILTER (NOT seller_valid) AS bad_seller_coords,
    count(raw_distance_km) - count(distance_km) AS masked_routes,
    count(DISTINCT order_id) AS order_count,
    order_count - count(DISTINCT order_id) FILTER (distance_km IS NOT NULL) AS orders_without_distance
FROM item_routes
