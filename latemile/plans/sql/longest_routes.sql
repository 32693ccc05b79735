SELECT
    (row_number() OVER (ORDER BY round(raw_distance_km, 3) DESC, order_id, order_item_id))::INTEGER AS route_rank,
    order_id, order_item_id, customer_zip_code_prefix, seller_zip_code_prefix,
    customer_lat, customer_lng, seller_lat, seller_lng, raw_distance_km
FROM item_routes
WHERE raw_distance_km IS NOT NULL
QUALIFY route_rank <= 5
