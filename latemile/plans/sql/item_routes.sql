SELECT
    order_routes.*,
    buyer.lat AS customer_lat, buyer.lng AS customer_lng, seller.lat AS seller_lat, seller.lng AS seller_lng,
    coalesce(buyer.centre_valid, false) AS customer_valid,
    coalesce(seller.centre_valid, false) AS seller_valid,
    CASE WHEN buyer.lat + buyer.lng + seller.lat + seller.lng IS NOT NULL THEN 2 * 6371 * asin(sqrt(least(1,
        sin(radians(seller.lat - buyer.lat) / 2) ** 2
        + cos(radians(buyer.lat)) * cos(radians(seller.lat)) * sin(radians(seller.lng - buyer.lng) / 2) ** 2
    ))) END AS raw_distance_km,
    if(customer_valid AND seller_valid, raw_distance_km, NULL) AS distance_km
FROM order_routes
LEFT JOIN checked_zip_centroids AS buyer ON buyer.zip_prefix = customer_zip_code_prefix
LEFT JOIN checked_zip_centroids AS seller ON seller.zip_prefix = seller_zip_code_prefix
