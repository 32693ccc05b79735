SELECT count(distance_km) AS value_count, median(distance_km) AS median FROM order_features
