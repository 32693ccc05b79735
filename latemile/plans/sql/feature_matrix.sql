SELECT
    order_id,
    [
        price, freight_value, product_weight_g, product_length_cm, product_height_cm, product_width_cm,
        estimated_delivery_days, purchase_dayofweek, purchase_month, same_state,
        coalesce(distance_km, (SELECT median FROM median_order_distance), 0)
    ]::DOUBLE[] AS features,
    distance_km IS NULL AS distance_filled,
    is_late
FROM order_features
WHERE estimated_delivery_days IS NOT NULL
