-- One row per order and feature. The label comes along as the twelfth.
SELECT order_id, is_late, unnest(range(1, 13)) AS place, unnest([
    price, freight_value, product_weight_g, product_length_cm, product_height_cm, product_width_cm,
    estimated_delivery_days, purchase_dayofweek, purchase_month, same_state, distance_km, is_late
]::DOUBLE[]) AS value
FROM order_features
