SELECT unnest(names) AS feature, unnest(range(1, 13)) AS place
FROM (SELECT [
    'price', 'freight_value', 'product_weight_g', 'product_length_cm', 'product_height_cm', 'product_width_cm',
    'estimated_delivery_days', 'purchase_dayofweek', 'purchase_month', 'same_state', 'distance_km', 'is_late'
] AS names)
