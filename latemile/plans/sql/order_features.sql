SELECT *,
    coalesce(order_delivered_customer_date > order_estimated_delivery_date, false)::INTEGER AS is_late,
    floor((epoch_us(order_estimated_delivery_date) - epoch_us(order_purchase_timestamp)) / 86400e6)::INTEGER
    AS estimated_delivery_days,
    (isodow(order_purchase_timestamp) - 1)::INTEGER AS purchase_dayofweek,
    month(order_purchase_timestamp)::INTEGER AS purchase_month,
    coalesce(customer_state = seller_state, false)::INTEGER AS same_state
FROM (
    SELECT
        order_id, order_purchase_timestamp, order_estimated_delivery_date, order_delivered_customer_date,
        order_status, customer_state,
        first(seller_state ORDER BY seller_state IS NULL, order_item_id) AS seller_state,
        sum(coalesce(price, 0))::DECIMAL(20, 2) AS price,
        sum(coalesce(freight_value, 0))::DECIMAL(20, 2) AS freight_value,
        sum(coalesce(product_weight_g, 0))::BIGINT AS product_weight_g,
        sum(coalesce(product_length_cm, 0))::BIGINT AS product_length_cm,
        sum(coalesce(product_height_cm, 0))::BIGINT AS product_height_cm,
        sum(coalesce(product_width_cm, 0))::BIGINT AS product_width_cm,
        avg(distance_km) AS distance_km
    FROM order_lines
    JOIN (SELECT order_id, order_item_id, distance_km FROM item_routes) USING (order_id, order_item_id)
    GROUP BY ALL
)
