WITH durations AS (
    SELECT
        coalesce(seller_state, '(unknown)') AS seller_state,
        coalesce(customer_state, '(unknown)') AS customer_state,
        estimated_delivery_days,
        ceil((epoch_us(order_delivered_customer_date) - epoch_us(order_purchase_timestamp)) / 86400e6) AS taken,
        ceil((epoch_us(order_delivered_customer_date) - epoch_us(order_estimated_delivery_date)) / 86400e6) AS beyond
    FROM order_features
), lanes AS (
    SELECT
        seller_state, customer_state, count(*) AS order_count, avg(estimated_delivery_days) AS avg_promised_days,
        list(taken ORDER BY taken) AS taken, list(beyond ORDER BY beyond) AS beyond,
        (95 * count(*) + 99) // 100 AS needed
    FROM durations
    WHERE taken IS NOT NULL AND beyond IS NOT NULL
    GROUP BY seller_state, customer_state
)
SELECT
    seller_state, customer_state, order_count,
    100 * len([days FOR days IN beyond IF days <= 0]) / order_count AS on_time_pct,
    avg_promised_days,
    taken[needed]::INTEGER AS required_days,
    beyond[needed]::INTEGER AS padding_days,
    100 * len([days FOR days IN beyond IF days <= beyond[needed]]) / order_count AS padded_on_time_pct
FROM lanes
