SELECT
    is_late, stage,
    count(*) FILTER (duration IS NULL) AS missing_count,
    count(*) FILTER (duration < 0) AS negative_count,
    count(*) FILTER (duration >= 0) AS measured_count,
    avg(duration) FILTER (duration >= 0) AS mean_hours,
    quantile_cont(duration, 0.5) FILTER (duration >= 0) AS median_hours,
    quantile_cont(duration, 0.9) FILTER (duration >= 0) AS p90_hours
FROM (
    SELECT is_late, unnest(['approval', 'handling', 'transit']) AS stage, unnest([
        epoch_us(order_approved_at) - epoch_us(order_purchase_timestamp),
        epoch_us(order_delivered_carrier_date) - epoch_us(order_approved_at),
        epoch_us(order_delivered_customer_date) - epoch_us(order_delivered_carrier_date)
    ]) / 3600e6 AS duration
    FROM order_lateness
    WHERE order_status = 'delivered'
)
GROUP BY ALL
