WITH observed AS (
    SELECT feature, date_trunc('month', order_purchase_timestamp)::DATE AS month_start,
        if(feature = 'distance_km', round(value, 3), value) AS value
    FROM feature_values JOIN feature_names USING (place) JOIN order_features USING (order_id)
    WHERE estimated_delivery_days IS NOT NULL AND feature NOT IN ('purchase_month', 'is_late')
), binned AS (
    SELECT feature, month_start, if(
        value IS NULL, -1,
        10 * (rank() OVER (PARTITION BY feature ORDER BY value NULLS LAST) - 1)
        // nullif(count(value) OVER (PARTITION BY feature), 0)
    ) AS bin
    FROM observed
), compared AS (
    SELECT feature, months.month_start, bin,
        count(*) FILTER (binned.month_start = months.month_start) AS in_month,
        count(*) FILTER (binned.month_start < months.month_start) AS earlier
    FROM (SELECT DISTINCT month_start FROM observed) AS months
    JOIN binned ON binned.month_start <= months.month_start
    GROUP BY ALL
), shares AS (
    SELECT *,
        (in_month + 0.5e0) / (sum(in_month) OVER bins + count(*) OVER bins / 2) AS month_share,
        (earlier + 0.5e0) / (sum(earlier) OVER bins + count(*) OVER bins / 2) AS earlier_share
    FROM compared
    WINDOW bins AS (PARTITION BY feature, month_start)
)
SELECT feature, month_start, sum(in_month)::BIGINT AS month_orders, sum(earlier)::BIGINT AS earlier_orders,
    if(earlier_orders > 0, sum((month_share - earlier_share) * ln(month_share / earlier_share)), NULL) AS stability_index
FROM shares
GROUP BY feature, month_start
