WITH months AS (
    SELECT
        date_trunc('month', order_purchase_timestamp)::DATE AS month_start, count(*) AS total_orders,
        count(is_late) AS delivered_orders, count(*) FILTER (is_late) AS late_orders,
        100 * late_orders / nullif(delivered_orders, 0) AS late_pct_delivered,
        avg(review_score) FILTER (NOT is_late) - avg(review_score) FILTER (is_late) AS score_gap
    FROM orders_transformed
    WHERE order_purchase_timestamp IS NOT NULL
    GROUP BY month_start
)
SELECT months.*, months.late_pct_delivered - previous.late_pct_delivered AS late_pct_change
FROM months LEFT JOIN months AS previous ON previous.month_start + INTERVAL 1 MONTH = months.month_start
