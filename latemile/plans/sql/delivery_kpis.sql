SELECT
    count(*) AS total_orders, count(is_late) AS delivered_orders, count(*) FILTER (is_late) AS late_orders,
    100 * late_orders / nullif(total_orders, 0) AS late_pct,
    100 * late_orders / nullif(delivered_orders, 0) AS late_pct_delivered,
    avg(review_score) FILTER (NOT is_late) AS avg_score_on_time,
    avg(review_score) FILTER (is_late) AS avg_score_late,
    avg_score_on_time - avg_score_late AS score_gap,
    format('{:,}', total_orders) AS total_orders_text,
    format('{:.1f}%', late_pct) AS late_pct_text,
    format('{:.2f} stars', score_gap) AS score_gap_text
FROM orders_transformed
