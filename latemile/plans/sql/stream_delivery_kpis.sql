SELECT
    count(*) AS total_orders, count(is_late) AS delivered_orders, count(*) FILTER (is_late) AS late_orders,
    100 * late_orders / nullif(total_orders, 0) AS late_pct,
    avg(review_score) FILTER (NOT is_late) - avg(review_score) FILTER (is_late) AS score_gap
FROM incremental_mart_refresh
