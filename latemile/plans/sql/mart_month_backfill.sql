WITH target AS (
    SELECT strftime(max(order_purchase_timestamp), '%Y-%m') FROM shop_orders
), both_versions AS (
    SELECT coalesce(strftime(order_purchase_timestamp, '%Y-%m'), 'unknown') AS purchase_period, *
    FROM (
        SELECT *, false AS rebuilt FROM orders_transformed
        UNION ALL SELECT * EXCLUDE (refreshed), true FROM incremental_mart_refresh
    )
)
SELECT
    purchase_period, count(*) AS order_count, count(is_late) AS delivered_orders,
    count(*) FILTER (is_late) AS late_orders, avg(review_score) FILTER (is_late) AS avg_score_late, rebuilt
FROM both_versions
WHERE rebuilt = (purchase_period IS NOT DISTINCT FROM (FROM target))
GROUP BY ALL
