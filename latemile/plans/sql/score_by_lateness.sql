SELECT
    if(is_late, 'Late', 'On Time') AS delivery_status, count(*) AS order_count,
    count(review_score) AS scored_orders, avg(review_score) AS avg_review_score
FROM orders_transformed
WHERE is_late IS NOT NULL
GROUP BY ALL
