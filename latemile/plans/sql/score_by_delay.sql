SELECT
    delivery_delay_days, count(*) AS order_count, count(review_score) AS scored_orders,
    avg(review_score) AS avg_review_score,
    count(*) FILTER (review_score = 1) AS score_1,
    count(*) FILTER (review_score = 2) AS score_2,
    count(*) FILTER (review_score = 3) AS score_3,
    count(*) FILTER (review_score = 4) AS score_4,
    count(*) FILTER (review_score = 5) AS score_5
FROM orders_transformed
WHERE is_late IS NOT NULL AND delivery_delay_days IS NOT NULL
GROUP BY ALL
