SELECT
    is_late, count(DISTINCT order_id) AS order_count, count(review_id) AS review_count,
    count(review_score) AS scored_reviews, avg(review_score) AS avg_review_score
FROM orders_with_all_reviews
WHERE is_late IS NOT NULL
GROUP BY ALL
