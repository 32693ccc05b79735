SELECT *
FROM dedupe_review_ids
JOIN (SELECT review_id, count(*) AS rows_seen FROM order_reviews GROUP BY ALL) USING (review_id)
