SELECT * FROM order_lateness LEFT JOIN dedupe_review_ids USING (order_id)
