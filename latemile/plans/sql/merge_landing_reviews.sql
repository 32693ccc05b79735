SELECT * EXCLUDE (incoming), CASE
    WHEN NOT incoming THEN 'unchanged'
    WHEN bool_and(incoming) OVER (PARTITION BY review_id) THEN 'inserted'
    ELSE 'replaced' END AS merge_action
FROM (
    SELECT *, false AS incoming FROM dedupe_review_ids
    UNION ALL
    SELECT * EXCLUDE (record_id, parsed), true FROM csv_load_reviews
    WHERE review_id IS NOT NULL AND order_id IS NOT NULL
)
QUALIFY 1 = row_number() OVER (
    PARTITION BY review_id
    ORDER BY review_creation_date NULLS LAST, review_answer_timestamp NULLS LAST, order_id,
        review_score NULLS LAST, review_comment_title NULLS LAST, review_comment_message NULLS LAST, incoming
)
