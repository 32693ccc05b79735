SELECT *
FROM dedupe_review_ids
QUALIFY 1 = row_number() OVER (
    PARTITION BY order_id
    ORDER BY review_creation_date NULLS LAST, review_answer_timestamp NULLS LAST, review_id
)
