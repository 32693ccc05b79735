SELECT *
FROM order_reviews
QUALIFY 1 = row_number() OVER (
    PARTITION BY review_id
    ORDER BY review_creation_date NULLS LAST, review_answer_timestamp NULLS LAST, order_id,
        review_score NULLS LAST, review_comment_title NULLS LAST, review_comment_message NULLS LAST
)
