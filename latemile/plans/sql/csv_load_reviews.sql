SELECT
    record_id, parsed, usable[1] AS review_id, usable[2] AS order_id, usable[3]::INTEGER AS review_score,
    usable[4] AS review_comment_title, usable[5] AS review_comment_message,
    trim(usable[6])::TIMESTAMP AS review_creation_date, trim(usable[7])::TIMESTAMP AS review_answer_timestamp
FROM (
    SELECT record_id, fault IS NULL OR fault = 'missing_value' AS parsed, if(parsed, fields, NULL) AS usable
    FROM landing_faults
    WHERE table_name = 'order_reviews'
)
