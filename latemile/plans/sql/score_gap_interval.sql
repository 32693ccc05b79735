SELECT
    count(review_score) FILTER (NOT is_late) AS on_time_scores,
    count(review_score) FILTER (is_late) AS late_scores,
    avg(review_score) FILTER (NOT is_late) - avg(review_score) FILTER (is_late) AS score_gap,
    sqrt(var_samp(review_score) FILTER (NOT is_late) / on_time_scores
         + var_samp(review_score) FILTER (is_late) / late_scores) AS standard_error,
    score_gap - 1.96 * standard_error AS gap_low,
    score_gap + 1.96 * standard_error AS gap_high
FROM orders_transformed
