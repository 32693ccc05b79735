WITH guesses AS (
    SELECT 'always_on_time' AS predictor, is_late, 0 AS guess FROM order_features
    UNION ALL SELECT 'other_state', is_late, 1 - same_state FROM order_features
)
SELECT
    predictor, class_label,
    count(*) FILTER (is_late = class_label) AS support,
    count(*) FILTER (guess = class_label) AS predicted,
    count(*) FILTER (is_late = class_label AND guess = class_label) AS correct,
    coalesce(correct / nullif(predicted, 0), 0) AS precision_score,
    coalesce(correct / nullif(support, 0), 0) AS recall_score,
    coalesce(2 * correct / nullif(predicted + support, 0), 0) AS f1_score,
    coalesce(avg((is_late = guess)::INTEGER), 0) AS accuracy
FROM (VALUES ('always_on_time', 0), ('always_on_time', 1), ('other_state', 0), ('other_state', 1))
    AS wanted (predictor, class_label)
LEFT JOIN guesses USING (predictor)
GROUP BY predictor, class_label
